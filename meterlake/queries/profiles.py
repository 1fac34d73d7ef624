"""Queries that profile raw landing data before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import reports
from meterlake.plans import event_profiles, source_profiles
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import BILLING
from meterlake.storage.csv_export import read_csv, write_csv
from meterlake.storage.scratch import new_folder


def landing_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every profile and the checksum manifest as CSV, and return the size of each report."""
    return reports.export_landing_profile(
        Landing(spark, folder), new_folder(spark, "export")
    )


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Export each landing file's size and SHA-256 as CSV for change detection, and return the manifest."""
    landing = Landing(spark, folder)
    manifest = source_profiles.file_manifest(landing.csv_lines(), landing.usage_lines())
    return read_csv(
        write_csv(manifest, new_folder(spark, "export"), "file_manifest"),
        manifest.schema,
    )


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, bytes, records, columns and duplicate natural keys per source."""
    landing = Landing(spark, folder)
    return source_profiles.source_inventory(landing.csv_lines(), landing.usage_lines())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw strings in each CSV column: inferred type, nulls, distinct values, samples, range and mean."""
    return source_profiles.column_profile(Landing(spark, folder).csv_lines())


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each CSV file's header against the declared column names and order."""
    return source_profiles.header_check(Landing(spark, folder).csv_lines())


def domain_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count known data quality issues in the latest snapshot of each source."""
    return source_profiles.domain_checks(Landing(spark, folder).snapshots)


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and duplicate natural keys in the raw events and in each source's snapshots."""
    landing = Landing(spark, folder)
    return source_profiles.key_audit(landing.usage_events(), landing.snapshots)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys added, changed and removed in each snapshot, to help detect truncated exports."""
    return source_profiles.snapshot_changes(Landing(spark, folder).snapshots)


def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return event ids whose duplicates differ in timestamp or cost, with the cost of the retained record."""
    return event_profiles.conflicting_duplicates(Landing(spark, folder).usage_events())


def currency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw invoices per currency: volume, exchange rate range, missing credits and negative subtotals."""
    return source_profiles.currency_profile(Landing(spark, folder).snapshots(BILLING))


def multi_currency_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Count all billed organisations and those billed in multiple currencies."""
    return source_profiles.multi_currency_orgs(
        Landing(spark, folder).snapshots(BILLING)
    )


def json_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift in the JSON usage lines: corrupt records, key sets and types of the value field."""
    return event_profiles.json_schema_drift(Landing(spark, folder).usage_lines())


def event_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise raw events in one row: volume, time range, duplicate ids, and invalid values, units and costs."""
    return event_profiles.quality_profile(Landing(spark, folder).usage_events())


def version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each event schema version was in use and how often the version 2 fields are populated."""
    return event_profiles.version_timeline(Landing(spark, folder).usage_events())


def file_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Measure out-of-order arrival using the event time range within each file."""
    return event_profiles.file_time_spans(Landing(spark, folder).usage_events())


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each raw service, region, metric and schema version value."""
    return event_profiles.category_counts(Landing(spark, folder).usage_events())


def cost_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact percentiles of raw event costs."""
    return event_profiles.cost_distribution(Landing(spark, folder).usage_events())


def raw_outlier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count cost outliers before any cleaning."""
    return event_profiles.outlier_count(Landing(spark, folder).usage_events())


def service_cost_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count, total and max cost, and approximate median and 99th percentile per service."""
    return event_profiles.service_costs(Landing(spark, folder).usage_events())


def approx_daily_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of event ids, organisations and resources, per day and overall."""
    return event_profiles.daily_distincts(Landing(spark, folder).usage_events())


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of event arrival lag in days, for choosing a watermark delay."""
    return event_profiles.arrival_lag(Landing(spark, folder).usage_events())


def affected_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates affected by each delivery and the number of stored rows read to refresh each."""
    return event_profiles.affected_dates(Landing(spark, folder).usage_events())
