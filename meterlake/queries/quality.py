"""Data quality queries covering corrected records, quarantined records and their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake import catalog
from meterlake.jobs import audit, reconciliation, snapshots
from meterlake.jobs import events as event_jobs
from meterlake.lake import Lake
from meterlake.operators.snapshots import get_current_records
from meterlake.plans import events, masters, quality
from meterlake.queries.inputs import load_dimensions, lake_with_silver, silver_events
from meterlake.session import run_concurrently
from meterlake.sources import schemas
from meterlake.sources.landing import Landing
from meterlake.streaming.ingest import ingest_lines


def silver_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined usage event with the first blocking rule it failed."""
    return quality.reject_list(
        lake_with_silver(Landing(spark, folder))[catalog.REJECTED_EVENTS].read()
    )


def quarantine_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rejected usage events by id, with their source file names."""
    return quality.quarantine_sample(
        events.rejects(_validated_events(Landing(spark, folder)))
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three feeds, and count quarantined records by table, rule and reason."""
    landing = Landing(spark, folder)
    lake = Lake.temporary(spark)

    def stream_and_reconcile() -> None:
        ingest_lines(lake, landing.usage_lines())
        reconciliation.reconcile(lake, landing.usage_lines())

    run_concurrently(
        spark,
        [
            stream_and_reconcile,
            lambda: snapshots.ingest_csv_lines(lake, landing.csv_lines()),
            lambda: event_jobs.rebuild_silver(
                lake, landing.usage_events(), load_dimensions(landing)
            ),
        ],
    )
    return audit.quarantine_summary(lake)


def corrected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid events with an imputed unit, or with a missing or unparseable usage value."""
    return quality.corrected_rows(silver_events(Landing(spark, folder)))


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count corrections and populated version 2 fields in valid events, per schema version."""
    return quality.flag_counts(silver_events(Landing(spark, folder)))


def lineage_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the lineage of each usage file through Silver, quarantine and the daily mart."""
    return quality.file_lineage(_validated_events(Landing(spark, folder)))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity: all sources reference known organisations, and events match their resource."""
    landing = Landing(spark, folder)
    child_tables = {
        source.name: get_current_records(landing.snapshots(source), source.key)
        for source in schemas.SOURCES
        if source is not schemas.ORGS
    }
    resources = masters.resources(landing.snapshots(schemas.RESOURCES))
    return quality.count_orphan_references(
        landing.usage_events(), landing.snapshots(schemas.ORGS), resources, child_tables
    )


def _validated_events(landing: Landing) -> DataFrame:
    return events.validate_events(
        events.flag_first_arrivals(landing.usage_events()), load_dimensions(landing)
    )
