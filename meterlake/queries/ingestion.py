"""Queries that parse raw landing files and ingest snapshots into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.parsing import parse_number
from meterlake.jobs import snapshots
from meterlake.lake import Lake
from meterlake.sources.csv_records import typed_records
from meterlake.sources.json_events import parse_events
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import BILLING, ORGS


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the organisation CSV files with their declared schema, keeping malformed records."""
    return typed_records(Landing(spark, folder).csv_lines(), ORGS)


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both versions of the JSON usage events with a single schema, keeping corrupt records."""
    return parse_events(Landing(spark, folder).usage_lines()).select(
        "event_id",
        "event_time",
        "event_ts",
        "org_id",
        "resource_id",
        "service",
        "cloud_region",
        "metric",
        "value_raw",
        parse_number("value_raw").alias("usage_value"),
        "unit",
        "cost_usd_increment",
        "schema_version",
        "carbon_kg",
        "genai_tokens",
        "is_corrupt",
        "source_file",
        "line_no",
    )


def bronze_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all CSV sources into Bronze and its quarantine, and return the outcome of each record."""
    return snapshots.ingest_csv_lines(
        Lake.temporary(spark), Landing(spark, folder).csv_lines()
    )


def bronze_billing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the billing snapshots in order, overwriting restated months, and return the Bronze table."""
    lake = Lake.temporary(spark)
    snapshots.ingest_typed_snapshots(
        lake, BILLING, Landing(spark, folder).snapshots(BILLING)
    )
    return snapshots.stored_snapshots(lake, BILLING).select(
        *BILLING.fields, "ingest_date"
    )
