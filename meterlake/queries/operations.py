"""Queries for end-to-end pipeline runs, audits and lake maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from meterlake import catalog
from meterlake.functions.measures import alias_columns, rounded_total
from meterlake.jobs import audit, events, marts, masters, reports, stages, upkeep
from meterlake.lake import Lake
from meterlake.operators.joins import join_on
from meterlake.queries.inputs import load_dimensions, lake_with_dimensions
from meterlake.session import run_concurrently
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import BILLING, ORGS
from meterlake.storage.scratch import new_folder
from meterlake.storage.table import MissingTableError
from meterlake.streaming.deliveries import stage_deliveries


def lake_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage on an empty lake, and return published daily usage with anomaly counts and trailing cost."""
    lake = Lake.temporary(spark)
    stages.run(lake, Landing(spark, folder))
    anomalies = (
        lake[catalog.ANOMALY_MART].read().select(*catalog.DAILY_KEY, "anomalous_events")
    )
    trailing_costs = (
        lake[catalog.SERVING_TRAILING]
        .read()
        .select("org_id", "service", "cost_14d_usd")
    )
    daily_usage = join_on(
        lake.contents(catalog.SERVING_DAILY), anomalies, catalog.DAILY_KEY, "left"
    )
    return join_on(daily_usage, trailing_costs, ["org_id", "service"], "left")


def rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check idempotency: an initial run, a rerun and a backfill must give equal row counts and no duplicate keys."""
    return stages.check_idempotency(Lake.temporary(spark), Landing(spark, folder))


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared log of two runs: one builds Silver and both marts, the other fails as Silver is missing."""
    landing = Landing(spark, folder)
    lake = Lake.temporary(spark)
    masters.load_masters(lake, landing.snapshots)
    events.rebuild(lake, landing.usage_events(), masters.read_dimensions(lake))
    marts.build_anomaly_mart(lake)
    with suppress(MissingTableError):
        marts.build_anomaly_mart(
            Lake(spark, new_folder(spark, "lake"), log_folder=lake.log.location)
        )
    return lake.log.read().select(
        when(col("run_id") == lake.run_id, 1).otherwise(2).alias("run_no"),
        "stage",
        "table_name",
        "rows_in",
        "rows_out",
        "rows_quarantine",
        "status",
        "error",
        "started_at",
        "duration_s",
    )


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load five tables, and report their sizes and counts of rows, duplicate keys, partitions and files."""
    landing = Landing(spark, folder)
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        [
            lambda: _store_usage_tables(lake, landing),
            lambda: masters.load_orgs(lake, landing.snapshots(ORGS)),
            lambda: masters.load_billing(lake, landing.snapshots(BILLING)),
        ],
    )
    tables = {
        "usage_events": catalog.BRONZE_EVENTS,
        "silver_org_history": catalog.DIM_ORG,
        "silver_billing": catalog.FACT_BILLING,
        "silver_usage_events": catalog.FACT_USAGE,
        "gold_daily_usage": catalog.DAILY_USAGE,
    }
    return audit.inventory(lake, tables)


def lake_evidence_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and both marts, export their audit reports as CSV, and return the size of each report."""
    landing = Landing(spark, folder)
    lake = lake_with_dimensions(landing)
    events.rebuild(lake, landing.usage_events(), masters.read_dimensions(lake))
    marts.build_anomaly_mart(lake)
    return reports.export_lake_reports(lake, new_folder(spark, "export"))


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append usage events to Bronze one delivery at a time, compact the table, and return metrics per date."""
    lake = Lake.temporary(spark)
    bronze = lake[catalog.BRONZE_EVENTS]
    for delivery in stage_deliveries(bronze, Landing(spark, folder).usage_events()):
        bronze.commit(delivery)
    file_stats = upkeep.compact_bronze(lake)
    measures = alias_columns(
        row_count=count("*"),
        deliveries=count_distinct("ingest_ts"),
        distinct_ids=count_distinct("event_id"),
        cost_usd=rounded_total("cost_usd_increment"),
    )
    return join_on(
        bronze.read().groupBy("event_date").agg(*measures), file_stats, ["event_date"]
    )


def retention_purge(
    spark: SparkSession,
    folder: str,
    as_of_dates: Sequence[date] = (date(2025, 11, 1), date(2026, 9, 1)),
) -> DataFrame:
    """Load the usage tables in all four zones, purge them as of each date, and report rows removed and retained."""
    lake = Lake.temporary(spark)
    _store_usage_tables(lake, Landing(spark, folder))
    for as_of in as_of_dates:
        upkeep.purge(lake, as_of)
    table_names_by_zone = {
        "bronze": "usage_events",
        "silver": "silver_usage_events",
        "gold": "gold_daily_usage",
        "quarantine": "silver_event_quarantine",
    }
    return (
        upkeep.purges(lake)
        .read()
        .replace(table_names_by_zone, subset="zone")
        .selectExpr(
            "as_of_date",
            "zone AS table_name",
            "cutoff_date",
            "rows_removed",
            "dates_removed",
            "rows_kept",
        )
    )


def _store_usage_tables(lake: Lake, landing: Landing) -> None:
    raw = landing.usage_events()
    run_concurrently(
        lake.spark,
        [
            lambda: events.rebuild(lake, raw, load_dimensions(landing)),
            lambda: lake[catalog.BRONZE_EVENTS].append(raw),
        ],
    )
