"""Streaming queries that replay the landing data in arrival order until all input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake import catalog
from meterlake.functions.measures import percent
from meterlake.jobs import CheckFailedError, reconciliation
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.plans.completeness import LATE_RULE
from meterlake.queries.inputs import lake_with_dimensions
from meterlake.session import run_concurrently
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.landing import Landing
from meterlake.streaming import alerts, freshness, ingest, merge, refresh
from meterlake.streaming.deliveries import replay, stage_deliveries
from meterlake.streaming.running import IMMEDIATE_TRIGGER


def bronze_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON lines into Bronze, dropping duplicates and late events, and return one row per id."""
    events = _build_ingested_lake(Landing(spark, folder))[catalog.BRONZE_EVENTS].read()
    return events.select(
        "event_id",
        "event_ts",
        "event_date",
        "org_id",
        "resource_id",
        "service",
        "cloud_region",
        "metric",
        "value_raw",
        "unit",
        "cost_usd_increment",
        "schema_version",
        "carbon_kg",
        "genai_tokens",
        "ingest_ts",
        "source_file",
    )


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return input rows, event time, watermark, late rows, state size and duration per ingested delivery."""
    return ingest.read_progress(
        _build_ingested_lake(
            Landing(spark, folder), Settings(landed_files_per_batch=None)
        )
    )


def reconcile_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON lines, and verify that each is either in Bronze, a duplicate, late or invalid."""
    return _read_balance(_build_reconciled_lake(Landing(spark, folder)))


def late_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that ingestion dropped as late or invalid, with their source file and line number."""
    dropped = _build_reconciled_lake(Landing(spark, folder))[catalog.LATE_EVENTS].read()
    return dropped.select(
        "rule_id",
        "reason",
        "event_id",
        "event_ts",
        "line_text",
        "source_file",
        "line_no",
    )


def watermark_sweep(
    spark: SparkSession, folder: str, delays: Sequence[int] = (1, 7, 30, 62)
) -> DataFrame:
    """Ingest and reconcile with several watermark delays, in days, and report how many events each drops."""
    landing = Landing(spark, folder)
    landed_ids = reconciliation.landed_ids(landing.usage_lines())
    lakes = run_concurrently(
        spark,
        [partial(_build_reconciled_lake, landing, days, landed_ids) for days in delays],
    )
    *count_columns, balanced_column = reconciliation.BALANCE_COLUMNS
    late_pct = percent("late_ids", "landing_rows", 1).alias("late_pct")
    return union_all([_read_balance(lake) for lake in lakes]).select(
        *count_columns, late_pct, balanced_column
    )


def late_event_reinjection(
    spark: SparkSession, folder: str, lateness_days: int = 7
) -> DataFrame:
    """Ingest with a short watermark delay, reinject the late events, and return Bronze with one row per id."""
    landing = Landing(spark, folder)
    landed_ids = reconciliation.landed_ids(landing.usage_lines())
    lake = _build_reconciled_lake(landing, lateness_days, landed_ids)
    reconciliation.reinject_late_events(lake)
    reconciliation.reconcile(lake, landing.usage_lines(), landed_ids)
    if (
        not lake[catalog.LATE_EVENTS]
        .read()
        .filter(col("rule_id") == LATE_RULE)
        .isEmpty()
    ):
        raise CheckFailedError("late events remain after reinjection")
    is_reinjected = col("batch").startswith(reconciliation.REINJECTED_PREFIX)
    bronze = lake[catalog.BRONZE_EVENTS].read()
    return bronze.select(
        "event_id", "ingest_ts", "event_date", is_reinjected.alias("reinjected")
    )


def stream_refresh_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Stream usage events from Bronze, incrementally refresh the affected dates, and return the final mart."""
    landing = Landing(spark, folder)
    lake = lake_with_dimensions(landing)
    bronze = lake[catalog.BRONZE_EVENTS]
    staged = stage_deliveries(bronze, landing.usage_events())
    with refresh.start_refresh(lake, IMMEDIATE_TRIGGER) as stream:
        replay(stream, bronze, staged)
    return lake.contents(catalog.DAILY_USAGE)


def stream_event_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge usage events in micro-batches, keeping the first arrival of each id regardless of lateness."""
    lake = Lake.temporary(spark)
    landing_table = lake[catalog.LANDING_EVENTS]
    staged = stage_deliveries(landing_table, Landing(spark, folder).usage_events())
    with merge.start_merge(lake, IMMEDIATE_TRIGGER) as stream:
        replay(stream, landing_table, staged)
    return lake.contents(catalog.MERGED_EVENTS).drop(
        "event_ts", "event_date", "ingest_date"
    )


def stream_cost_alerts(
    spark: SparkSession, folder: str, since: datetime = datetime(2025, 8, 1, tzinfo=UTC)
) -> DataFrame:
    """Stream events ingested at or after `since`, and flag cost spikes against baselines from earlier events."""
    landing = Landing(spark, folder)
    lake = lake_with_dimensions(landing)
    events = landing.usage_events()
    landing_table = lake[catalog.LANDING_EVENTS]
    history = events.filter(col("ingest_ts") < since)
    staged, _ = run_concurrently(
        spark,
        [
            lambda: stage_deliveries(
                landing_table, events.filter(col("ingest_ts") >= since)
            ),
            lambda: alerts.store_baselines(lake, history),
        ],
    )
    with alerts.start_alerts(lake, history, IMMEDIATE_TRIGGER) as stream:
        replay(stream, landing_table, staged)
    return lake.contents(catalog.COST_ALERTS)


def stream_freshness(
    spark: SparkSession,
    folder: str,
    trigger_interval: str = freshness.TRIGGER_INTERVAL,
    target_seconds: float = freshness.TARGET_SECONDS,
) -> DataFrame:
    """Run ingestion and refresh together and check Gold freshness (default: 1-minute trigger, 5-minute target)."""
    landing = Landing(spark, folder)
    lake = lake_with_dimensions(landing, Settings(ingest_dedup="state"))
    return freshness.measure_freshness(
        lake, landing.usage_lines(), trigger_interval, target_seconds
    )


def _build_ingested_lake(landing: Landing, settings: Settings = DEFAULTS) -> Lake:
    lake = Lake.temporary(landing.spark, settings)
    ingest.ingest_lines(lake, landing.usage_lines())
    return lake


def _build_reconciled_lake(
    landing: Landing,
    lateness_days: int = DEFAULTS.lateness_days,
    landed_ids: DataFrame | None = None,
) -> Lake:
    lake = _build_ingested_lake(landing, Settings(lateness_days=lateness_days))
    reconciliation.reconcile(lake, landing.usage_lines(), landed_ids)
    return lake


def _read_balance(lake: Lake) -> DataFrame:
    return reconciliation.balances(lake).read().select(*reconciliation.BALANCE_COLUMNS)
