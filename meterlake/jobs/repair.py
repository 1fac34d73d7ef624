"""Detect dates that are inconsistent across the event tables and rebuild only those partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from meterlake.catalog import (
    BRONZE_EVENTS,
    DAILY_USAGE,
    FACT_USAGE,
    REJECTED_EVENTS,
    SERVING_DAILY,
)
from meterlake.functions.dates import Day, format_date
from meterlake.functions.measures import total
from meterlake.jobs import CheckFailedError, events, masters, serving
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.plans import raw_usage

STAGE = "repair"


def audit_dates(lake: Lake) -> DataFrame:
    """Return Bronze, Silver, quarantine and Gold event counts per event date, with a `consistent` flag.

    Dates past retention in any of the four tables cannot be compared and are excluded.
    """
    count_specs = {
        "bronze_rows": (BRONZE_EVENTS, "1L"),
        "silver_rows": (FACT_USAGE, "1L"),
        "quarantined_rows": (REJECTED_EVENTS, "1L"),
        "gold_events": (DAILY_USAGE, "events"),
    }
    count_dfs, cutoffs = [], []
    for name, (spec, count_expr) in count_specs.items():
        count_dfs.append(
            lake[spec]
            .read()
            .selectExpr(f"{spec.partition} AS event_date", f"{count_expr} AS {name}")
        )
        cutoffs.append(lake[spec].retained_from())
    daily_counts = (
        union_all(count_dfs)
        .groupBy("event_date")
        .agg(*(total(name).alias(name) for name in count_specs))
    )
    if cutoff := max(filter(None, cutoffs), default=None):
        daily_counts = daily_counts.filter(
            isnull("event_date") | (col("event_date") >= cutoff)
        )
    is_consistent = expr(
        "bronze_rows = silver_rows + quarantined_rows AND gold_events = silver_rows"
    )
    return daily_counts.withColumn("consistent", is_consistent)


def audit_against_landing(lake: Lake, lines: DataFrame) -> DataFrame:
    """Extend `audit_dates` with the differences between the stored mart and usage recomputed from landing lines."""
    raw_daily = raw_usage.daily_usage(raw_usage.read_raw_events(lines, lake.settings))
    diff_df = raw_usage.compare_with_mart(
        lake[DAILY_USAGE].read(), raw_daily, per=["usage_date"]
    )
    audit_df = audit_dates(lake)
    *audit_cols, consistent_col = audit_df.columns
    unmatched_counts = (
        coalesce(name, lit(0)).alias(name) for name in ("only_in_gold", "only_in_raw")
    )
    joined_df = audit_df.join(
        diff_df, format_date("event_date") == col("usage_date"), "left"
    )
    return joined_df.select(
        *audit_cols, *unmatched_counts, "max_diff_cost_usd", consistent_col
    )


def repair(lake: Lake) -> list[Day]:
    """Rebuild and return the inconsistent dates, failing if any remain. Other partitions are not rewritten."""
    with lake.log.step(STAGE, FACT_USAGE.name) as step:
        dates = _find_inconsistent_dates(lake)
        step.counts = {"dates_rebuilt": len(dates)}
        if dates:
            events.rebuild_from_bronze(lake, masters.read_dimensions(lake), dates)
            if lake[SERVING_DAILY].exists():
                serving.publish_daily_usage(lake, dates)
            if remaining := _find_inconsistent_dates(lake):
                raise CheckFailedError(
                    f"these dates are still inconsistent after their rebuild: {remaining}"
                )
    return dates


def _find_inconsistent_dates(lake: Lake) -> list[Day]:
    inconsistent_df = audit_dates(lake).filter("NOT consistent").orderBy("event_date")
    return [
        day for (day,) in inconsistent_df.select(format_date("event_date")).collect()
    ]
