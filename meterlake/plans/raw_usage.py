"""Compute daily usage directly from JSON lines, for independent reconciliation with the Gold mart.

This module deliberately shares no rules with the Silver pipeline. It ignores master data, takes dates verbatim from the
timestamp string, accepts costs sent as strings, and validates lines before deduplicating them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    substring,
    when,
)

from meterlake.catalog import DAILY_KEY
from meterlake.functions.measures import alias_columns, rounded_total
from meterlake.functions.parsing import parse_number
from meterlake.functions.text import normalise_category
from meterlake.operators.comparison import compare_tables
from meterlake.operators.dedup import flag_first_salted, keep_first
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.json_events import json_records
from meterlake.sources.schemas import EVENT_ARRIVAL, METRIC_UNITS

_TEXT_KEYS = ("event_id", "org_id", "timestamp", "service", "metric")
_NUMBER_KEYS = {"cost_usd": "cost_usd_increment"} | {
    key: key for key in ("value", "genai_tokens", "carbon_kg")
}
_DEDUP_ORDER = ("timestamp", *EVENT_ARRIVAL)
_AMOUNTS = ("cost_usd", *METRIC_UNITS, "genai_tokens", "carbon_kg")


def read_raw_events(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each non-blank line and record its rejection reason, if any, in `fault`."""
    parsed = json_records(
        lines, dict.fromkeys([*_TEXT_KEYS, *_NUMBER_KEYS.values()], "string")
    ).select(
        *EVENT_ARRIVAL,
        isnull("record").alias("is_broken"),
        *[f"record.{key}" for key in _TEXT_KEYS],
        *[
            parse_number(f"record.{key}").alias(name)
            for name, key in _NUMBER_KEYS.items()
        ],
    )
    rejection_reason = (
        when(col("is_broken"), "invalid_json")
        .when(
            expr("(event_id != '' AND org_id != '' AND `timestamp` != '') IS NOT TRUE"),
            "missing_key",
        )
        .when(
            isnull("cost_usd") | (col("cost_usd") < settings.cost_floor), "invalid_cost"
        )
    )
    return parsed.withColumn("fault", rejection_reason).drop("is_broken")


def classify_raw_events(raw_events: DataFrame) -> DataFrame:
    """Set `verdict` to the event's `fault`, or else `accepted` for an id's earliest valid event, or `duplicate`."""
    return flag_first_salted(
        raw_events, ["event_id", "fault"], _DEDUP_ORDER
    ).selectExpr(
        "source_file",
        "line_no",
        "coalesce(fault, IF(is_first, 'accepted', 'duplicate')) AS verdict",
        "event_id",
        "CASE WHEN is_first AND fault IS NULL THEN cost_usd END AS cost_usd",
    )


def verdict_counts(raw_events: DataFrame) -> DataFrame:
    """Return the `line_count` per `verdict`. Duplicates are derived from a distinct count, which avoids ranking."""
    reject_counts = {
        name: count_if(col("fault") == name)
        for name in ("invalid_json", "missing_key", "invalid_cost")
    }
    id_count = count_distinct(expr("CASE WHEN fault IS NULL THEN event_id END"))
    counts = raw_events.agg(
        *alias_columns(
            **reject_counts,
            duplicate=count_if(isnull("fault")) - id_count,
            accepted=id_count,
        )
    )
    return counts.unpivot([], None, "verdict", "line_count")


def daily_usage(raw_events: DataFrame) -> DataFrame:
    """Deduplicate valid raw events and aggregate them per organisation, raw date string and service."""
    deduplicated = keep_first(
        raw_events.filter("fault IS NULL"), ["event_id"], _DEDUP_ORDER
    ).withColumns(
        {
            "usage_date": substring("timestamp", 1, 10),
            "service": normalise_category(
                expr("coalesce(nullif(service, ''), 'unknown')")
            ),
            **{
                name: expr(f"CASE WHEN metric = '{name}' THEN value END")
                for name in METRIC_UNITS
            },
        }
    )
    return deduplicated.groupBy(*DAILY_KEY).agg(
        *alias_columns(
            **{name: rounded_total(name) for name in _AMOUNTS}, events=count("*")
        )
    )


def compare_with_mart(
    mart: DataFrame, raw_daily: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Summarise differences between the Gold mart and the raw aggregates, in one row or grouped by the `per` keys."""
    gold = mart.withColumns(
        {
            "usage_date": col("usage_date").cast("string"),
            "cost_usd": col("daily_cost_usd"),
        }
    )
    return compare_tables(
        gold,
        raw_daily,
        DAILY_KEY,
        [*_AMOUNTS, "events"],
        names=("gold", "raw"),
        per=per,
    )
