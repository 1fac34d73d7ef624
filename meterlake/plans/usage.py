"""Usage and cost marts, and the reports derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    isnotnull,
    lit,
    row_number,
)

from meterlake.catalog import DAILY_KEY, SERVING_DAILY
from meterlake.functions.measures import alias_columns, rounded_total, total
from meterlake.operators.history import join_version_as_of
from meterlake.operators.ranking import top_rows, top_rows_per_group
from meterlake.settings import DEFAULTS


def with_usage_date(events: DataFrame) -> DataFrame:
    """Rename `event_date` to `usage_date`, the column name used in the marts."""
    return events.withColumnRenamed("event_date", "usage_date")


def daily_key_order() -> list[Column]:
    """Return the sort columns that break ties when ranking daily rows."""
    return [asc_nulls_last(name) for name in DAILY_KEY]


def daily_usage(
    events: DataFrame, org_attributes: Sequence[str] = ("org_name", "plan_tier")
) -> DataFrame:
    """Aggregate cost and usage per organisation, day and service.

    `org_attributes` must be constant within each organisation and date. Grouping by them, rather than
    aggregating them, keeps the aggregation hash-based.
    """
    measures = alias_columns(
        daily_cost_usd=rounded_total("cost_usd"),
        requests=total("requests"),
        cpu_hours=rounded_total("cpu_hours"),
        storage_gb_hours=rounded_total("storage_gb_hours"),
        genai_tokens=_total_tokens(),
        carbon_kg=rounded_total("carbon_kg"),
        events=count("*"),
        events_value_unparseable=count_if("flag_value_unparseable"),
        max_schema_version=F.max("schema_version"),
    )
    return with_usage_date(events).groupBy(*DAILY_KEY, *org_attributes).agg(*measures)


def trailing_cost(
    daily: DataFrame,
    as_of: date | str | None = None,
    days: int = DEFAULTS.trailing_days,
) -> DataFrame:
    """Sum cost and requests per organisation and service over the `days` ending on `as_of` (default: latest date)."""
    window_end = (
        daily.agg(F.max("usage_date")).scalar()
        if as_of is None
        else lit(as_of).cast("date")
    )
    return (
        daily.withColumn("as_of_date", window_end)
        .withColumn("window_start", date_sub("as_of_date", days - 1))
        .filter("usage_date >= window_start AND usage_date <= as_of_date")
        .groupBy("org_id", "as_of_date", "service", "window_start")
        .agg(
            *alias_columns(
                cost_14d_usd=rounded_total("daily_cost_usd", 4),
                requests_14d=total("requests"),
            )
        )
    )


def top_services(trailing_costs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` services by cost for each organisation and trailing window."""
    order = [desc("cost_14d_usd"), asc_nulls_last("service")]
    ranked = top_rows_per_group(
        trailing_costs, ["org_id", "as_of_date"], order, limit, name="cost_rank"
    )
    return ranked.select(
        "org_id",
        "cost_rank",
        "service",
        "cost_14d_usd",
        "requests_14d",
        "window_start",
        "as_of_date",
    )


def top_cost_days(daily: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` rows of the daily mart by cost."""
    return top_rows(
        daily.select(*SERVING_DAILY.columns),
        [desc("daily_cost_usd"), *daily_key_order()],
        limit,
    )


def rank_newest_first(daily: DataFrame) -> DataFrame:
    """Number each organisation's rows newest first, for lookups. A window has at most one row per day and service."""
    org_window = Window.partitionBy("org_id").orderBy(
        desc("usage_date"), asc_nulls_last("service")
    )
    return daily.withColumn("row_no", row_number().over(org_window))


def genai_tokens(events: DataFrame) -> DataFrame:
    """Aggregate tokens and cost of the generative AI service per organisation and day."""
    measures = alias_columns(
        events=count("*"),
        events_with_tokens=count("genai_tokens"),
        genai_tokens=_total_tokens(),
        cost_usd=rounded_total("cost_usd"),
    )
    return (
        with_usage_date(events)
        .filter("service = 'genai'")
        .groupBy("org_id", "usage_date")
        .agg(*measures)
    )


def service_usage(events: DataFrame) -> DataFrame:
    """Aggregate usage, active organisations and resources, cost and emissions per service and day."""
    amount_columns = (
        "requests",
        "cpu_hours",
        "storage_gb_hours",
        "cost_usd",
        "carbon_kg",
    )
    return (
        with_usage_date(events)
        .groupBy("usage_date", "service")
        .agg(
            *alias_columns(
                events=count("*"),
                active_orgs=count_distinct("org_id"),
                active_resources=count_distinct("resource_id"),
                **{name: rounded_total(name) for name in amount_columns},
                events_with_carbon=count("carbon_kg"),
            )
        )
    )


def cost_by_plan_at_use(events: DataFrame, org_history: DataFrame) -> DataFrame:
    """Aggregate daily cost by each organisation's plan and lifecycle stage as of the usage date.

    Events are pre-aggregated per organisation and day, so large customers do not skew the join.
    """
    by_org_day = with_usage_date(events).groupBy("org_id", "usage_date")
    versions = org_history.select(
        "org_id", "plan_tier", "lifecycle_stage", "valid_from", "valid_to"
    )
    daily_costs = by_org_day.agg(
        *alias_columns(events=count("*"), cost_usd=F.sum("cost_usd"))
    )
    return (
        join_version_as_of(daily_costs, versions, ["org_id"], "usage_date")
        .groupBy(
            "usage_date",
            isnotnull("valid_from").alias("has_version"),
            "plan_tier",
            "lifecycle_stage",
        )
        .agg(
            *alias_columns(
                events=F.sum("events"),
                orgs=count("*"),
                cost_usd=rounded_total("cost_usd"),
            )
        )
    )


def _total_tokens() -> Column:
    return total("genai_tokens").try_cast("bigint")
