"""Queries for Silver usage events, the daily mart and their downstream reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from meterlake import catalog
from meterlake.functions.dates import format_date
from meterlake.functions.measures import rounded_total
from meterlake.jobs import events as event_jobs
from meterlake.jobs import marts, reports, serving
from meterlake.lake import Lake
from meterlake.plans import raw_usage, usage
from meterlake.plans.events import valid_events
from meterlake.queries.inputs import load_dimensions, lake_with_silver, silver_events
from meterlake.sources.json_events import parse_events
from meterlake.sources.landing import Landing
from meterlake.storage.csv_export import read_csv, write_csv
from meterlake.storage.scratch import materialize, new_folder


def silver_usage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver fact table: the first arrival of each id, if valid, after correction and enrichment."""
    return (
        lake_with_silver(Landing(spark, folder))[catalog.FACT_USAGE]
        .read()
        .selectExpr(*catalog.USAGE_EVENT)
    )


def gold_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver, its quarantine and the daily mart, and return the stored mart."""
    landing = Landing(spark, folder)
    lake = Lake.temporary(spark)
    event_jobs.rebuild(lake, landing.usage_events(), load_dimensions(landing))
    return lake.contents(catalog.DAILY_USAGE)


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cost and usage by organisation, day and service in a single plan, without writing any tables."""
    return usage.daily_usage(silver_events(Landing(spark, folder))).selectExpr(
        *catalog.DAILY_USAGE.columns
    )


def daily_usage_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily mart as CSV, sorted by key, and read it back."""
    mart = daily_usage(spark, folder)
    return read_csv(
        write_csv(mart, new_folder(spark, "export"), "daily_usage", catalog.DAILY_KEY),
        mart.schema,
    )


def top_cost_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 combinations of organisation, day and service by cost."""
    return usage.top_cost_days(daily_usage(spark, folder))


def top_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organisation's top five services by trailing 14-day cost."""
    return usage.top_services(
        usage.trailing_cost(_materialize_daily_costs(spark, folder))
    )


def usage_range(
    spark: SparkSession,
    folder: str,
    org_id: str | None = None,
    start_date: date = date(2025, 8, 5),
    end_date: date = date(2025, 8, 7),
) -> DataFrame:
    """Publish the daily mart and look up a date range for an organisation, by default the one with most events."""
    lake = Lake.temporary(spark)
    mart = materialize(daily_usage(spark, folder))
    serving.upsert(lake, catalog.SERVING_DAILY, mart)
    if org_id is None:
        org_event_counts = mart.groupBy("org_id").agg(F.sum("events").alias("events"))
        top_org = org_event_counts.orderBy(desc("events"), "org_id").first()
        org_id = top_org.org_id if top_org else None
    return serving.look_up_usage(lake, org_id, start_date, end_date)


def top_services_lookup(
    spark: SparkSession, folder: str, org_id: str | None = None, count: int = 5
) -> DataFrame:
    """Publish 14-day costs and look up the top services by cost for an organisation, by default the top spender."""
    lake = Lake.temporary(spark)
    serving.publish_trailing_cost(lake, _materialize_daily_costs(spark, folder))
    by_org = (
        lake[catalog.SERVING_TRAILING]
        .read()
        .groupBy("org_id", format_date("as_of_date"))
    )
    org_costs = by_org.agg(rounded_total("cost_14d_usd", 4).alias("cost")).orderBy(
        desc("cost"), "org_id"
    )
    top_org_id, as_of, _ = org_costs.first() or (None, date.today(), 0)
    return serving.look_up_top_services(
        lake, top_org_id if org_id is None else org_id, as_of, count
    )


def genai_tokens_by_org_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish generative AI token usage and cost per organisation and day."""
    lake = Lake.temporary(spark)
    marts.build_genai_tokens(lake, silver_events(Landing(spark, folder)))
    serving.upsert(lake, catalog.SERVING_GENAI, lake[catalog.GENAI_TOKENS].read())
    return lake.contents(catalog.SERVING_GENAI)


def service_usage_and_carbon(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily usage, active customers, cost and carbon emissions per service."""
    return usage.service_usage(silver_events(Landing(spark, folder)))


def cost_by_plan_at_use(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily cost by each organisation's plan and lifecycle stage as of the usage date."""
    landing = Landing(spark, folder)
    dimensions = load_dimensions(landing)
    return usage.cost_by_plan_at_use(
        valid_events(landing.usage_events(), dimensions), dimensions.orgs
    )


def raw_event_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each JSON usage line as invalid JSON, missing key, invalid cost, duplicate or accepted."""
    return raw_usage.classify_raw_events(
        raw_usage.read_raw_events(Landing(spark, folder).usage_lines())
    )


def daily_usage_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cost and usage directly from the JSON lines, and export them as CSV with reject counts."""
    return reports.export_raw_usage(
        Landing(spark, folder).usage_lines(), new_folder(spark, "export")
    )


def gold_vs_raw_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the Gold mart with an independent aggregation of the same raw JSON lines."""
    landing = Landing(spark, folder)
    lines = landing.usage_lines()
    mart = usage.daily_usage(
        valid_events(parse_events(lines), load_dimensions(landing))
    )
    return raw_usage.compare_with_mart(
        mart, raw_usage.daily_usage(raw_usage.read_raw_events(lines))
    )


def _materialize_daily_costs(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        daily_usage(spark, folder).select(
            *catalog.DAILY_KEY, "daily_cost_usd", "requests"
        )
    )
