"""Publish marts to the serving tables and query those tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterlake import catalog
from meterlake.lake import Lake
from meterlake.plans import usage
from meterlake.storage.serving_table import ServingTableSpec
from meterlake.storage.table import Dates

STAGE = "serving"


def upsert(lake: Lake, spec: ServingTableSpec, rows: DataFrame) -> None:
    """Upsert rows by primary key, creating the table if it does not exist."""
    with lake.log.step(STAGE, spec.name) as step:
        step.rows_in = step.rows_out = lake[spec].upsert(rows)


def replace(lake: Lake, spec: ServingTableSpec, rows: DataFrame) -> None:
    """Overwrite a serving table with the given rows."""
    with lake.log.step(STAGE, spec.name) as step:
        step.rows_in = step.rows_out = lake[spec].overwrite(rows)


def publish_daily_usage(
    lake: Lake, dates: Dates = None, batch_id: int | None = None
) -> None:
    """Sync the daily usage mart to its serving table for the given dates (default: all), deleting stale rows."""
    serving_table = lake[catalog.SERVING_DAILY]
    with lake.log.step(STAGE, serving_table.spec.name, batch_id) as step:
        dates = dates if serving_table.exists() else None
        step.rows_out = serving_table.overwrite(
            lake[catalog.DAILY_USAGE].read(dates), dates
        )


def publish_trailing_cost(
    lake: Lake, daily_df: DataFrame, as_of: date | str | None = None
) -> None:
    """Publish trailing-window costs as of a date, fully replacing each published (org_id, as_of_date) group."""
    with lake.log.step(STAGE, catalog.SERVING_TRAILING.name) as step:
        trailing_df = usage.trailing_cost(daily_df, as_of, lake.settings.trailing_days)
        step.rows_out = lake[catalog.SERVING_TRAILING].replace_groups(
            trailing_df, ("org_id", "as_of_date")
        )


def publish_anomalies(lake: Lake, mart_df: DataFrame) -> None:
    """Publish the mart's anomalous rows. All dates are overwritten because new baselines can unflag any row."""
    replace(lake, catalog.SERVING_ANOMALIES, mart_df.filter("is_anomaly"))


def look_up_usage(
    lake: Lake, org_id: str | None, start_date: date, end_date: date
) -> DataFrame:
    """Return an organisation's daily cost and usage per service for an inclusive date range, newest first."""
    ranked_df = usage.rank_newest_first(
        lake[catalog.SERVING_DAILY].lookup(org_id, start_date, end_date)
    )
    measure_cols = (
        "daily_cost_usd",
        "requests",
        "cpu_hours",
        "storage_gb_hours",
        "genai_tokens",
        "events",
    )
    return ranked_df.select("row_no", *catalog.DAILY_KEY, *measure_cols)


def look_up_top_services(
    lake: Lake, org_id: str | None, as_of: date | str, top_n: int = 5
) -> DataFrame:
    """Return an organisation's top services by cost in the trailing window published for `as_of`."""
    return usage.top_services(
        lake[catalog.SERVING_TRAILING].lookup(org_id, as_of, as_of), top_n
    )
