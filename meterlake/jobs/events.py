"""Jobs that keep Silver events, their quarantine table and the daily mart in sync with the raw events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, when

from meterlake.catalog import BRONZE_EVENTS, DAILY_USAGE, FACT_USAGE, REJECTED_EVENTS
from meterlake.functions.dates import format_date, date_range, is_before, is_in_dates
from meterlake.jobs import CheckFailedError
from meterlake.lake import Lake
from meterlake.operators.joins import join_on, anti_join, prune_to_batch_keys, union_all
from meterlake.plans import events as event_plans
from meterlake.plans.events import Dimensions
from meterlake.plans.usage import daily_usage
from meterlake.session import run_concurrently
from meterlake.sources.schemas import EVENT_ARRIVAL
from meterlake.storage.scratch import intermediates, materialize
from meterlake.storage.table import Dates, Table


@intermediates()
def rebuild(
    lake: Lake,
    events: DataFrame,
    dimensions: Dimensions,
    dates: Dates = None,
    batch_id: int | None = None,
) -> None:
    """Rebuild Silver, quarantine and the daily mart from all raw events, optionally limited to the given dates."""
    dimensions = dimensions.for_lookups()
    dates = rebuild_silver(lake, events, dimensions, dates, batch_id)
    _write_mart(
        lake,
        dates,
        batch_id,
        names_from=dimensions if dimensions.both_broadcast else None,
    )


def rebuild_from_bronze(
    lake: Lake, dimensions: Dimensions, dates: Dates, batch_id: int | None = None
) -> None:
    """Rebuild the given dates from Bronze. For all other dates, only the event id index is read."""
    bronze = lake[BRONZE_EVENTS]
    events = union_all(
        [bronze.read(dates), bronze.index().filter(~is_in_dates("event_date", dates))]
    )
    rebuild(lake, events, dimensions, dates, batch_id)


def rebuild_range(
    lake: Lake,
    events: DataFrame,
    dimensions: Dimensions,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Rebuild an inclusive date range and return its dates. Other partitions are left untouched."""
    dates = date_range(start_date, end_date)
    rebuild(lake, events, dimensions, dates)
    return dates


@intermediates()
def rebuild_silver(
    lake: Lake,
    events: DataFrame,
    dimensions: Dimensions,
    dates: Dates = None,
    batch_id: int | None = None,
) -> Dates:
    """Rebuild only Silver and its quarantine table, and return the rebuilt dates."""
    dates = _filter_rebuildable_dates(lake, dates)
    other_events = None
    if dates is not None:
        in_scope = is_in_dates("event_date", dates)
        other_events = events.filter(~in_scope).select("event_id", *EVENT_ARRIVAL)
        events = events.filter(in_scope)
        other_events = materialize(
            prune_to_batch_keys(other_events, events, "event_id")
        )
    write_fn = partial(Table.overwrite_together, dates=dates)
    _write_silver(
        lake, events, other_events, dimensions.for_lookups(), write_fn, batch_id
    )
    return dates


@intermediates()
def extend(
    lake: Lake,
    new_events: DataFrame,
    prior_events: DataFrame,
    dimensions: Dimensions,
    dates: Dates,
    batch_id: int | None = None,
) -> None:
    """Append new events to Silver or quarantine, deduplicating against `prior_events`, and re-aggregate their dates."""
    dimensions = dimensions.for_lookups()
    _write_silver(
        lake, new_events, prior_events, dimensions, Table.append_together, batch_id
    )
    _write_mart(lake, dates, batch_id, names_from=dimensions)


def replay_quarantine(lake: Lake, dimensions: Dimensions) -> DataFrame:
    """Revalidate events quarantined for missing master data, and move those that now pass to Silver and the mart.

    Returns each revalidated event with its old and new reject reason. The quarantine table is rewritten last, so an
    interrupted run is completed by the next one.
    """
    silver = lake[FACT_USAGE]
    quarantine = lake[REJECTED_EVENTS]
    with lake.log.step("replay_quarantine", FACT_USAGE.name) as step:
        revalidated = materialize(
            event_plans.revalidate_quarantined(
                quarantine.read(), dimensions, lake.settings
            )
        )
        changed_dates = collect_set(
            when(
                expr("reason IS DISTINCT FROM first_reason"), format_date("event_date")
            )
        )
        step.rows_in, step.rows_quarantine, dates = revalidated.agg(
            count("*"), count("reason"), changed_dates
        ).first()
        step.rows_out = step.rows_in - step.rows_quarantine
        if dates:
            existing_events = prune_to_batch_keys(
                silver.read(dates), revalidated, "event_id"
            )
            silver.append(
                anti_join(
                    event_plans.usage_facts(revalidated), existing_events, ["event_id"]
                )
            )
            if lake[DAILY_USAGE].exists():
                _write_mart(lake, dates, names_from=dimensions)
            other_rejects = quarantine.read(dates).filter(
                col("rule_id") != event_plans.MASTER_DATA_RULE
            )
            still_rejected = event_plans.rejects(revalidated).filter(
                is_in_dates("event_date", dates)
            )
            quarantine.overwrite(
                other_rejects.select(still_rejected.columns).unionByName(
                    still_rejected
                ),
                dates,
            )
    return revalidated.selectExpr(
        "event_id",
        "org_id",
        "resource_id",
        "event_date",
        "cost_usd_increment AS cost_usd",
        "first_reason",
        "reason AS final_reason",
        "reason IS NULL AS released",
    )


def _filter_rebuildable_dates(lake: Lake, dates: Dates) -> Dates:
    """Exclude dates past Bronze retention. Silver and Gold retain them longer, and a rebuild would empty them."""
    bronze = lake[BRONZE_EVENTS]
    cutoff = bronze.retained_from()
    if cutoff is None:
        return dates
    return [
        day
        for day in (bronze.stored_dates() if dates is None else dates)
        if not is_before(day, cutoff)
    ]


@intermediates()
def _write_silver(
    lake: Lake,
    events: DataFrame,
    other_events: DataFrame | None,
    dimensions: Dimensions,
    write_fn: Callable[[Sequence[Table], DataFrame], list[int]],
    batch_id: int | None,
) -> None:
    """Route raw events to Silver or quarantine, and fail if the output row counts do not reconcile with the input."""
    with lake.log.step("silver_events", FACT_USAGE.name, batch_id) as step:
        specs = [
            replace(spec, rebalanced=False) for spec in (FACT_USAGE, REJECTED_EVENTS)
        ]
        df = event_plans.facts_and_rejects(
            event_plans.validate_for_storage(
                events, other_events, dimensions, lake.settings
            )
        )
        (step.rows_out, step.rows_quarantine), step.rows_in = run_concurrently(
            lake.spark,
            [lambda: write_fn([lake[spec] for spec in specs], df), events.count],
        )
        if step.rows_in != step.rows_out + step.rows_quarantine:
            raise CheckFailedError(
                f"Silver and its quarantine do not add up to their input: {step}"
            )


def _write_mart(
    lake: Lake,
    dates: Dates,
    batch_id: int | None = None,
    names_from: Dimensions | None = None,
) -> None:
    """Aggregate the Silver events for the given dates into the daily mart.

    If the events were enriched at different times, `names_from` is required to get consistent organisation attributes.
    """
    with lake.log.step("gold_usage", DAILY_USAGE.name, batch_id) as step:
        events, spec = lake[FACT_USAGE].read(dates), DAILY_USAGE
        if names_from is None:
            mart = daily_usage(events)
        else:
            orgs = names_from.orgs.filter("is_current").select(
                "org_id", "org_name", "plan_tier"
            )
            daily_totals = daily_usage(events, org_attributes=())
            if names_from.both_broadcast:
                # A broadcast join needs no shuffle, so the names can be joined after rebalancing for the write.
                daily_totals, spec = daily_totals.hint(
                    "rebalance", spec.partition
                ), replace(spec, rebalanced=False)
            mart = join_on(daily_totals, orgs, ["org_id"], "left")
        step.rows_out, step.rows_in = run_concurrently(
            lake.spark, [lambda: lake[spec].overwrite(mart, dates), events.count]
        )
