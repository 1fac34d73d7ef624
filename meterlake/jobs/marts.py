"""Jobs that fully recompute Gold marts. Each reads its Silver table unless an input DataFrame is provided."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from meterlake import catalog
from meterlake.functions.measures import alias_columns, total
from meterlake.jobs import CheckFailedError
from meterlake.lake import Lake
from meterlake.plans import anomalies, customers, usage
from meterlake.storage.scratch import intermediates, materialize
from meterlake.storage.table import Table

STAGE = "gold_marts"


@intermediates()
def build_anomaly_mart(lake: Lake, events: DataFrame | None = None) -> None:
    """Rebuild the anomaly mart. All events are rescored because any new event can shift their baselines."""
    mart = lake[catalog.ANOMALY_MART]
    with lake.log.step("anomalies", mart.spec.name) as step:
        plan = partial(anomalies.anomaly_mart, settings=lake.settings)
        step.rows_out = _recompute_mart(mart, plan, lake[catalog.FACT_USAGE], events)
        measures = alias_columns(
            events=total("events"),
            anomalous_events=total("anomalous_events"),
            anomalous_rows=count_if("is_anomaly"),
        )
        step.counts = mart.read().agg(*measures).first().asDict()
        step.rows_in = step.counts["events"]


@intermediates()
def build_revenue(lake: Lake) -> None:
    """Build the monthly revenue mart. Fail if its invoice count or total in cents differs from the billing fact."""
    plan = _with_control_totals(
        customers.monthly_revenue, invoices=count("*"), total_usd=total("total_usd")
    )
    with lake.log.step(STAGE, catalog.REVENUE.name) as step:
        step.rows_out = _recompute_mart(
            lake[catalog.REVENUE], plan, lake[catalog.FACT_BILLING]
        )


def build_genai_tokens(lake: Lake, events: DataFrame | None = None) -> None:
    """Build the daily token and cost mart for the generative AI service."""
    with lake.log.step(STAGE, catalog.GENAI_TOKENS.name) as step:
        step.rows_out = _recompute_mart(
            lake[catalog.GENAI_TOKENS],
            usage.genai_tokens,
            lake[catalog.FACT_USAGE],
            events,
        )


@intermediates()
def build_daily_tickets(lake: Lake, tickets: DataFrame | None = None) -> None:
    """Build the daily support mart. Fail if its ticket or SLA breach counts differ from the ticket fact."""
    plan = _with_control_totals(
        customers.daily_tickets,
        tickets=count("*"),
        sla_breaches=count_if("sla_breached"),
    )
    with lake.log.step(STAGE, catalog.DAILY_TICKETS.name) as step:
        step.rows_out = _recompute_mart(
            lake[catalog.DAILY_TICKETS], plan, lake[catalog.FACT_TICKETS], tickets
        )


def _with_control_totals(
    plan: Callable[[DataFrame], DataFrame], **controls: Column
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a plan so that it fails unless each named output column sums to the corresponding input aggregate."""

    def run_and_validate(df: DataFrame) -> DataFrame:
        mart_df = materialize(plan(df))
        expected = df.agg(*alias_columns(**controls)).first()
        actual = mart_df.agg(*map(total, controls)).first()
        if tuple(actual) != tuple(expected):
            raise CheckFailedError(
                f"the mart adds up to {tuple(actual)}, but its input to {expected.asDict()}"
            )
        return mart_df

    return run_and_validate


def _recompute_mart(
    mart: Table,
    plan: Callable[[DataFrame], DataFrame],
    source: Table,
    input_df: DataFrame | None = None,
) -> int:
    return mart.overwrite(
        plan(source.read() if input_df is None else input_df),
        mart.dates_backed_by(source),
    )
