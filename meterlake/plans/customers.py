"""Revenue, support, marketing and customer health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    isnull,
)

from meterlake.functions.dates import month_start
from meterlake.functions.measures import alias_columns, rounded_total, total
from meterlake.functions.text import normalise_category
from meterlake.operators.regression import with_out_of_fold_probability

CHURN_RISK_STAGES = ("at_risk", "churned")
TICKET_TREND_DAYS = 30
_RECENT_DAYS = 14


def monthly_revenue(billing: DataFrame) -> DataFrame:
    """Sum invoiced USD amounts per organisation and month, and count the invoices that need review."""
    amount_cols = ("subtotal_usd", "credits_usd", "taxes_usd", "total_usd")
    measures = alias_columns(
        invoices=count("*"),
        credit_notes=count_if("flag_credit_note"),
        fx_suspicious=count_if("flag_fx_suspicious"),
        unpriced=count_if(isnull("total_usd")),
        **{name: _money_total(name) for name in amount_cols},
    )
    return billing.groupBy("org_id", "billing_month").agg(*measures)


def compare_usage_with_billing(events: DataFrame, billing: DataFrame) -> DataFrame:
    """Reconcile metered cost with the invoiced subtotal for every organisation and month present in either input."""
    join_keys = ["org_id", "month_start"]
    grouped_usage = events.withColumn("month_start", month_start("event_date")).groupBy(
        *join_keys
    )
    grouped_billing = (
        billing.withColumn("month_start", month_start("billing_month"))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
    )
    joined_df = grouped_usage.agg(
        rounded_total("cost_usd").alias("usage_cost_usd")
    ).join(
        grouped_billing.agg(_money_total("subtotal_usd").alias("billed_usd")),
        join_keys,
        "full_outer",
    )
    return joined_df.selectExpr(
        "*",
        "round(coalesce(CAST(billed_usd AS double), 0) - coalesce(usage_cost_usd, 0), 6) AS difference_usd",
        """CASE WHEN billed_usd IS NULL THEN 'usage_only' WHEN usage_cost_usd IS NULL THEN 'billing_only'
            ELSE 'both' END AS coverage""",
    )


def daily_tickets(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket counts, SLA breaches and CSAT by organisation, creation date and severity."""
    measures = [
        *_sla_measures(),
        *alias_columns(
            open_tickets=count_if(isnull("resolved_at")), avg_csat=avg("csat")
        ),
    ]
    return tickets.groupBy(
        "org_id", col("created_at").alias("ticket_date"), "severity"
    ).agg(*measures)


def ticket_trend(tickets: DataFrame, days: int = TICKET_TREND_DAYS) -> DataFrame:
    """Count tickets and SLA breaches per severity and day, over the `days` days ending on the latest ticket date."""
    start_date = date_sub(tickets.agg(F.max("created_at")).scalar(), days - 1)
    recent_tickets = tickets.filter(col("created_at") >= start_date)
    return recent_tickets.groupBy(
        "severity", col("created_at").alias("ticket_date")
    ).agg(*_sla_measures())


def campaign_conversions(touches: DataFrame) -> DataFrame:
    """Aggregate clicks and conversions by campaign and channel."""
    measures = alias_columns(
        touches=count("*"),
        clicked_touches=count_if("clicked"),
        conversions=count_if("converted"),
        conversions_without_click=count_if("flag_converted_without_click"),
        conversion_rate=count_if("converted") / count("*"),
    )
    return touches.groupBy("campaign", "channel").agg(*measures)


def monthly_nps(responses: DataFrame) -> DataFrame:
    """Compute survey response counts and average NPS per month."""
    measures = alias_columns(
        surveys=count("*"),
        orgs=count_distinct("org_id"),
        scored_surveys=count("nps_score"),
        avg_nps=avg("nps_score"),
        with_comment=count("survey_comment"),
    )
    return responses.groupBy("survey_month").agg(*measures)


def org_health(
    org_history: DataFrame,
    events: DataFrame,
    billing: DataFrame,
    users: DataFrame,
    tickets: DataFrame,
    responses: DataFrame,
    touches: DataFrame,
) -> DataFrame:
    """Return one row per organisation with its usage, revenue, user, support, NPS and conversion metrics."""
    org_metrics = _join_org_summaries(
        org_history,
        _aggregate_by_org(
            events, events=count("*"), usage_cost_usd=rounded_total("cost_usd")
        ),
        _aggregate_by_org(billing, revenue_usd=_money_total("total_usd")),
        _aggregate_by_org(users, active_users=count_if("active")),
        _aggregate_by_org(
            tickets,
            tickets=count("*"),
            sla_breaches=count_if("sla_breached"),
            avg_csat=avg("csat"),
        ),
        _aggregate_by_org(responses, avg_survey_nps=avg("nps_score")),
        _aggregate_by_org(touches, conversions=count_if("converted")),
    )
    additive_cols = [
        "events",
        "usage_cost_usd",
        "revenue_usd",
        "active_users",
        "tickets",
        "sla_breaches",
        "conversions",
    ]
    return org_metrics.fillna(0, additive_cols)


def churn_risk(
    org_history: DataFrame, events: DataFrame, tickets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Estimate each organisation's probability of being at risk or churned from support, NPS and usage features.

    Rates and means are smoothed toward a neutral prior, so a single ticket or response carries less weight than
    fifty. Predictions are out-of-fold, so no organisation is scored by a model trained on it.
    """
    is_recent = col("event_date") > date_sub(
        events.agg(F.max("event_date")).scalar(), _RECENT_DAYS
    )
    org_metrics = _join_org_summaries(
        org_history,
        _aggregate_by_org(
            tickets,
            tickets=count("*"),
            breaches=count_if("sla_breached"),
            unresolved=count_if(isnull("resolved_at")),
            ratings=count("csat"),
            rating_sum=total("csat"),
        ),
        _aggregate_by_org(
            responses, scores=count("nps_score"), score_sum=total("nps_score")
        ),
        _aggregate_by_org(
            events.withColumn("is_recent", is_recent),
            events=count("*"),
            recent_events=count_if("is_recent"),
            cost_usd=total("cost_usd"),
        ),
    ).fillna(0)
    features = {
        "ticket_volume": "log1p(tickets)",
        "breach_rate": "breaches / (tickets + 2)",
        "unresolved_rate": "unresolved / (tickets + 2)",
        "satisfaction": "rating_sum / (ratings + 1)",
        "satisfaction_unknown": "1 / (ratings + 1)",
        "promoter_score": "score_sum / (scores + 0.5D)",
        "promoter_score_unknown": "0.5D / (scores + 0.5D)",
        "spend": "log1p(greatest(cost_usd, 0))",
        "recent_activity": "recent_events / (events + 2)",
    }
    features_df = org_metrics.select(
        "org_id",
        normalise_category("lifecycle_stage")
        .isin(*CHURN_RISK_STAGES)
        .alias("is_troubled"),
        *[F.expr(expr).alias(name) for name, expr in features.items()],
    )
    scored_df = with_out_of_fold_probability(
        features_df, "org_id", list(features), "is_troubled"
    )
    return scored_df.selectExpr("org_id", "is_troubled", "probability AS risk_score")


def _aggregate_by_org(rows: DataFrame, /, **measures: Column) -> DataFrame:
    return rows.groupBy("org_id").agg(*alias_columns(**measures))


def _join_org_summaries(org_history: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left-join the summaries to the current organisations.

    All inputs have one row per organisation and are already partitioned by `org_id`, so the joins add no shuffle.
    """
    orgs = org_history.filter("is_current").select(
        "org_id", "plan_tier", "lifecycle_stage"
    )
    for summary in summaries:
        orgs = orgs.join(summary, "org_id", "left")
    return orgs


def _money_total(amount: str) -> Column:
    return total(amount).cast("decimal(28,2)")


def _sla_measures() -> list[Column]:
    breaches = count_if("sla_breached")
    return alias_columns(
        tickets=count("*"), sla_breaches=breaches, sla_breach_rate=breaches / count("*")
    )
