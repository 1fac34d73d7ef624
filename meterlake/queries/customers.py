"""Queries for revenue, support, marketing and customer health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake import catalog
from meterlake.jobs import marts, serving
from meterlake.jobs import masters as master_jobs
from meterlake.lake import Lake
from meterlake.plans import customers, masters
from meterlake.plans.events import valid_events
from meterlake.queries.inputs import load_dimensions, silver_events
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import BILLING, SURVEYS, TICKETS, TOUCHES, USERS
from meterlake.storage.scratch import materialize


def revenue_by_org_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write, validate and publish USD revenue per organisation and month."""
    lake = Lake.temporary(spark)
    master_jobs.load_billing(lake, Landing(spark, folder).snapshots(BILLING))
    marts.build_revenue(lake)
    serving.upsert(lake, catalog.SERVING_REVENUE, lake[catalog.REVENUE].read())
    return lake.contents(catalog.SERVING_REVENUE)


def usage_vs_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metered cost with invoiced amounts per organisation and month."""
    landing = Landing(spark, folder)
    return customers.compare_usage_with_billing(
        silver_events(landing), masters.billing(landing.snapshots(BILLING))
    )


def tickets_by_org_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the support mart: tickets, SLA breaches and CSAT per organisation, day and severity."""
    lake = Lake.temporary(spark)
    marts.build_daily_tickets(
        lake, masters.tickets(Landing(spark, folder).snapshots(TICKETS))
    )
    return lake.contents(catalog.DAILY_TICKETS)


def tickets_by_severity_day(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return daily ticket counts and SLA breach rates per severity for the last 30 days."""
    lake = Lake.temporary(spark)
    tickets = masters.tickets(Landing(spark, folder).snapshots(TICKETS))
    serving.upsert(lake, catalog.SERVING_TICKETS, customers.ticket_trend(tickets))
    return lake.contents(catalog.SERVING_TICKETS)


def campaign_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the marketing fact table and report clicks and conversions per campaign and channel."""
    lake = Lake.temporary(spark)
    master_jobs.load_marketing(lake, Landing(spark, folder).snapshots(TOUCHES))
    return customers.campaign_conversions(lake[catalog.FACT_MARKETING].read())


def nps_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load the NPS fact table and report the mean score per month."""
    lake = Lake.temporary(spark)
    master_jobs.load_nps(lake, Landing(spark, folder).snapshots(SURVEYS))
    return customers.monthly_nps(lake[catalog.FACT_NPS].read())


def org_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's health across usage, revenue, users, support, NPS and marketing."""
    landing = Landing(spark, folder)
    dimensions = load_dimensions(landing)
    return customers.org_health(
        dimensions.orgs,
        valid_events(landing.usage_events(), dimensions),
        masters.billing(landing.snapshots(BILLING)),
        masters.users(landing.snapshots(USERS)),
        masters.tickets(landing.snapshots(TICKETS)),
        masters.nps_responses(landing.snapshots(SURVEYS)),
        masters.marketing_touches(landing.snapshots(TOUCHES)),
    )


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn risk with a model trained on other customers' tickets, NPS and usage."""
    landing = Landing(spark, folder)
    dimensions = load_dimensions(landing)
    return customers.churn_risk(
        dimensions.orgs,
        materialize(
            valid_events(landing.usage_events(), dimensions).select(
                "org_id", "event_date", "cost_usd"
            )
        ),
        masters.tickets(landing.snapshots(TICKETS)),
        masters.nps_responses(landing.snapshots(SURVEYS)),
    )
