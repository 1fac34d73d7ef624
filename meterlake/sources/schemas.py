"""Explicit schemas for every source. Schemas are never inferred from the data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass


def columns(schema_text: str) -> dict[str, str]:
    """Parse `name type` pairs, separated by a comma and whitespace, into a mapping of column name to type."""
    return dict(pair.split() for pair in re.split(r",\s", schema_text))


def ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


@dataclass(frozen=True)
class Source:
    """A source system that exports snapshots of one table as CSV, with its fields in file order."""

    name: str
    key: tuple[str, ...]
    fields: dict[str, str]


ORGS = Source(
    "customer_orgs",
    ("org_id",),
    columns(
        """org_id string, org_name string, industry string, hq_region string, plan_tier string,
        is_enterprise boolean, signup_date date, sales_rep string, lifecycle_stage string, marketing_source string,
        nps_score double"""
    ),
)
USERS = Source(
    "org_users",
    ("user_id",),
    columns(
        """user_id string, org_id string, email string, user_role string, active boolean, created_at date,
        last_login date"""
    ),
)
RESOURCES = Source(
    "cloud_resources",
    ("resource_id",),
    columns(
        """resource_id string, org_id string, service string, cloud_region string, created_at date,
        resource_state string, tags_json string"""
    ),
)
BILLING = Source(
    "billing_monthly",
    ("invoice_id",),
    columns(
        """invoice_id string, org_id string, billing_month date, subtotal decimal(12,2), credits decimal(12,2),
        taxes decimal(12,2), currency string, exchange_rate_to_usd double"""
    ),
)
TICKETS = Source(
    "support_tickets",
    ("ticket_id",),
    columns(
        """ticket_id string, org_id string, category string, severity string, created_at date, resolved_at date,
        csat double, sla_breached boolean"""
    ),
)
TOUCHES = Source(
    "marketing_touches",
    ("touch_id",),
    columns(
        """touch_id string, org_id string, campaign string, channel string, touch_date date, clicked boolean,
        converted boolean"""
    ),
)
SURVEYS = Source(
    "nps_surveys",
    ("org_id", "survey_date"),
    columns("org_id string, survey_date date, nps_score double, survey_comment string"),
)
SOURCES = (ORGS, USERS, RESOURCES, BILLING, TICKETS, TOUCHES, SURVEYS)

# Both event versions share this schema: version 1 omits the last two fields.
EVENT_FIELDS = columns(
    """event_id string, event_time string, org_id string, resource_id string, service string,
    cloud_region string, metric string, value_raw string, unit string, cost_usd_increment double, schema_version int,
    carbon_kg double, genai_tokens double"""
)

# Event fields whose JSON key differs from their column name.
EVENT_JSON_KEYS = {
    "event_time": "timestamp",
    "cloud_region": "region",
    "value_raw": "value",
}

# Unit of measure for each usage metric.
METRIC_UNITS = {
    "requests": "count",
    "cpu_hours": "hours",
    "storage_gb_hours": "gb_hours",
}

# Ingestion metadata. Sorting by these columns, in this order, gives the arrival order of rows.
EVENT_ARRIVAL = columns("ingest_ts timestamp, source_file string, line_no bigint")
SNAPSHOT_ARRIVAL = columns("ingest_date date, source_file string, line_no bigint")

USAGE_LINES = columns("line_text string") | EVENT_ARRIVAL
CSV_LINES = columns("source_name string, line_text string") | SNAPSHOT_ARRIVAL
