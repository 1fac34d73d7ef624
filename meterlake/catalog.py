"""Schema, key and partitioning definitions for every table in the lake.

Bronze holds typed raw input, Silver cleaned facts and dimensions, Gold the marts, and Serving copies of the marts
optimized for lookups. Quarantine holds every row rejected by a stage.
"""

from meterlake.sources import schemas
from meterlake.sources.schemas import (
    EVENT_ARRIVAL,
    EVENT_FIELDS,
    SNAPSHOT_ARRIVAL,
    columns,
)
from meterlake.storage.batch_table import BatchTableSpec
from meterlake.storage.serving_table import ServingTableSpec
from meterlake.storage.table import TableSpec

REJECT_REASON_COLUMNS = columns("rule_id string, reason string")
RAW_EVENT = (
    EVENT_FIELDS | columns("event_ts timestamp, event_date date") | EVENT_ARRIVAL
)
USAGE_EVENT = columns(
    """event_id string, event_ts timestamp, event_date date, org_id string, resource_id string,
    service string, cloud_region string, metric string, value_raw string, usage_value double, unit string,
    schema_version int, cost_usd double, requests double, cpu_hours double, storage_gb_hours double, carbon_kg double,
    genai_tokens double, flag_value_unparseable boolean, flag_unit_derived boolean, flag_cost_negative boolean,
    org_name string, industry string, plan_tier string, hq_region string, resource_state string,
    resource_has_pii boolean"""
)
DAILY_KEY = ("org_id", "usage_date", "service")

# Silver events and their quarantine table share a directory, so both are written in one pass over the largest input.
VALIDATED_EVENTS = "judged_events"

# Landing and Bronze

LANDING_LINES = BatchTableSpec(
    "landing",
    "usage_lines",
    schemas.USAGE_LINES,
    ("source_file", "line_no"),
    row_group_bytes=2**20,
)
LANDING_EVENTS = BatchTableSpec("landing", "usage_events", RAW_EVENT)
INGESTED_FILES = BatchTableSpec(
    "landing", "ingested_files", columns("ingest_ts timestamp, source_file string")
)
LOADED_FILES = BatchTableSpec(
    "landing",
    "loaded_files",
    columns("source_file string, total_bytes bigint, sha256 string"),
    ("source_file",),
)
ON_TIME_EVENTS = BatchTableSpec(
    "landing", "timely_events", RAW_EVENT | columns("newest_ts timestamp")
)
BRONZE_EVENTS = BatchTableSpec(
    "bronze",
    "usage_events",
    RAW_EVENT,
    ("event_id",),
    "event_date",
    indexed=("event_id", "event_date", *EVENT_ARRIVAL),
)
MERGED_EVENTS = TableSpec(
    "bronze",
    "merged_events",
    RAW_EVENT | columns("ingest_date date"),
    ("event_id",),
    "ingest_date",
    sorted_by=("event_id",),
    rebalanced=False,
)
BRONZE_SNAPSHOTS = {
    source.name: TableSpec(
        "bronze",
        source.name,
        source.fields | columns("record_hash string") | SNAPSHOT_ARRIVAL,
        (*source.key, partition_col),
        partition_col,
    )
    for source in schemas.SOURCES
    for partition_col in [
        "billing_month" if source is schemas.BILLING else "ingest_date"
    ]
}

# Quarantine

REJECTED_RECORDS = {
    source.name: TableSpec(
        "quarantine",
        f"bronze_{source.name}",
        REJECT_REASON_COLUMNS
        | columns("natural_key string, line_text string")
        | SNAPSHOT_ARRIVAL,
        partition="ingest_date",
    )
    for source in schemas.SOURCES
}
REJECTED_EVENTS = TableSpec(
    "quarantine",
    "silver_usage_events",
    REJECT_REASON_COLUMNS | columns("flag_cost_anomaly boolean") | RAW_EVENT,
    partition="event_date",
    shared_folder=VALIDATED_EVENTS,
)
LATE_EVENTS = TableSpec(
    "quarantine",
    "late_events",
    REJECT_REASON_COLUMNS | RAW_EVENT | columns("line_text string"),
    ("source_file", "line_no"),
)
MISSING_ID_EVENTS = BatchTableSpec(
    "quarantine", "merged_events", REJECT_REASON_COLUMNS | RAW_EVENT
)

# Silver

DIM_ORG = TableSpec(
    "silver",
    "dim_org",
    schemas.ORGS.fields
    | columns(
        """flag_nps_out_of_range boolean, flag_plan_incoherent boolean, record_hash string, valid_from date,
        valid_to date, is_current boolean"""
    ),
    ("org_id", "valid_from"),
    lineage=SNAPSHOT_ARRIVAL | columns("last_seen date"),
)
DIM_USER = TableSpec(
    "silver",
    "dim_user",
    columns(
        """user_id string, org_id string, email_hash string, user_role string, active boolean, created_at date,
        last_login date, flag_login_inconsistent boolean"""
    ),
    ("user_id",),
    lineage=SNAPSHOT_ARRIVAL,
)
DIM_RESOURCE = TableSpec(
    "silver",
    "dim_resource",
    columns(
        """resource_id string, org_id string, service string, cloud_region string, created_at date,
        resource_state string, tags array<string>, resource_has_pii boolean"""
    ),
    ("resource_id",),
    lineage=SNAPSHOT_ARRIVAL,
)
FACT_BILLING = TableSpec(
    "silver",
    "fact_billing",
    columns(
        """invoice_id string, org_id string, billing_month date, currency string, exchange_rate_to_usd double,
        subtotal decimal(12,2), credits decimal(12,2), taxes decimal(12,2), total_local decimal(14,2),
        subtotal_usd decimal(18,2), credits_usd decimal(18,2), taxes_usd decimal(18,2), total_usd decimal(18,2),
        flag_credits_imputed boolean, flag_credit_note boolean, flag_fx_suspicious boolean"""
    ),
    ("invoice_id", "billing_month"),
    "billing_month",
    lineage=SNAPSHOT_ARRIVAL,
)
FACT_USAGE = TableSpec(
    "silver",
    "fact_usage_events",
    USAGE_EVENT | EVENT_ARRIVAL,
    ("event_id",),
    "event_date",
    shared_folder=VALIDATED_EVENTS,
)
FACT_TICKETS = TableSpec(
    "silver",
    "fact_tickets",
    schemas.TICKETS.fields
    | columns("flag_csat_out_of_range boolean, ticket_month date"),
    ("ticket_id",),
    "ticket_month",
    lineage=SNAPSHOT_ARRIVAL,
)
FACT_MARKETING = TableSpec(
    "silver",
    "fact_marketing",
    schemas.TOUCHES.fields
    | columns("flag_converted_without_click boolean, touch_month date"),
    ("touch_id",),
    "touch_month",
    lineage=SNAPSHOT_ARRIVAL,
)
FACT_NPS = TableSpec(
    "silver",
    "fact_nps",
    schemas.SURVEYS.fields
    | columns("flag_nps_out_of_range boolean, survey_month date"),
    schemas.SURVEYS.key,
    "survey_month",
    lineage=SNAPSHOT_ARRIVAL,
)

# Gold

DAILY_USAGE = TableSpec(
    "gold",
    "gold_daily_usage",
    columns(
        """org_id string, usage_date date, service string, daily_cost_usd double, requests double,
        cpu_hours double, storage_gb_hours double, genai_tokens bigint, carbon_kg double, events bigint,
        events_value_unparseable bigint, max_schema_version int, org_name string, plan_tier string"""
    ),
    DAILY_KEY,
    "usage_date",
)
ANOMALY_MART = TableSpec(
    "gold",
    "cost_anomaly_mart",
    columns(
        """org_id string, usage_date date, service string, daily_cost_usd double, events bigint,
        anomalous_events bigint, anomalous_cost_usd double, max_abs_robust_z double, is_anomaly boolean,
        method string"""
    ),
    DAILY_KEY,
    "usage_date",
)
REVENUE = TableSpec(
    "gold",
    "revenue_by_org_month",
    columns(
        """org_id string, billing_month date, invoices bigint, credit_notes bigint, fx_suspicious bigint,
        unpriced bigint, subtotal_usd decimal(28,2), credits_usd decimal(28,2), taxes_usd decimal(28,2),
        total_usd decimal(28,2)"""
    ),
    ("org_id", "billing_month"),
    "billing_month",
)
GENAI_TOKENS = TableSpec(
    "gold",
    "genai_tokens_by_org_date",
    columns(
        """org_id string, usage_date date, events bigint, events_with_tokens bigint, genai_tokens bigint,
        cost_usd double"""
    ),
    ("org_id", "usage_date"),
    "usage_date",
)
DAILY_TICKETS = TableSpec(
    "gold",
    "tickets_by_org_date",
    columns(
        """org_id string, ticket_date date, severity string, tickets bigint, open_tickets bigint,
        sla_breaches bigint, sla_breach_rate double, avg_csat double"""
    ),
    ("org_id", "ticket_date", "severity"),
    "ticket_date",
)
COST_BASELINES = TableSpec(
    "gold",
    "cost_baselines",
    columns(
        "service string, metric string, baseline_median double, baseline_mad double"
    ),
    ("service", "metric"),
)
COST_ALERTS = BatchTableSpec(
    "gold",
    "cost_alerts",
    columns(
        """event_id string, org_id string, event_ts timestamp, service string, metric string, cost_usd double,
        baseline_median double, baseline_mad double, robust_z double"""
    ),
    ("event_id",),
)
DELIVERY_TIMES = BatchTableSpec(
    "gold",
    "delivery_times",
    columns("ingest_ts timestamp, events bigint, in_gold_at timestamp"),
)

# Serving

SERVING_DAILY = ServingTableSpec(
    "serving",
    "serving_daily",
    {
        name: data_type
        for name, data_type in DAILY_USAGE.columns.items()
        if name != "max_schema_version"
    },
    DAILY_KEY,
)
SERVING_TRAILING = ServingTableSpec(
    "serving",
    "serving_14d",
    columns(
        """org_id string, as_of_date date, service string, cost_14d_usd double, requests_14d double,
        window_start date"""
    ),
    ("org_id", "as_of_date", "service"),
)
SERVING_ANOMALIES = ServingTableSpec(
    "serving",
    "serving_anomalies",
    columns(
        """org_id string, usage_date date, service string, daily_cost_usd double, anomalous_events bigint,
        anomalous_cost_usd double, max_abs_robust_z double"""
    ),
    DAILY_KEY,
)
SERVING_REVENUE = ServingTableSpec(
    "serving", "serving_revenue", REVENUE.columns, REVENUE.key
)
SERVING_GENAI = ServingTableSpec(
    "serving", "serving_genai", GENAI_TOKENS.columns, GENAI_TOKENS.key
)
SERVING_TICKETS = ServingTableSpec(
    "serving",
    "serving_tickets",
    columns(
        "severity string, ticket_date date, tickets bigint, sla_breaches bigint, sla_breach_rate double"
    ),
    ("severity", "ticket_date"),
)

TABLES = (
    LANDING_LINES,
    LANDING_EVENTS,
    INGESTED_FILES,
    LOADED_FILES,
    ON_TIME_EVENTS,
    BRONZE_EVENTS,
    MERGED_EVENTS,
    *BRONZE_SNAPSHOTS.values(),
    *REJECTED_RECORDS.values(),
    REJECTED_EVENTS,
    LATE_EVENTS,
    MISSING_ID_EVENTS,
    DIM_ORG,
    DIM_USER,
    DIM_RESOURCE,
    FACT_BILLING,
    FACT_USAGE,
    FACT_TICKETS,
    FACT_MARKETING,
    FACT_NPS,
    DAILY_USAGE,
    ANOMALY_MART,
    REVENUE,
    GENAI_TOKENS,
    DAILY_TICKETS,
    COST_BASELINES,
    COST_ALERTS,
    DELIVERY_TIMES,
    SERVING_DAILY,
    SERVING_TRAILING,
    SERVING_ANOMALIES,
    SERVING_REVENUE,
    SERVING_GENAI,
    SERVING_TICKETS,
)
