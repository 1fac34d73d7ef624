"""Silver master data: dimensions and small fact tables built from cleaned source snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, expr, lit, sha2

from meterlake.functions.dates import month_start
from meterlake.functions.hashing import record_hash
from meterlake.functions.measures import is_out_of_range, null_if_out_of_range
from meterlake.functions.parsing import parse_json
from meterlake.functions.text import normalise_currency_code, normalise_category
from meterlake.operators.history import merge_history
from meterlake.operators.snapshots import (
    deduplicate_snapshots,
    get_current_records,
    get_latest_snapshot_per_period,
)
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.schemas import (
    BILLING,
    ORGS,
    RESOURCES,
    SNAPSHOT_ARRIVAL,
    SURVEYS,
    TICKETS,
    TOUCHES,
    USERS,
)

PERSONAL_DATA_TAG = "pii:true"


def org_history(
    snapshots: DataFrame,
    stored_history: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the SCD Type 2 organisation history by merging cleaned snapshots into the stored history, if any."""
    attributes = {
        name: data_type
        for name, data_type in ORGS.fields.items()
        if name not in ORGS.key
    }
    plan_tier = normalise_category("plan_tier")
    cleaned = (
        deduplicate_snapshots(snapshots, ORGS.key)
        .select(*ORGS.fields, *SNAPSHOT_ARRIVAL)
        .withColumns(
            {
                "hq_region": normalise_category("hq_region"),
                "plan_tier": plan_tier,
                "nps_score": null_if_out_of_range("nps_score", settings.nps_range),
                "flag_nps_out_of_range": is_out_of_range(
                    "nps_score", settings.nps_range
                ),
                "flag_plan_incoherent": (plan_tier == "enterprise")
                != col("is_enterprise"),
            }
        )
    )
    if stored_history is None:
        # The merge reuses this shuffle. Hash afterwards: hashes compress poorly and would nearly double its size.
        cleaned = cleaned.repartition(*ORGS.key)
    history = merge_history(
        stored_history,
        cleaned.withColumn("record_hash", record_hash(attributes)),
        ORGS.key,
    )
    return history.withColumn("ingest_date", col("valid_from"))


def users(snapshots: DataFrame) -> DataFrame:
    """Return the current users, replacing each email address with its hash."""
    return (
        get_current_records(snapshots, USERS.key)
        .withColumns(
            {
                "email_hash": sha2(normalise_category("email"), 256),
                "flag_login_inconsistent": expr("last_login < created_at"),
            }
        )
        .drop("email")
    )


def resources(snapshots: DataFrame) -> DataFrame:
    """Return the current resources with tags parsed into an array, which is empty if they cannot be parsed."""
    return (
        get_current_records(snapshots, RESOURCES.key)
        .withColumns(
            {
                "service": normalise_category("service"),
                "cloud_region": normalise_category("cloud_region"),
                "tags": coalesce(parse_json("tags_json", "array<string>"), array()),
            }
        )
        .withColumn(
            "resource_has_pii",
            coalesce(array_contains("tags", PERSONAL_DATA_TAG), lit(False)),
        )
        .drop("tags_json")
    )


def invoices(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated invoices from the latest snapshot of each billing month."""
    return get_latest_snapshot_per_period(
        deduplicate_snapshots(snapshots, BILLING.key), "billing_month"
    )


def billing(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert current invoices to USD. A suspicious rate is flagged but still applied, as the customer paid it."""
    currency = normalise_currency_code("currency")
    amount_columns = {
        "subtotal_usd": "subtotal",
        "credits_usd": "credits",
        "taxes_usd": "taxes",
        "total_usd": "total_local",
    }
    return (
        invoices(snapshots)
        .withColumns(
            {
                "currency": currency,
                "credits": expr("coalesce(credits, CAST(0 AS decimal(12,2)))"),
                "flag_credits_imputed": col("credits").isNull(),
                "flag_credit_note": col("subtotal") < 0,
                "flag_fx_suspicious": (currency == "USD")
                & is_out_of_range("exchange_rate_to_usd", settings.usd_rate_range),
            }
        )
        .withColumn("total_local", expr("subtotal - credits + taxes"))
        .withColumns(
            {
                usd_column: _convert_to_usd(local_column)
                for usd_column, local_column in amount_columns.items()
            }
        )
    )


def tickets(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the current support tickets. Out-of-range CSAT scores are flagged and set to null."""
    return get_current_records(snapshots, TICKETS.key).withColumns(
        {
            "category": normalise_category("category"),
            "severity": normalise_category("severity"),
            "csat": null_if_out_of_range("csat", settings.csat_range),
            "flag_csat_out_of_range": is_out_of_range("csat", settings.csat_range),
            "ticket_month": month_start("created_at"),
        }
    )


def marketing_touches(snapshots: DataFrame) -> DataFrame:
    """Return the current marketing touches, flagging conversions without a click."""
    return get_current_records(snapshots, TOUCHES.key).withColumns(
        {
            "campaign": normalise_category("campaign"),
            "channel": normalise_category("channel"),
            "flag_converted_without_click": expr(
                "converted IS TRUE AND clicked IS NOT TRUE"
            ),
            "touch_month": month_start("touch_date"),
        }
    )


def nps_responses(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the current NPS responses. Out-of-range scores are flagged and set to null."""
    return get_current_records(snapshots, SURVEYS.key).withColumns(
        {
            "nps_score": null_if_out_of_range("nps_score", settings.nps_range),
            "flag_nps_out_of_range": is_out_of_range("nps_score", settings.nps_range),
            "survey_month": month_start("survey_date"),
        }
    )


def _convert_to_usd(amount: str) -> Column:
    """Multiply an amount by the 10-decimal exchange rate exactly, then round once to cents. Return null on overflow.

    Spark rounds a product early unless the operands' combined precision is at most 37, which holds for any rate below
    1e13. A larger rate overflows the result unless the amount is below 1,000, which leaves enough digits for the rate.
    """

    def build_product_sql(amount_precision: int) -> str:
        rate = f"try_cast(exchange_rate_to_usd AS decimal({37 - amount_precision},10))"
        return f"try_cast(try_cast({amount} AS decimal({amount_precision},2)) * {rate} AS decimal(18,2))"

    zero_amount_sql = f"CASE WHEN {amount} = 0 AND exchange_rate_to_usd IS NOT NULL THEN CAST(0 AS decimal(18,2)) END"
    return expr(
        f"coalesce({build_product_sql(14)}, {build_product_sql(5)}, {zero_amount_sql})"
    )
