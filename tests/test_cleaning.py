"""Tests for the business rules, using small inputs and explicit expected results."""

from datetime import date
from decimal import Decimal

from meterlake.plans import admission, events, masters, usage
from meterlake.settings import Settings
from meterlake.sources import schemas
from tests.comparing import assert_same_rows, rows_of
from tests.samples import (
    csv_file,
    dimensions,
    event,
    export,
    make_dataframe,
    invoice,
    org,
)


def silver(spark, *rows, settings=Settings()):
    return events.valid_events(
        make_dataframe(spark, "usage_events", rows), dimensions(spark), settings
    )


def test_rejected_events_report_first_failed_rule(spark):
    rows = [
        event(None, "never", cost_usd_increment=None),
        event("clock", "never", cost_usd_increment=-9.0),
        event("clock"),
        event("refund", cost_usd_increment=-0.011, org_id=None),
        event("unpriced", cost_usd_increment=None),
        event("stranger", org_id="ACME", resource_id=None),
        event("orphan", resource_id=None),
        event("rounding", cost_usd_increment=-0.01),
    ]
    validated_df = events.validate_events(
        events.flag_first_arrivals(make_dataframe(spark, "usage_events", rows)),
        dimensions(spark),
    )
    assert rows_of(validated_df.orderBy("line_no").select("rule_id", "reason")) == [
        ("Q01", "null_event_id"),
        ("Q00", "invalid_time"),
        ("Q01", "duplicate_event_id"),
        ("Q02", "cost_below_floor"),
        ("Q02", "missing_cost"),
        ("Q05", "unknown_org"),
        ("Q05", "unknown_resource"),
        (None, None),
    ]


def test_cost_floor_is_configurable(spark):
    assert (
        silver(
            spark,
            event("refund", cost_usd_increment=-3.0),
            settings=Settings(cost_floor=-5),
        ).count()
        == 1
    )


def test_corrected_rows_are_retained_and_flagged(spark):
    corrected_df = silver(
        spark,
        event(
            "a",
            value_raw="3 units",
            unit=None,
            metric=" CPU_Hours",
            schema_version=None,
        ),
        event("b", value_raw=None, unit=None, metric="egress"),
        event("c", value_raw=" 2.5", unit="minutes"),
    ).select(
        "unit",
        "flag_unit_derived",
        "usage_value",
        "flag_value_unparseable",
        "cpu_hours",
        "schema_version",
    )
    assert_same_rows(
        rows_of(corrected_df),
        [
            ("hours", True, None, True, 0.0, 1),
            (None, True, None, False, 0.0, 2),
            ("minutes", False, 2.5, False, 2.5, 2),
        ],
    )


def test_daily_usage_aggregates_by_utc_day_and_truncates_tokens_after_summing(spark):
    mart = usage.daily_usage(
        silver(
            spark,
            event("a", "2025-08-10T23:59:59Z", genai_tokens=0.5, metric="requests"),
            event(
                "b", "2025-08-11T01:00:00+02:00", genai_tokens=1.75, service="COMPUTE "
            ),
            event("c", "2025-08-11T00:00:00Z"),
        )
    )
    assert_same_rows(
        rows_of(
            mart.select(
                "usage_date",
                "events",
                "daily_cost_usd",
                "requests",
                "cpu_hours",
                "genai_tokens",
            )
        ),
        [
            (date(2025, 8, 10), 2, 4.0, 4.0, 4.0, 2),
            (date(2025, 8, 11), 1, 2.0, 0.0, 4.0, 0),
        ],
    )


def test_trailing_cost_uses_14_day_window(spark):
    costs = {"2025-03-01": 100.0, "2025-03-02": 10.0, "2025-03-15": 1.0}
    mart = usage.daily_usage(
        silver(
            spark,
            *[event(day, day, cost_usd_increment=cost) for day, cost in costs.items()]
        )
    )
    assert rows_of(
        usage.trailing_cost(mart).select("window_start", "cost_14d_usd")
    ) == [(date(2025, 3, 2), 11.0)]
    assert usage.trailing_cost(mart, date(2025, 3, 14)).first().cost_14d_usd == 110.0


def test_usd_amounts_are_exact_and_rounded_once(spark):
    cases = {
        ("1.00", 1.005): "1.01",
        ("-1.00", 1.005): "-1.01",
        ("0.01", 0.4999999999): "0.00",
        ("0.01", 0.49999999996): "0.01",
        ("0.01", 1e15): "1e13",
        ("0.00", 1e300): "0",
        ("1000.00", 1e13): None,
    }
    rows = [
        invoice(str(n), subtotal=amount, exchange_rate_to_usd=rate)
        for n, (amount, rate) in enumerate(cases)
    ]
    billing_df = masters.billing(
        make_dataframe(spark, "billing_monthly", rows)
    ).orderBy("invoice_id")
    assert [row.total_usd for row in billing_df.collect()] == [
        usd and Decimal(usd) for usd in cases.values()
    ]


def test_suspicious_exchange_rate_is_flagged_but_still_applied(spark):
    rates = [("usd ", 1.02), ("USD", 0.99), ("EUR", 1.2), (None, 1.0), (None, 2.0)]
    rows = [
        invoice(str(n), currency=currency, exchange_rate_to_usd=rate)
        for n, (currency, rate) in enumerate(rates)
    ]
    billing_df = masters.billing(
        make_dataframe(spark, "billing_monthly", rows)
    ).orderBy("invoice_id")
    expected = [(True, 102), (False, 99), (False, 120), (False, 100), (None, 200)]
    assert rows_of(billing_df.select("flag_fx_suspicious", "total_usd")) == expected


def test_org_history_ignores_case_and_whitespace_changes(spark):
    rows = [
        org(day=date(2025, 1, day), plan_tier=plan)
        for day, plan in enumerate(["pro", " PRO", "enterprise"], 1)
    ]
    history_df = masters.org_history(make_dataframe(spark, "customer_orgs", rows))
    assert_same_rows(
        rows_of(history_df.select("plan_tier", "flag_plan_incoherent", "valid_to")),
        [("pro", False, date(2025, 1, 3)), ("enterprise", True, None)],
    )


def test_user_email_is_replaced_by_normalized_hash(spark):
    rows = [
        {"user_id": username, "email": username + "@mail.example ", **export()}
        for username in ("Kim", " kim")
    ]
    users = masters.users(make_dataframe(spark, "org_users", rows))
    assert "@" not in repr(users.collect())
    assert users.select("email_hash").distinct().count() == 1


def test_malformed_record_counts_for_deduplication_only_within_its_snapshot(spark):
    first_snapshot = csv_file(
        schemas.SURVEYS, ["acme,2025-01-01,high,", "acme,2025-01-01,9,", "acme,,9,", ""]
    )
    second_snapshot = csv_file(
        schemas.SURVEYS, ["acme,2025-01-01,9,"], date(2025, 9, 2)
    )
    validated_df = admission.validate_csv_lines(
        make_dataframe(spark, "csv_lines", first_snapshot + second_snapshot)
    ).orderBy("line_no")
    assert [row.reason for row in validated_df.collect()] == [
        "malformed",
        "duplicate_key",
        "null_key",
        None,
    ]
