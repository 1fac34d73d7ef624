"""Tests for the write scope and idempotency of batch jobs on a persistent lake."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from meterlake import catalog
from meterlake.jobs import (
    CheckFailedError,
    audit,
    events,
    marts,
    masters,
    repair,
    reports,
    serving,
    snapshots,
    stages,
)
from meterlake.plans import customers
from meterlake.plans.anomalies import anomaly_mart
from meterlake.plans.events import valid_events
from meterlake.sources import schemas
from meterlake.sources.landing import Landing
from meterlake.storage.csv_export import read_csv
from meterlake.storage.location import Location
from meterlake.storage.table import MissingTableError
from tests.comparing import assert_same_rows, rows_of
from tests.samples import (
    csv_file,
    data_files,
    dimensions,
    event,
    event_line,
    make_dataframe,
    invoice,
    line,
    org,
    resource,
    store_dimensions,
    write_landing,
)

AUG_1, AUG_2, AUG_3 = (date(2025, 8, day) for day in (1, 2, 3))


def stored(lake, spec, *columns):
    return rows_of(lake[spec].read().select(*columns))


def test_snapshot_reload_overwrites_records_and_rejects_for_its_date_only(spark, lake):
    def load_snapshot(ingest_date, *lines):
        snapshots.ingest_csv_lines(
            lake,
            make_dataframe(
                spark, "csv_lines", csv_file(schemas.SURVEYS, lines, ingest_date)
            ),
        )

    load_snapshot(AUG_1, "old,2025-07-01,1,")
    aug_1_files = data_files(lake.root)
    load_snapshot(
        AUG_2,
        "kept,2025-07-01,1,",
        "withdrawn,2025-07-01,1,",
        "mended,2025-07-01,high,",
    )
    load_snapshot(AUG_2, "kept,2025-07-01,1,", "mended,2025-07-01,9,")

    org_ids = stored(lake, catalog.BRONZE_SNAPSHOTS["nps_surveys"], "org_id")
    assert_same_rows(org_ids, [("old",), ("kept",), ("mended",)])
    assert stored(lake, catalog.REJECTED_RECORDS["nps_surveys"], "line_text") == []
    assert aug_1_files <= data_files(lake.root)
    log_df = lake.log.read().filter("table_name = 'nps_surveys'").orderBy("started_at")
    assert rows_of(log_df.select("rows_in", "rows_out", "rows_quarantine")) == [
        (1, 1, 0),
        (3, 2, 1),
        (2, 2, 0),
    ]


def test_billing_restatement_overwrites_only_its_month(spark, lake):
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    original = [
        invoice("june", AUG_1, billing_month=june),
        invoice("withdrawn", AUG_1, billing_month=july),
    ]
    restated = [
        invoice(invoice_id, AUG_2, billing_month=july)
        for invoice_id in ("july", "july", None)
    ]
    snapshots.ingest_typed_snapshots(
        lake, schemas.BILLING, make_dataframe(spark, "billing_monthly", original)
    )
    bronze_spec = catalog.BRONZE_SNAPSHOTS["billing_monthly"]
    june_files = data_files(lake[bronze_spec].location / f"billing_month={june}")

    for _ in range(2):
        snapshots.ingest_typed_snapshots(
            lake, schemas.BILLING, make_dataframe(spark, "billing_monthly", restated)
        )

    assert_same_rows(stored(lake, bronze_spec, "invoice_id"), [("june",), ("july",)])
    assert_same_rows(
        stored(lake, catalog.REJECTED_RECORDS["billing_monthly"], "rule_id"),
        [("B01",), ("B02",)],
    )
    assert june_files and june_files <= data_files(lake.root)


def test_older_export_does_not_overwrite_restated_month(spark, lake):
    older_export = [
        invoice("august", AUG_1),
        invoice("july", AUG_1, billing_month=date(2025, 7, 1)),
    ]
    for export in ([invoice("august", AUG_2, "200")], older_export):
        snapshots.ingest_typed_snapshots(
            lake, schemas.BILLING, make_dataframe(spark, "billing_monthly", export)
        )
    bronze_spec = catalog.BRONZE_SNAPSHOTS["billing_monthly"]
    assert dict(stored(lake, bronze_spec, "invoice_id", "subtotal")) == {
        "august": 200,
        "july": 100,
    }


def test_header_change_is_recorded_in_run_log(spark, lake):
    reordered = schemas.Source(
        "nps_surveys", (), dict(reversed(schemas.SURVEYS.fields.items()))
    )
    snapshots.ingest_csv_lines(
        lake,
        make_dataframe(
            spark, "csv_lines", csv_file(reordered, []) + csv_file(schemas.USERS, [])
        ),
    )
    assert lake.log.read().filter("table_name = 'csv_lines'").first().counts == {
        "changed_headers_nps_surveys": 1
    }


def test_mart_is_not_written_when_reconciliation_fails(spark, lake, monkeypatch):
    masters.load_billing(lake, make_dataframe(spark, "billing_monthly", [invoice("a")]))
    original_monthly_revenue = customers.monthly_revenue
    monkeypatch.setattr(
        customers, "monthly_revenue", lambda df: original_monthly_revenue(df.union(df))
    )
    with pytest.raises(CheckFailedError):
        marts.build_revenue(lake)
    assert not lake[catalog.REVENUE].exists()


def test_repair_rebuilds_only_inconsistent_partitions(spark, lake):
    bronze = lake[catalog.BRONZE_EVENTS]
    mart = lake[catalog.DAILY_USAGE]
    store_dimensions(lake)
    rows = [
        event("a", "2025-08-01"),
        event("a", "2025-08-02"),
        event("b", "2025-08-02"),
    ]
    bronze.append(make_dataframe(spark, "usage_events", rows))
    events.rebuild(lake, bronze.read(), masters.read_dimensions(lake))
    aug_1_files = {file for file in data_files(lake.root) if f"={AUG_1}" in str(file)}
    mart.overwrite(mart.read([AUG_2]).withColumn("usage_date", lit(AUG_3)), [AUG_2])

    assert [repair.repair(lake.next_run()) for _ in range(2)] == [
        [str(AUG_2), str(AUG_3)],
        [],
    ]

    assert_same_rows(
        stored(lake, mart.spec, "usage_date", "events"), [(AUG_1, 1), (AUG_2, 1)]
    )
    assert aug_1_files <= data_files(lake.root)


def test_rebuild_range_clears_empty_partitions_and_deduplicates_against_other_dates(
    spark, lake
):
    rows = [event("a", "2025-08-01"), event("b", "2025-08-02")]
    rows += [
        event(event_id, "2025-08-03", resource_id="vm-2") for event_id in ("a", "c")
    ]
    raw_df = make_dataframe(spark, "usage_events", rows)
    events.rebuild(lake, raw_df, dimensions(spark))
    out_of_range_files = {
        file for file in data_files(lake.root) if f"={AUG_1}" in str(file)
    }

    events.rebuild_range(
        lake, raw_df, dimensions(spark, resources=[resource("vm-2")]), AUG_2, AUG_3
    )

    assert_same_rows(
        stored(lake, catalog.DAILY_USAGE, "usage_date", "events"),
        [(AUG_1, 1), (AUG_3, 1)],
    )
    assert_same_rows(
        stored(lake, catalog.REJECTED_EVENTS, "event_id", "reason"),
        [("a", "duplicate_event_id"), ("b", "unknown_resource")],
    )
    assert len(out_of_range_files) == 2 and out_of_range_files <= data_files(lake.root)


def test_quarantine_replay_releases_newly_valid_events_and_is_idempotent(spark, lake):
    rows = [
        event("fine"),
        event("early", resource_id="vm-2"),
        event("half", org_id="newco", resource_id="vm-9"),
    ]
    rows.append(event("free", cost_usd_increment=None))
    events.rebuild(lake, make_dataframe(spark, "usage_events", rows), dimensions(spark))
    updated_dims = dimensions(
        spark,
        [org(org_name="Acme Renamed"), org("newco")],
        [resource(), resource("vm-2")],
    )

    result_df = events.replay_quarantine(lake, updated_dims)

    assert_same_rows(
        rows_of(
            result_df.select("event_id", "first_reason", "final_reason", "released")
        ),
        [
            ("early", "unknown_resource", None, True),
            ("half", "unknown_org", "unknown_resource", False),
        ],
    )
    silver_rows = stored(lake, catalog.FACT_USAGE, "event_id", "org_name")
    assert_same_rows(silver_rows, [("fine", "Acme"), ("early", "Acme Renamed")])
    assert_same_rows(
        stored(lake, catalog.REJECTED_EVENTS, "reason"),
        [("missing_cost",), ("unknown_resource",)],
    )
    assert stored(lake, catalog.DAILY_USAGE, "org_name", "events") == [
        ("Acme Renamed", 2)
    ]
    files_before = data_files(lake.root)
    events.replay_quarantine(lake, updated_dims)
    assert data_files(lake.root) == files_before


def test_published_anomaly_is_removed_when_within_updated_baseline(spark, lake):
    def publish(costs):
        rows = [event(str(i), cost_usd_increment=cost) for i, cost in enumerate(costs)]
        silver_df = valid_events(
            make_dataframe(spark, "usage_events", rows), dimensions(spark)
        )
        serving.publish_anomalies(lake, anomaly_mart(silver_df))
        return stored(lake, catalog.SERVING_ANOMALIES, "anomalous_cost_usd")

    assert publish([1.0, 1.1, 1.2, 30.0]) == [(30.0,)]
    assert publish([1.0, 1.1, 1.2, 30.0, 20.0, 25.0]) == []


@pytest.mark.parametrize(
    "dates", [None, [AUG_1, AUG_3]], ids=["backfill", "chosen dates"]
)
def test_rebuild_preserves_dates_purged_from_bronze(spark, lake, dates):
    bronze = lake[catalog.BRONZE_EVENTS]
    bronze.append(
        make_dataframe(
            spark,
            "usage_events",
            [event("old", "2025-08-01"), event("new", "2025-08-03")],
        )
    )
    events.rebuild(lake, bronze.read(), dimensions(spark))
    bronze.retain_from(AUG_2)

    events.rebuild(
        lake, bronze.read(), dimensions(spark, [org(org_name="Renamed")]), dates
    )

    assert_same_rows(
        stored(lake, catalog.DAILY_USAGE, "usage_date", "org_name"),
        [(AUG_1, "Acme"), (AUG_3, "Renamed")],
    )


def test_export_includes_empty_reports_and_does_not_modify_tables(
    spark, lake, tmp_path
):
    events.rebuild(
        lake, make_dataframe(spark, "usage_events", [event("a")]), dimensions(spark)
    )
    lake[catalog.DIM_ORG].overwrite(dimensions(spark).orgs)
    marts.build_anomaly_mart(lake)
    files_before = data_files(lake.root)
    output_dir = Location(spark, tmp_path / "reports")

    first_export, second_export = (
        rows_of(reports.export_lake_reports(lake, output_dir)) for _ in range(2)
    )

    assert_same_rows(first_export, second_export)
    assert {("top_anomalies", 0, 9), ("top_cost_days", 1, 14)} <= set(first_export)
    assert data_files(lake.root) == files_before and (output_dir / "schemas").exists()


def test_raw_export_counts_rejects_and_prefers_valid_duplicate(spark, tmp_path):
    duplicates = [
        event_line("a", cost_usd_increment=cost) for cost in (-4.0, "1.5", 9.0)
    ]
    lines_df = make_dataframe(
        spark,
        "usage_lines",
        [*duplicates, event_line(""), line("{"), line("7"), line("")],
    )
    output_dir = Location(spark, tmp_path)
    assert rows_of(
        reports.export_raw_usage(lines_df, output_dir).select("events", "cost_usd")
    ) == [(1, 1.5)]
    counts = dict(rows_of(read_csv(output_dir / "verdict_counts", infer_types=True)))
    assert counts == {
        "invalid_json": 2,
        "missing_key": 1,
        "invalid_cost": 1,
        "duplicate": 1,
        "accepted": 1,
    }


def test_compare_audits_detects_row_count_increase(spark, lake):
    next_run = lake.next_run()
    for run in (lake, next_run):
        run[catalog.BRONZE_EVENTS].append(
            make_dataframe(spark, "usage_events", [event("a")])
        )
        audit.record_audit(run, {"events": catalog.BRONZE_EVENTS})
    comparison_df = audit.compare_audits(
        lake, {"first": lake.run_id, "second": next_run.run_id}
    )
    assert rows_of(comparison_df) == [("events", 1, 2, 1, False)]


def test_duplicate_dimension_keys_fail_silver_build(spark, lake):
    valid_dims = dimensions(spark)
    duplicated_dims = type(valid_dims)(
        valid_dims.orgs, valid_dims.resources.unionByName(valid_dims.resources)
    )
    with pytest.raises(CheckFailedError):
        events.rebuild(
            lake, make_dataframe(spark, "usage_events", [event("a")]), duplicated_dims
        )
    assert not lake[catalog.DAILY_USAGE].exists()


def test_run_stops_at_first_failed_stage(spark, lake, tmp_path):
    landing = Landing(spark, write_landing(tmp_path / "landing"))
    with pytest.raises(ValueError, match="unknown stages: platinum"):
        stages.run(lake, landing, ["platinum"])
    with pytest.raises(MissingTableError):
        stages.run(lake, landing, ["anomalies", "bronze_batch"])
    assert set(rows_of(lake.log.read().select("stage", "status"))) == {
        ("anomalies", "FAILED")
    }
