"""Test approximate, model-based and operational queries against brute-force results or partial reference SQL."""

from datetime import date

import numpy as np
import pytest

from meterlake.plans import event_profiles
from meterlake.queries import anomalies, customers, operations, profiles, sql, streams
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of

SQL_STATEMENTS = sql.load_statements()


def run_named_query(dataset_dir, query_name, columns="*", clauses=""):
    with connect(dataset_dir) as connection:
        return rows_of(
            connection.sql(
                f"SELECT {columns} FROM ({SQL_STATEMENTS[query_name]}) {clauses}"
            )
        )


def size(dataset_dir, query_name):
    return run_named_query(dataset_dir, query_name, "count(*)")[0][0]


def get_costs_by_group(dataset_dir):
    groups = brute_force.group_rows(
        run_named_query(dataset_dir, "valid_events", "service, metric, cost_usd"), 2
    )
    return {group: np.array(rows).ravel() for group, rows in groups.items()}


@pytest.fixture(scope="module")
def larger_folder(data_dir):
    return str(data_dir / "sf0.01")


def test_iterated_baselines_match_brute_force(spark, awkward_folder):
    baselines = {
        group: brute_force.trimmed(costs)
        for group, costs in get_costs_by_group(awkward_folder).items()
    }
    expected = [
        (*group, *stats[:-1], round(stats[-1], 6)) for group, stats in baselines.items()
    ]
    assert_same_rows(
        rows_of(anomalies.iterated_cost_baselines(spark, awkward_folder)), expected
    )


def test_approximate_median_and_mad_are_within_rank_tolerance(spark, larger_folder):
    groups = get_costs_by_group(larger_folder)
    baselines_df = anomalies.approx_cost_baselines(spark, larger_folder)
    for service, metric, event_count, median, mad, outlier_count in rows_of(
        baselines_df
    ):
        costs = groups.pop((service, metric))
        deviations = np.abs(costs - median)
        assert event_count == len(costs)
        for values, estimate in ((costs, median), (deviations, mad)):
            assert (
                max((values < estimate).sum(), (values > estimate).sum())
                <= 0.501 * event_count + 1
            )
        assert outlier_count == ((0.6745 * deviations / mad > 3.5).sum() if mad else 0)
    assert not groups


def test_unit_cost_model_minimizes_mean_absolute_error(spark, awkward_folder):
    rows = run_named_query(
        awkward_folder,
        "valid_events",
        "service, metric, usage_value, cost_usd",
        "WHERE usage_value > 0",
    )
    groups = brute_force.group_rows(rows, 2)
    for service, metric, event_count, unit_cost, mae in rows_of(
        anomalies.unit_cost_model(spark, awkward_folder)
    ):
        usage, cost = np.array(groups.pop((service, metric))).T
        assert event_count == len(cost)
        assert mae == pytest.approx(np.abs(cost - unit_cost * usage).mean())
        assert mae == pytest.approx(
            min(np.abs(cost - slope * usage).mean() for slope in cost / usage)
        )
    assert not groups


def test_isolation_forest_ranks_outliers_first_and_matches_detector_comparison(
    spark, larger_folder
):
    scores_df = anomalies.isolation_forest_scores(spark, larger_folder)
    rows = rows_of(
        scores_df.select(
            "service", "metric", "anomaly_score", "cost_usd", "usage_value", "event_id"
        )
    )
    assert len(rows) == size(larger_folder, "valid_events")
    expected, auc_scores = [], []
    for group, events in brute_force.group_rows(rows, 2).items():
        events.sort(key=lambda event: (-event[0], event[3]))
        score, cost, usage = np.array([event[:3] for event in events], float).T
        is_cost_outlier = brute_force.is_outlier(cost)
        alert_count = int(is_cost_outlier.sum())
        overlap = int(is_cost_outlier[:alert_count].sum())
        jaccard = overlap / (2 * alert_count - overlap) if alert_count else None
        expected.append(
            (*group, len(events), alert_count, overlap, alert_count - overlap, jaccard)
        )
        if (
            len(events) >= 500
            and (is_outlier := is_cost_outlier | brute_force.is_outlier(usage)).sum()
            >= 10
        ):
            auc_scores.append(brute_force.area_under_curve(score, is_outlier))
    assert len(auc_scores) > 5 and min(auc_scores) > 0.95
    assert_same_rows(
        rows_of(anomalies.detector_comparison(spark, larger_folder)), expected
    )


def test_churn_model_outperforms_nps_baseline_and_is_calibrated(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    nps_by_org = dict(
        run_named_query(
            dataset_dir, "current_responses", "org_id, avg(nps_score)", "GROUP BY 1"
        )
    )
    rows = rows_of(customers.churn_risk_model(spark, dataset_dir))
    org_ids, labels, risks = zip(*[row for row in rows if row[1] is not None])
    baseline_auc = brute_force.area_under_curve(
        [-(nps_by_org.get(org_id) or 0) for org_id in org_ids], labels
    )
    assert len(rows) == size(dataset_dir, "org_health") and all(
        0 <= row[2] <= 1 for row in rows
    )
    assert brute_force.area_under_curve(risks, labels) > baseline_auc + 0.05
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.02)


def test_service_cost_percentiles_are_within_rank_tolerance(spark, awkward_folder):
    groups = brute_force.group_rows(
        run_named_query(awkward_folder, "timed_events", "service, cost_usd_increment"),
        1,
    )
    rows = sorted(rows_of(profiles.service_cost_percentiles(spark, awkward_folder)))
    assert [row[0] for row in rows] == list(range(1, len(groups) + 1))
    assert [row[3] for row in rows] == sorted((row[3] for row in rows), reverse=True)
    for _, service, event_count, total_cost, p50, p99, max_cost in rows:
        costs = np.sort([cost for (cost,) in groups[service,] if cost is not None])
        assert (event_count, total_cost, max_cost) == (
            len(groups[service,]),
            pytest.approx(costs.sum()),
            costs[-1],
        )
        for quantile, value in ((0.5, p50), (0.99, p99)):
            assert (
                np.abs(np.flatnonzero(costs == value) + 1 - quantile * len(costs)).min()
                <= 0.001 * len(costs) + 1
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, larger_folder):
    columns = "event_date, count(*), count(DISTINCT event_id), count(DISTINCT org_id), count(DISTINCT resource_id)"
    exact = run_named_query(
        larger_folder,
        "timed_events",
        columns,
        "WHERE event_date IS NOT NULL GROUP BY ROLLUP (1)",
    )
    estimates = {
        row[0]: row[1:]
        for row in rows_of(profiles.approx_daily_distincts(spark, larger_folder))
    }
    assert len(estimates) == len(exact)
    for day, row_count, *distinct_counts in exact:
        assert estimates[day] == (
            row_count,
            *[pytest.approx(count, rel=0.03, abs=1) for count in distinct_counts],
        )


def test_approximate_distinct_counts_ignore_row_order_and_duplicates(spark):
    id_exprs = (
        "CAST(id AS string) AS event_id",
        "CAST(id % 5000 AS string) AS org_id",
        "'' AS resource_id",
    )
    events_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "DATE '2025-08-01' AS event_date", *id_exprs
    )
    baseline, *variants = (
        set(rows_of(event_profiles.daily_distincts(df).drop("row_count")))
        for df in (
            events_df,
            events_df.sortWithinPartitions("org_id"),
            events_df.union(events_df).repartition(5),
        )
    )
    assert variants == [baseline, baseline]
    assert {row[-1] for row in baseline} == {1}


def test_bronze_keeps_record_from_first_on_time_batch_per_event_id(
    spark, awkward_folder
):
    bronze_df = streams.bronze_event_stream(spark, awkward_folder)
    on_time_rows = run_named_query(
        awkward_folder,
        "lagged_line_events",
        ", ".join(bronze_df.columns),
        "WHERE days_behind < 62",
    )
    assert set(rows_of(bronze_df)) <= set(on_time_rows)
    expected = run_named_query(
        awkward_folder, "first_timely_events", "event_id, ingest_ts"
    )
    assert_same_rows(rows_of(bronze_df.select("event_id", "ingest_ts")), expected)


def test_stream_progress_matches_input_batches(spark, awkward_folder):
    progress_df = streams.stream_progress(spark, awkward_folder)
    assert_matches_sql(
        progress_df.drop("state_rows", "duration_ms"),
        SQL_STATEMENTS["delivery_watermarks"],
        awkward_folder,
    )
    assert all(
        row.state_rows > 0 and row.duration_ms > 0 for row in progress_df.collect()
    )


def test_bronze_contains_all_keyed_events_after_reinjection(spark, awkward_folder):
    columns = "event_id, coalesce(min(ingest_ts) FILTER (days_behind < 7), min(ingest_ts)), min(days_behind) >= 7"
    expected = run_named_query(
        awkward_folder, "lagged_line_events", columns, "WHERE is_keyed GROUP BY 1"
    )
    assert_same_rows(
        rows_of(
            streams.late_event_reinjection(spark, awkward_folder).drop("event_date")
        ),
        expected,
    )


def test_reruns_and_backfill_are_idempotent(spark, awkward_folder):
    tables = {
        row[0]: row[1:]
        for row in rows_of(operations.rerun_check(spark, awkward_folder))
    }
    assert len(tables) == 12 and all(row[-1] for row in tables.values())
    assert tables["silver_event_quarantine"][3] is None
    for table, query_name in {
        "serving_daily": "lake_end_to_end",
        "bronze_event_stream": "first_timely_events",
    }.items():
        assert tables[table] == (*[size(awkward_folder, query_name)] * 3, 0, True)


def test_run_log_records_every_table_and_failed_stage(spark, awkward_folder):
    def count_rows(query_name):
        return size(awkward_folder, query_name)

    with connect(awkward_folder) as connection:
        count_sql = "SELECT count(DISTINCT org_id) FROM customer_orgs GROUP BY ingest_date ORDER BY ingest_date DESC"
        current_org_count = connection.sql(count_sql).fetchall()[0][0]
    valid_count = count_rows("valid_events")
    rejected_count = count_rows("silver_event_quarantine")
    assert_same_rows(
        rows_of(
            operations.run_log(spark, awkward_folder).drop(
                "error", "started_at", "duration_s"
            )
        ),
        [
            (
                1,
                "silver_masters",
                "dim_org",
                current_org_count,
                count_rows("silver_org_history"),
                None,
                "OK",
            ),
            (
                1,
                "silver_masters",
                "dim_user",
                *[count_rows("silver_users")] * 2,
                None,
                "OK",
            ),
            (
                1,
                "silver_masters",
                "dim_resource",
                *[count_rows("silver_resources")] * 2,
                None,
                "OK",
            ),
            (
                1,
                "silver_masters",
                "fact_billing",
                *[count_rows("silver_billing")] * 2,
                None,
                "OK",
            ),
            (
                1,
                "silver_events",
                "fact_usage_events",
                count_rows("timed_events"),
                valid_count,
                rejected_count,
                "OK",
            ),
            (
                1,
                "gold_usage",
                "gold_daily_usage",
                valid_count,
                count_rows("daily_usage"),
                None,
                "OK",
            ),
            (
                1,
                "anomalies",
                "cost_anomaly_mart",
                valid_count,
                count_rows("cost_anomaly_mart"),
                None,
                "OK",
            ),
            (2, "anomalies", "cost_anomaly_mart", None, None, None, "FAILED"),
        ],
    )


def test_inventory_reports_table_statistics(spark, awkward_folder):
    stats_queries = {
        "usage_events": (
            "timed_events",
            "count(*) - count(DISTINCT [event_id]), count(DISTINCT [event_date])",
        ),
        "silver_org_history": ("silver_org_history", "0, 0"),
        "silver_billing": ("silver_billing", "0, count(DISTINCT [billing_month])"),
        "silver_usage_events": ("valid_events", "0, count(DISTINCT event_date)"),
        "gold_daily_usage": ("daily_usage", "0, count(DISTINCT usage_date)"),
    }
    for table, *counts, file_count, total_bytes, avg_kb in rows_of(
        operations.lake_inventory(spark, awkward_folder)
    ):
        query_name, columns = stats_queries.pop(table)
        assert [tuple(counts)] == run_named_query(
            awkward_folder, query_name, f"count(*), {columns}"
        )
        assert file_count >= max(1, counts[2]) and avg_kb == pytest.approx(
            total_bytes / file_count / 1024, abs=0.05
        )
    assert not stats_queries


@pytest.mark.parametrize(
    ("export", "reports"),
    [(operations.lake_evidence_export, 9), (profiles.landing_profile_export, 13)],
)
def test_exported_reports_match_query_row_and_column_counts(
    spark, awkward_folder, export, reports
):
    rows = rows_of(export(spark, awkward_folder))
    assert len(rows) == reports
    for name, row_count, column_count in rows:
        expected = run_named_query(awkward_folder, name)
        assert (row_count, column_count) == (len(expected), len(expected[0])), name


def test_compaction_preserves_data_and_writes_one_file_per_partition(
    spark, awkward_folder
):
    columns = (
        "event_date, count(*), count(DISTINCT ingest_ts), count(DISTINCT event_id), "
    )
    columns += "round(coalesce(sum(cost_usd_increment), 0), 6)"
    rows = rows_of(operations.bronze_compaction(spark, awkward_folder))
    assert_same_rows(
        [row[:5] for row in rows],
        run_named_query(awkward_folder, "timed_events", columns, "GROUP BY 1"),
    )
    assert all(
        files_before >= batch_count and files_after == 1
        for _, _, batch_count, _, _, files_before, files_after in rows
    )


def test_purge_applies_retention_policy_per_zone(spark, awkward_folder):
    tables = {
        "usage_events": (
            "timed_events",
            "event_date",
            date(2024, 10, 1),
            date(2025, 8, 1),
        ),
        "silver_usage_events": (
            "valid_events",
            "event_date",
            date(2023, 10, 1),
            date(2024, 8, 1),
        ),
        "gold_daily_usage": (
            "daily_usage",
            "usage_date",
            date(2022, 11, 1),
            date(2023, 9, 1),
        ),
        "silver_event_quarantine": (
            "silver_event_quarantine",
            "event_date",
            date(2025, 8, 3),
            date(2026, 6, 3),
        ),
    }
    expected = []
    for table, (query_name, date_column, *cutoffs) in tables.items():
        row_dates = [
            day for (day,) in run_named_query(awkward_folder, query_name, date_column)
        ]
        for as_of, cutoff in zip((date(2025, 11, 1), date(2026, 9, 1)), cutoffs):
            purged_dates = [day for day in row_dates if day and day < cutoff]
            row_dates = [day for day in row_dates if not day or day >= cutoff]
            expected.append(
                (
                    as_of,
                    table,
                    cutoff,
                    len(purged_dates),
                    len(set(purged_dates)),
                    len(row_dates),
                )
            )
    assert_same_rows(
        rows_of(operations.retention_purge(spark, awkward_folder)), expected
    )
