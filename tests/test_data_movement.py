"""Tests for the shuffle volume, storage size and task parallelism of the event jobs."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from meterlake import catalog
from meterlake.jobs import events
from meterlake.operators import joins, lookups
from meterlake.operators.snapshots import deduplicate_snapshots
from meterlake.plans.masters import org_history
from meterlake.queries import get_queries_by_name
from meterlake.session import overriding
from meterlake.streaming import merge
from meterlake.streaming.deliveries import stage_deliveries
from tests import samples
from tests.comparing import assert_same_rows, rows_of
from tests.measuring import bytes_shuffled, rows_shuffled, spark_jobs

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FILLER_BYTES = 10_000


def make_filler(seed):
    """Return synthetic random text that dominates the row size and resists shuffle compression."""
    return random.Random(seed).randbytes(FILLER_BYTES // 2).hex()


def make_wide_events(count):
    return [samples.event(f"e{i}", unit=make_filler(i)) for i in range(count)]


def read_row_groups(folder):
    footers = [pq.read_metadata(file) for file in samples.data_files(folder)]
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


def test_bronze_date_partition_is_split_into_multiple_row_groups(spark, lake):
    bronze = lake[catalog.BRONZE_EVENTS]
    bronze.append(samples.make_dataframe(spark, "usage_events", make_wide_events(1500)))
    row_counts = [group.num_rows for group in read_row_groups(bronze.location)]
    assert sum(row_counts) == 1500 and max(row_counts) < 750


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        ("lake_inventory", 2),
        ("lake_evidence_export", 1),
        ("run_log", 1),
        ("gold_daily_usage", 1),
        ("silver_usage_events", 1),
    ],
)
def test_event_payloads_are_shuffled_once_per_target_table(
    spark, tmp_path, query, tables
):
    master_data = {
        "customer_orgs": [samples.org()],
        "cloud_resources": [samples.resource()],
    }
    folder = samples.write_landing(
        tmp_path,
        usage_events=[*make_wide_events(300), samples.event("e0")],
        **master_data,
    )
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        assert get_queries_by_name()[query](spark, folder).collect()
    assert bytes_shuffled(spark, job_ids) < (tables + 0.5) * 300 * FILLER_BYTES


@pytest.mark.parametrize(
    ("heap_bytes", "marked"),
    [(10**7, [True, True]), (10**5, [False, True]), (0, [False, False])],
)
def test_broadcasts_only_tables_that_fit_in_heap(
    spark, monkeypatch, heap_bytes, marked
):
    monkeypatch.setattr(joins, "smallest_heap_bytes", lambda _: heap_bytes)
    with overriding(spark, NO_AUTO_BROADCAST):
        tables = joins.broadcast_within_memory([spark.range(1000), spark.range(10)])
        joined_dfs = [
            joins.join_on(spark.range(5, 50), table, ["id"]) for table in tables
        ]
        assert [
            "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
            for df in joined_dfs
        ] == marked
        assert [df.count() for df in joined_dfs] == [45, 5]


@pytest.mark.parametrize(
    ("words", "most"), [(2**20, 1010), (16, 10_000)], ids=["roomy", "crowded"]
)
def test_split_by_hash_preserves_all_rows_regardless_of_filter_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    hashes = spark.range(0, 10_000, 10).select(xxhash64("id").alias("hash"))
    candidates, unmatched = map(
        rows_of, joins.split_by_hash(spark.range(10_000), xxhash64("id"), hashes)
    )
    assert_same_rows([*candidates, *unmatched], zip(range(10_000)))
    assert all(row_id % 10 for (row_id,) in unmatched) and len(candidates) < most


def test_pruning_to_large_batch_shuffles_only_candidate_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        actual = rows_of(
            joins.prune_to_batch_keys(
                spark.range(10_000), spark.range(0, 10_000, 100), "id"
            )
        )
    assert_same_rows(actual, zip(range(0, 10_000, 100)))
    assert rows_shuffled(spark, job_ids) < 1000


def test_silver_files_are_compressed(spark, lake):
    events.rebuild_silver(
        lake,
        samples.make_dataframe(spark, "usage_events", make_wide_events(300)),
        samples.dimensions(spark),
    )
    assert (
        sum(file.stat().st_size for file in samples.data_files(lake.root))
        < 0.75 * 300 * FILLER_BYTES
    )


def test_staged_delivery_is_split_into_multiple_row_groups(spark, lake):
    lines = samples.make_dataframe(
        spark, "usage_lines", [samples.line(make_filler(i)) for i in range(1500)]
    )
    (delivery,) = stage_deliveries(lake[catalog.LANDING_LINES], lines.coalesce(1))
    row_counts = [group.num_rows for group in read_row_groups(delivery)]
    assert sum(row_counts) == 1500 and max(row_counts) < 750


def test_quarantine_replay_does_not_shuffle_silver_ids(spark, lake):
    rows = [
        *(samples.event(f"e{i}") for i in range(2000)),
        samples.event("e1+", org_id="newcomer"),
    ]
    events.rebuild_silver(
        lake,
        samples.make_dataframe(spark, "usage_events", rows),
        samples.dimensions(spark),
    )
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        events.replay_quarantine(
            lake, samples.dimensions(spark, [samples.org(), samples.org("newcomer")])
        )
    assert lake[catalog.FACT_USAGE].read().count() == 2001
    assert rows_shuffled(spark, job_ids) < 200


def test_merge_batch_shuffles_once_and_writes_in_parallel(spark, lake):
    merged_table = lake[catalog.MERGED_EVENTS]
    merged_table.create()
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        assert (
            merge.merge_batch(
                lake,
                samples.make_dataframe(spark, "usage_events", make_wide_events(300)),
                0,
            )
            == 300
        )
    assert len(samples.data_files(merged_table.location)) > 1
    assert bytes_shuffled(spark, job_ids) < 1.5 * 300 * FILLER_BYTES


def test_event_payloads_are_shuffled_once_when_master_data_cannot_be_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "smallest_heap_bytes", lambda _: 0)
    master_data = {
        "customer_orgs": [samples.org()],
        "cloud_resources": [samples.resource()],
    }
    invalid_events = [
        samples.event("e0"),
        samples.event("a", None),
        samples.event("b", org_id=None),
    ]
    folder = samples.write_landing(
        tmp_path, usage_events=[*make_wide_events(300), *invalid_events], **master_data
    )
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        row_counts = dict(
            rows_of(
                get_queries_by_name()["lake_evidence_export"](spark, folder).select(
                    "report", "row_count"
                )
            )
        )
    assert (row_counts["silver_event_quarantine"], row_counts["top_cost_days"]) == (
        3,
        1,
    )
    assert bytes_shuffled(spark, job_ids) < 1.5 * 300 * FILLER_BYTES


@pytest.mark.parametrize("count", [0, 6000])
def test_lookups_by_period_match_left_joins_and_distribute_skewed_key(
    spark, monkeypatch, count
):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 400)
    df = spark.range(count).selectExpr(
        "id DIV 2 AS place",
        "nullif(place % 3, 0) AS week",
        "IF(place % 5 > 0, 1, nullif(place % 41, 0)) AS shop",
        "IF(place % 5 > 0, 1, nullif(place % 7, 0)) AS item",
    )
    shops = spark.range(30).selectExpr("id AS shop", "nullif(id, 2) AS floor")
    items = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "item bigint, label string"
    )
    actual_df = lookups.join_lookups_by_period(
        df, {"shop": shops, "item": items}, col("week"), ["place"], census=df
    )
    expected_df = joins.join_on(
        joins.join_on(df, shops, ["shop"], "left"), items, ["item"], "left"
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    partition_counts = rows_of(actual_df.groupBy(spark_partition_id(), "week").count())
    assert len({partition_id for partition_id, _, _ in partition_counts}) == len(
        partition_counts
    )
    assert all(row_count < 600 for _, _, row_count in partition_counts)


def test_initial_org_history_does_not_shuffle_hashes(spark):
    orgs_df = samples.make_dataframe(
        spark, "customer_orgs", [samples.org(str(i)) for i in range(20_000)]
    )
    with spark_jobs(spark) as dedup_job_ids:
        assert len(deduplicate_snapshots(orgs_df, ["org_id"]).collect()) == 20_000
    with spark_jobs(spark) as history_job_ids:
        assert len(org_history(orgs_df).collect()) == 20_000
    assert bytes_shuffled(spark, history_job_ids) < 2.5 * bytes_shuffled(
        spark, dedup_job_ids
    )


def test_org_names_are_shuffled_only_for_single_history_build(spark, tmp_path):
    orgs = [samples.org(str(i), org_name=make_filler(i)) for i in range(100)]
    rows = [samples.event(f"e{i}", org_id=str(i)) for i in range(100)]
    master_data = {"customer_orgs": orgs, "cloud_resources": [samples.resource()]}
    folder = samples.write_landing(tmp_path, usage_events=rows, **master_data)
    with overriding(spark, NO_AUTO_BROADCAST), spark_jobs(spark) as job_ids:
        names = rows_of(
            get_queries_by_name()["gold_daily_usage"](spark, folder).select(
                "org_id", "org_name"
            )
        )
    assert_same_rows(names, [(org["org_id"], org["org_name"]) for org in orgs])
    assert bytes_shuffled(spark, job_ids) < 2.5 * 100 * FILLER_BYTES
