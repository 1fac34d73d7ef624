"""Test deduplication, validation rules, SCD2 history, ranking and checksums against plain Python results."""

import hashlib
import random
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from meterlake.operators.checksums import checksum_files
from meterlake.operators.comparison import count_duplicate_keys, compare_tables
from meterlake.operators.dedup import flag_first, keep_first
from meterlake.operators.history import join_version_as_of, merge_history
from meterlake.operators.joins import prune_to_batch_keys
from meterlake.operators.ranking import number_rows
from meterlake.operators.rules import Rule, accepted, apply_rules, filter_rejected
from meterlake.session import overriding
from meterlake.storage.scratch import materialize
from tests.comparing import assert_same_rows, rows_of

SNAPSHOT_SCHEMA = "key string, record_hash string, ingest_date date"


def day(day_of_month):
    return date(2025, 1, day_of_month)


@pytest.mark.parametrize("hot_key_rows", [10, 10**6], ids=["salted", "plain"])
def test_deduplication_selects_exactly_one_row_per_key(spark, hot_key_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", f"k{rng.randrange(200)}"]), rng.randrange(1, 50))
        for _ in range(900)
    ]
    rows += [("identical", 0)] * 400
    rng.shuffle(rows)
    expected = {
        (key, min(position for other_key, position in rows if other_key == key))
        for key, _ in rows
    }
    df = spark.createDataFrame(rows, "key string, place int")

    flagged = rows_of(flag_first(df, ["key"], ["place"], hot_key_rows=hot_key_rows))

    assert Counter(row[:2] for row in flagged) == Counter(rows)
    assert_same_rows([row[:2] for row in flagged if row[2]], expected)
    assert_same_rows(rows_of(keep_first(df, ["key"], ["place"])), expected)

    existing_df = spark.createDataFrame(
        [("hot", 0), ("hot", 99), ("identical", 1), ("absent", 0)], df.schema
    )
    flagged_with_existing = rows_of(
        flag_first(df, ["key"], ["place"], existing_df, hot_key_rows)
    )
    assert len(flagged_with_existing) == len(rows)
    assert_same_rows(
        [row[:2] for row in flagged_with_existing if row[2]],
        [row for row in expected if row[0] != "hot"],
    )


def test_apply_rules_reports_first_failure_and_accepts_nulls(spark):
    amount = col("amount")
    rules = [Rule("A", "negative", amount < 0), Rule("B", "small", amount < 5)]
    validated_df = apply_rules(
        spark.createDataFrame([(-1,), (3,), (9,), (None,)], "amount int"), rules
    )
    assert_same_rows(
        rows_of(filter_rejected(validated_df)),
        [(-1, "A", "negative"), (3, "B", "small")],
    )
    assert_same_rows(rows_of(accepted(validated_df)), [(9,), (None,)])


@pytest.mark.parametrize("broadcast_limit", [10, 1])
def test_prune_to_batch_keys_keeps_matches_above_and_below_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("meterlake.operators.joins.MAX_BROADCAST_KEYS", broadcast_limit)
    history_df, batch_df = (
        spark.createDataFrame(zip(keys), "key string")
        for keys in ([*"abbcde", None], [*"bdd", None])
    )
    assert_same_rows(
        rows_of(prune_to_batch_keys(history_df, batch_df, "key")), zip("bbd")
    )
    assert prune_to_batch_keys(history_df, batch_df.limit(0), "key").count() == 0


def test_full_incremental_and_repeated_merges_produce_same_history(spark):
    rng = random.Random(2)
    snapshot_rows = [
        (f"k{key}", rng.choice("ab"), day(n)) for key in range(30) for n in (1, 2, 3, 4)
    ]
    snapshot_rows = [row for row in snapshot_rows if rng.random() < 0.7]
    expected = []
    for _, key_rows in groupby(snapshot_rows, key=lambda row: row[0]):
        versions = [
            list(version) for _, version in groupby(key_rows, key=lambda row: row[1])
        ]
        end_dates = [version[0][2] for version in versions[1:]] + [None]
        expected += [
            (*version[0], version[-1][2], end, end is None)
            for version, end in zip(versions, end_dates)
        ]
    snapshots_df = spark.createDataFrame(snapshot_rows, SNAPSHOT_SCHEMA)

    history_df = None
    for n in (1, 2, 3, 4):
        history_df = materialize(
            merge_history(
                history_df, snapshots_df.filter(col("ingest_date") == day(n)), ["key"]
            )
        )

    assert_same_rows(rows_of(history_df), expected)
    assert_same_rows(rows_of(merge_history(None, snapshots_df, ["key"])), expected)
    assert_same_rows(
        rows_of(merge_history(history_df, snapshots_df, ["key"])), expected
    )


def test_corrected_snapshot_replaces_same_day_version(spark):
    initial_rows = [
        (key, value, day(n)) for key in "xy" for n, value in [(1, "a"), (5, "typo")]
    ]
    history_df = merge_history(
        None, spark.createDataFrame(initial_rows, SNAPSHOT_SCHEMA), ["key"]
    )
    corrected_df = spark.createDataFrame(
        [("x", "b", day(5)), ("y", "a", day(5))], SNAPSHOT_SCHEMA
    )
    assert_same_rows(
        rows_of(merge_history(history_df, corrected_df, ["key"]).drop("last_seen")),
        [
            ("x", "a", day(1), day(5), False),
            ("x", "b", day(5), None, True),
            ("y", "a", day(1), None, True),
        ],
    )


def test_late_snapshot_is_merged_or_raises_on_conflict(spark):
    def merge_rows(history_df, snapshot_rows):
        rows = [(key, value, day(n)) for key, value, n in snapshot_rows]
        return materialize(
            merge_history(
                history_df, spark.createDataFrame(rows, SNAPSHOT_SCHEMA), ["key"]
            )
        )

    initial = [
        ("x", "a", 1),
        ("x", "b", 5),
        ("y", "a", 1),
        ("y", "a", 5),
        ("z", "a", 5),
    ]
    late = [("new", "a", 3), ("x", "between", 3), ("y", "a", 3), ("z", "a", 3)]
    history_df = merge_rows(None, initial)
    assert_same_rows(
        rows_of(merge_rows(history_df, late)), rows_of(merge_rows(None, initial + late))
    )

    conflicting = [("y", "b", 3)]
    with pytest.raises(Exception, match="merge it together with those up to"):
        merge_rows(history_df, conflicting)
    assert_same_rows(
        rows_of(merge_rows(history_df, conflicting + initial[3:])),
        rows_of(merge_rows(None, initial + conflicting)),
    )


def test_as_of_join_uses_half_open_validity_intervals(spark):
    history_df = merge_history(
        None,
        spark.createDataFrame(
            [("x", "a", day(2)), ("x", "b", day(4))], SNAPSHOT_SCHEMA
        ),
        ["key"],
    )
    facts_df = spark.createDataFrame(
        [("x", day(n)) for n in range(1, 6)], "key string, used date"
    )
    joined_df = join_version_as_of(facts_df, history_df, ["key"], "used").orderBy(
        "used"
    )
    assert [row.record_hash for row in joined_df.collect()] == [
        None,
        "a",
        "a",
        "b",
        "b",
    ]


def test_row_numbers_continue_across_partitions(spark):
    rows = [
        (group, value)
        for group, size in [(None, 900), ("a", 1), ("b", 300)]
        for value in range(size)
    ]
    df = spark.createDataFrame(
        random.Random(3).sample(rows, len(rows)), "team string, value int"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        per_group_df = number_rows(df, ["value"], within=["team"])
        global_df = number_rows(df, ["team", "value"])
    assert_same_rows(
        rows_of(per_group_df), [(group, value, value + 1) for group, value in rows]
    )
    assert_same_rows(
        rows_of(global_df),
        [(*row, row_number) for row_number, row in enumerate(rows, start=1)],
    )


def test_checksums_span_blocks_and_batches(spark):
    files = {
        "long": [f"línea {i}" for i in range(700)],
        "blank": ["", " "],
        "one": ["x"],
    }
    rows = [
        (name, 5 * i - 100, text)
        for name, lines in files.items()
        for i, text in enumerate(lines)
    ]
    df = spark.createDataFrame(
        rows[::-1], "source_file string, line_no bigint, line_text string"
    )
    contents = {
        name: "".join(text + "\n" for text in lines).encode()
        for name, lines in files.items()
    }
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            rows_of(checksum_files(df)),
            [
                (name, len(files[name]), len(data), hashlib.sha256(data).hexdigest())
                for name, data in contents.items()
            ],
        )


def test_tables_are_compared_on_matched_keys_only(spark):
    left_df = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), (None, 3.0)], "key string, amount double"
    )
    right_df = spark.createDataFrame(
        [("a", 1.25), (None, 99.0)], "key string, amount double"
    )
    assert rows_of(compare_tables(left_df, right_df, ["key"], ["amount"])) == [
        (3, 2, 2, 1, 0.25)
    ]


def test_count_duplicate_keys_includes_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "key string")
    assert rows_of(count_duplicate_keys(df, ["key"])) == [(5, 2)]
    assert rows_of(count_duplicate_keys(df, [])) == [(5, None)]
