"""Test the file-level behavior of tables, CSV exports and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from meterlake.session import run_concurrently
from meterlake.sources.schemas import columns, ddl
from meterlake.storage import scratch
from meterlake.storage.batch_table import BatchTableSpec
from meterlake.storage.csv_export import read_csv, write_csv
from meterlake.storage.location import Location
from meterlake.storage.serving_table import ServingTableSpec
from meterlake.storage.table import MissingTableError, TableSpec
from tests.comparing import assert_same_rows, rows_of
from tests.samples import data_files

COLUMNS = columns("org string, day date, item string, amount int")
PARTITIONED_SPEC = TableSpec("gold", "dated", COLUMNS, partition="day")
UNPARTITIONED_SPEC = TableSpec("silver", "unpartitioned", COLUMNS)
BATCH_SPEC = BatchTableSpec("bronze", "batched", COLUMNS, partition="day")
SERVING_SPEC = ServingTableSpec("serving", "served", COLUMNS, ("org", "day", "item"))
JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)
FEB_1 = date(2025, 2, 1)
ROWS = [
    ("a", JAN_1, "x", 1),
    ("a", JAN_1, None, 2),
    ("a", JAN_2, "x", 3),
    ("b", FEB_1, "x", 4),
    (None, None, "x", 5),
]


def create_df(lake, rows):
    return lake.spark.createDataFrame(rows, ddl(COLUMNS))


@pytest.mark.parametrize(
    "spec",
    [PARTITIONED_SPEC, UNPARTITIONED_SPEC, BATCH_SPEC, SERVING_SPEC],
    ids=lambda spec: spec.name,
)
def test_missing_table_raises_but_empty_table_is_readable(lake, spec):
    with pytest.raises(MissingTableError):
        lake[spec].read()
    assert lake[spec].append(create_df(lake, [])) == 0
    assert lake.contents(spec).dtypes == list(COLUMNS.items())
    assert lake.contents(spec).count() == 0


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, SERVING_SPEC], ids=lambda spec: spec.name
)
def test_overwrite_replaces_or_clears_only_target_partitions(lake, spec):
    lake[spec].overwrite(create_df(lake, ROWS))
    other_partition_files = {
        file
        for file in data_files(lake.root)
        if file.parent.name in (f"day={JAN_2}", f"day={FEB_1}")
    }

    lake[spec].overwrite(create_df(lake, [("c", JAN_1, "x", 9)]), [JAN_1, None])

    assert_same_rows(rows_of(lake.contents(spec)), [("c", JAN_1, "x", 9), *ROWS[2:4]])
    assert len(other_partition_files) == 2 and other_partition_files <= data_files(
        lake.root
    )

    lake[spec].overwrite(create_df(lake, ROWS[:1]))
    assert rows_of(lake.contents(spec)) == ROWS[:1]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_overwrite_preserves_rows_and_empty_overwrite_truncates(lake, spec):
    lake[spec].overwrite(create_df(lake, ROWS))
    failing_df = create_df(lake, ROWS).withColumn(
        "amount", expr("IF(amount = 4, raise_error('disk on fire'), 0)")
    )
    with pytest.raises(Exception, match="disk on fire"):
        lake[spec].overwrite(failing_df)
    assert_same_rows(rows_of(lake.contents(spec)), ROWS)
    lake[spec].overwrite(create_df(lake, []))
    assert lake[spec].read().count() == 0


def test_overwrite_rejects_directory_with_unmanaged_files(lake):
    unmanaged_file = Path(lake[UNPARTITIONED_SPEC].location.path) / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        lake[UNPARTITIONED_SPEC].overwrite(create_df(lake, ROWS))
    with pytest.raises(FileExistsError):
        write_csv(
            create_df(lake, ROWS),
            lake.root / UNPARTITIONED_SPEC.zone,
            UNPARTITIONED_SPEC.name,
        )
    assert unmanaged_file.read_text() == "keep"


def test_batch_is_invisible_until_committed_and_append_is_idempotent(lake):
    table = lake[BATCH_SPEC]
    first_batch, second_batch = table.stage(
        create_df(lake, ROWS).withColumn(
            "batch", expr("IF(amount < 3, 'early', 'late')")
        )
    )
    assert table.read().count() == 0
    table.commit(first_batch)
    assert table.append_batch(create_df(lake, ROWS), "early") == 0
    assert_same_rows(rows_of(lake.contents(BATCH_SPEC)), ROWS[:2])
    table.commit(second_batch)
    assert_same_rows(rows_of(lake.contents(BATCH_SPEC)), ROWS)


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(lake):
    lake[SERVING_SPEC].upsert(create_df(lake, ROWS))
    files_before = data_files(lake.root)
    next_run_lake = lake.next_run()
    changes = [("a", JAN_1, None, 20), ("a", JAN_1, "new", 30)]

    for _ in range(2):
        assert next_run_lake[SERVING_SPEC].upsert(create_df(lake, changes)) == 2

    assert_same_rows(
        rows_of(lake.contents(SERVING_SPEC)), [ROWS[0], *changes, *ROWS[2:]]
    )
    assert len(files_before - data_files(lake.root)) == 1
    assert (
        lake[SERVING_SPEC].read().filter(col("run_id") == next_run_lake.run_id).count()
        == 2
    )


def test_replace_groups_deletes_existing_rows_in_matching_groups(lake):
    lake[SERVING_SPEC].upsert(create_df(lake, ROWS))
    lake[SERVING_SPEC].replace_groups(
        create_df(lake, [("a", JAN_1, "only", 7)]), ("org", "day")
    )
    assert_same_rows(
        rows_of(lake.contents(SERVING_SPEC)), [("a", JAN_1, "only", 7), *ROWS[2:]]
    )


def test_lookup_prunes_partitions_outside_date_range(lake):
    lake[SERVING_SPEC].upsert(
        create_df(lake, ROWS + [(f"org{i}", JAN_2, "x", 0) for i in range(40)])
    )
    for file in data_files(lake.root):
        if file.parent.name != f"day={JAN_2}":
            file.write_text("made unreadable for the test")
    assert rows_of(
        lake[SERVING_SPEC].lookup("a", JAN_2, date(2025, 1, 31)).select(*COLUMNS)
    ) == [ROWS[2]]


def test_batch_table_read_lists_only_requested_partition_files(lake):
    for _ in range(2):
        lake[BATCH_SPEC].append(create_df(lake, ROWS))
    input_files = lake[BATCH_SPEC].read([JAN_2]).inputFiles()
    assert len(input_files) == 2 and all(f"day={JAN_2}" in file for file in input_files)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(alphabet=" ,\"\\\n\r\t#'añ雲"), min_size=30))
@example(["", None, '""', "\r", "\r\n", " ", "\\", '\\"', "#", "null", "\\N"])
def test_csv_round_trip_is_lossless(spark, texts):
    rows = [(text, 1 / (i + 1) ** 9, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number double, last string")
    export = write_csv(df, scratch.new_folder(spark, "test"), "texts")
    assert set(rows_of(read_csv(export, df.schema))) == set(rows)


def test_ordered_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, tmp_path
):
    output_dir = Location(spark, tmp_path)
    write_csv(spark.range(-5, 0), output_dir, "ids")
    write_csv(spark.range(20_000).repartition(5), output_dir, "ids", ["id"])
    lines_per_file = [
        file.read_text().split() for file in sorted((tmp_path / "ids").glob("*.csv"))
    ]
    assert len(lines_per_file) > 1 and all(lines[0] == "id" for lines in lines_per_file)
    assert [int(text) for lines in lines_per_file for text in lines[1:]] == list(
        range(20_000)
    )


def test_discard_deletes_only_scratch_directories_under_shared_root(spark, tmp_path):
    scratch_dir = scratch.new_folder(spark, "test")
    shared_dir = scratch.shared_folder(spark)
    assert Path(scratch_dir.path).parent == Path(shared_dir.path)
    for protected_dir in (Location(spark, tmp_path), shared_dir, scratch_dir / ".."):
        assert not scratch.discard(protected_dir) and protected_dir.exists()
    assert scratch.discard(scratch_dir) and not scratch_dir.exists()


def test_job_cleans_up_intermediates_and_retains_result(spark):
    shared_dir = scratch.shared_folder(spark)
    entries_before = shared_dir.names()
    with scratch.intermediates():
        with scratch.intermediates() as job_scope:
            (materialized_df,) = run_concurrently(
                spark, [lambda: scratch.materialize(spark.range(3))]
            )
            result_df = job_scope.keep(materialized_df)
        assert (
            result_df.count() == 3
            and len(shared_dir.names()) == len(entries_before) + 1
        )
    assert shared_dir.names() == entries_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


def test_run_log_records_failures_and_preserves_previous_runs(lake):
    with lake.log.step("load", "orders") as step:
        step.rows_in, step.counts = 3, {"flagged": 1}
    with pytest.raises(KeyError), lake.next_run().log.step("load", "orders"):
        raise KeyError("amount")
    first, second = lake.log.read().orderBy("run_id").collect()
    assert (first.status, first.rows_in, first.counts, first.error) == (
        "OK",
        3,
        {"flagged": 1},
        None,
    )
    assert (second.status, second.rows_in, second.error) == (
        "FAILED",
        None,
        "KeyError: 'amount'",
    )
