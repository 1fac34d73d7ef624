"""Tests for task parallelism and shuffle volume during ingestion."""

from pyspark.sql.functions import spark_partition_id

from meterlake import catalog
from meterlake.jobs import snapshots
from meterlake.session import overriding
from meterlake.sources import schemas
from meterlake.streaming import ingest
from tests import samples
from tests.measuring import rows_shuffled, spark_jobs
from tests.test_data_movement import make_filler


def test_small_batch_is_parsed_by_multiple_tasks(spark, lake, monkeypatch):
    partition_sizes = []
    original_ingest_batch = ingest._ingest_batch

    def record_partition_sizes(lake, events_df, *args):
        partition_sizes.extend(
            size
            for _, size in events_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_ingest_batch(lake, events_df, *args)

    monkeypatch.setattr(ingest, "_ingest_batch", record_partition_sizes)
    lines = [samples.event_line(f"e{i}", unit=make_filler(i)) for i in range(600)]
    with overriding(spark, {"spark.sql.files.minPartitionNum": "8"}):
        ingest.ingest_lines(
            lake, samples.make_dataframe(spark, "usage_lines", lines).coalesce(1)
        )
    assert lake[catalog.BRONZE_EVENTS].read().count() == sum(partition_sizes) == 600
    assert max(partition_sizes) < 300


def test_valid_csv_records_are_written_without_extra_shuffle(spark, lake):
    lines = [f"org{i},2025-08-01,5,fine" for i in range(1000)]
    with spark_jobs(spark) as jobs:
        snapshots.ingest_csv_lines(
            lake,
            samples.make_dataframe(
                spark, "csv_lines", samples.csv_file(schemas.SURVEYS, lines)
            ),
        )
    assert snapshots.stored_snapshots(lake, schemas.SURVEYS).count() == 1000
    assert rows_shuffled(spark, jobs) < 2.5 * 1000
