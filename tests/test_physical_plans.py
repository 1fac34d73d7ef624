"""Tests for physical plan properties that determine performance on large or skewed input."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    md5,
    sequence,
    spark_partition_id,
)

from meterlake import catalog
from meterlake.operators.dedup import flag_first
from meterlake.plans import events
from meterlake.queries import usage
from meterlake.session import overriding
from meterlake.sources.json_events import is_keyed, parse_events
from meterlake.sources.landing import Landing
from tests.samples import data_files, dimensions, event, make_dataframe

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df):
    with overriding(df.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}):
        df.collect()
        with redirect_stdout(StringIO()) as stdout:
            df.explain()
    return (
        stdout.getvalue().rpartition("\n+- == Initial Plan ==")[0] or stdout.getvalue()
    )


def make_skewed_events(spark, num_rows):
    df = make_dataframe(spark, "usage_events", [event("a")]).withColumn(
        "n", explode(sequence(lit(1), lit(num_rows)))
    )
    return (
        df.withColumn("event_id", md5(col("n").cast("string"))).drop("n").repartition(8)
    )


def test_daily_mart_avoids_python_udfs_and_prunes_columns(spark, awkward_folder):
    plan = get_executed_plan(usage.daily_usage(spark, awkward_folder))
    (event_columns,) = re.findall(r"ReadSchema: struct<(event_id.*)>", plan)
    assert "cloud_region" not in event_columns and "unit" not in event_columns
    assert "Partial" in re.findall(r"WindowGroupLimit \[event_id.*", plan)[-1]
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SortAggregate", plan
    )


def test_dimension_joins_split_skewed_partitions_when_broadcast_is_disabled(spark):
    with overriding(spark, LARGE_INPUT_CONF):
        plan = get_executed_plan(
            events.valid_events(make_skewed_events(spark, 5000), dimensions(spark))
        )
    assert "Broadcast" not in plan
    assert plan.count("Join(skew=true)") == 2


def test_hot_key_duplicates_stay_distributed_across_partitions(spark):
    df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "xxhash64(id) AS place"
    )
    by_partition = flag_first(df, ["key"], ["place"]).groupBy(spark_partition_id())
    _, partition_sizes, first_row_counts = zip(
        *by_partition.agg(count("*"), count_if("is_first")).collect()
    )
    assert sum(first_row_counts) == 30_001
    assert max(partition_sizes) < 30_000


def test_skewed_date_is_written_in_parallel_and_read_with_partition_pruning(
    spark, lake
):
    bronze = lake[catalog.BRONZE_EVENTS]
    with overriding(spark, LARGE_INPUT_CONF):
        bronze.append(make_skewed_events(spark, 5000))
    assert len(data_files(bronze.location)) > 3
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-08-10",
        get_executed_plan(bronze.read([date(2025, 8, 10)])),
    )


def test_json_is_parsed_once_when_filtering_on_parsed_fields(spark, awkward_folder):
    parsed_df = parse_events(Landing(spark, awkward_folder).usage_lines())
    assert (
        get_executed_plan(parsed_df.where(is_keyed() & ~col("is_corrupt"))).count(
            "from_json("
        )
        == 1
    )
