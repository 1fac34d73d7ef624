"""Join wide rows to several lookup tables that are too large to broadcast, shuffling the rows only once."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    spark_partition_id,
    struct,
)

from meterlake.functions.hashing import hash_bucket
from meterlake.operators.joins import join_on, union_all
from meterlake.storage.scratch import materialize

ROWS_PER_TASK = 400_000
_PIECES_PER_TASK = 8


def join_lookups_by_period(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    period: Column,
    salt_cols: Collection[str],
    census: DataFrame,
) -> DataFrame:
    """Left join `rows` to `tables`, a mapping of join key to lookup table. Each output partition holds one `period`.

    Regular joins would shuffle the rows once per table, and once more to partition by period. Instead, only each
    period's distinct key combinations are joined, and the matches are co-partitioned with their rows. The number of
    partitions per period scales with its row count, and skewed combinations are salted using `salt_cols`.

    Combinations are counted in `census`, which must have the keys and periods of `rows` but may be cheaper to scan.
    """
    keys = list(tables)
    group_cols = ["_period", *keys]
    counts_df = materialize(census.groupBy(period.alias("_period"), *keys).count())
    periods_df = counts_df.groupBy("_period").agg(
        ceil(F.sum("count") / ROWS_PER_TASK).alias("_tasks")
    )
    periods_df = materialize(
        periods_df.withColumn("_end", F.sum("_tasks").over(Window.orderBy("_period")))
    )
    salt_counts_df = counts_df.select(
        *group_cols,
        ceil(col("count") * _PIECES_PER_TASK / ROWS_PER_TASK).alias("_pieces"),
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        df = join_on(df, broadcast(periods_df), ["_period"])
        df = join_on(
            df, broadcast(salt_counts_df.filter("_pieces > 1")), group_cols, "left"
        )
        return df.withColumn("_pieces", expr("least(coalesce(_pieces, 1), _tasks)"))

    matches_df = counts_df
    for key, table in tables.items():
        matches_df = join_on(matches_df, table, [key], "left")
    value_cols = [
        name for key, table in tables.items() for name in table.columns if name != key
    ]
    lookup_df = with_salt_count(
        matches_df.select(*group_cols, struct(*value_cols).alias("_match"))
    )
    facts_df = with_salt_count(rows.withColumn("_period", period))
    combined_df = union_all(
        [
            facts_df.withColumn(
                "_piece", hash_bucket(col("_pieces"), spark_partition_id(), *salt_cols)
            ),
            lookup_df.withColumn("_piece", expr("explode(sequence(0, _pieces - 1))")),
        ]
    )
    partition_id = (
        col("_end")
        - 1
        - (hash_bucket(col("_tasks"), *keys) + col("_piece")) % col("_tasks")
    )
    return (
        combined_df.select(
            *rows.columns, "_match", partition_id.cast("int").alias("_task")
        )
        .repartitionById(periods_df.agg(F.max("_end")).first()[0] or 1, "_task")
        .withColumn(
            "_matches", collect_list("_match").over(Window.partitionBy(*keys, "_task"))
        )
        .filter("_match IS NULL")
        .select(*rows.columns, inline("_matches"))
    )
