"""Top-N selection and row numbering. Results are deterministic only if the sort columns define a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from meterlake.functions import ColumnOrName
from meterlake.operators.joins import join_on
from meterlake.storage.scratch import materialize


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top `limit` rows with `row_no` as the first column. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def top_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    name: str = "row_no",
) -> DataFrame:
    """Return the top `limit` rows per group with their row numbers. The limit is applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `row_no`, either globally or within groups of any size.

    A window function would sort each group in a single task. Instead, this materializes a distributed sort and derives
    offsets from a cumulative sum of the per-partition row counts.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_run": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_keys = [*within, "_run"]
    cumulative_count = F.sum("_length").over(
        Window.partitionBy(*within).orderBy("_run")
    )
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(count("*").alias("_length"), F.max("_place").alias("_last_place"))
        .select(
            *partition_keys, (cumulative_count - col("_last_place")).alias("_shift")
        )
    )
    return (
        join_on(sorted_df, offsets, partition_keys)
        .withColumn("row_no", expr("_place + _shift"))
        .drop("_run", "_place", "_shift")
    )
