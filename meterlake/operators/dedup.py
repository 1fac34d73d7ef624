"""Deduplication by key that handles skew from hot keys and heavily duplicated rows."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from meterlake.functions import ColumnOrName
from meterlake.functions.hashing import hash_bucket
from meterlake.operators.joins import split_by_hash, union_all

HOT_KEY_ROWS = 20_000
_PROBE_BUCKETS = 4096


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Collection[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def flag_first_salted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Collection[ColumnOrName],
    num_salts: int = 4096,
) -> DataFrame:
    """Add `is_first`, which is true for exactly one row per key, even among identical rows.

    Duplicates are retained, so they cannot be dropped before the shuffle. Instead, rows are ranked within salted
    groups, and then only the first rows of those groups are ranked per key. This takes one scan and two shuffles. The
    salt includes the input partition ID, which also distributes identical rows and is stable across task retries.
    """
    return (
        df.withColumn("_salt", hash_bucket(num_salts, spark_partition_id(), *order_by))
        .withColumn("_finalist", _is_first_per_key([*keys, "_salt"], order_by))
        .withColumn("_salt", expr("CASE WHEN NOT _finalist THEN _salt END"))
        .withColumn(
            "is_first", col("_finalist") & _is_first_per_key([*keys, "_salt"], order_by)
        )
        .drop("_salt", "_finalist")
    )


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Collection[str],
    reference_df: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Like `flag_first_salted`, but optimised for wide rows whose keys are cheap to scan and mostly unique.

    Only rows with a duplicate key hash are shuffled and ranked, and only rows in a hot key's hash bucket are salted.
    Hashes select the execution path and do not affect the result. Rows in `reference_df` take part in the ranking and
    can rank first, but are not returned.
    """
    bucket = hash_bucket(_PROBE_BUCKETS, *keys)
    skewed_buckets = _find_skewed_buckets(
        dict(df.groupBy(bucket).count().collect()), hot_key_rows
    )
    if reference_df is not None:
        deduped_reference_df = keep_first(
            reference_df.select(*keys, *order_by), keys, order_by
        ).withColumn("_rival", lit(True))
        df = df.unionByName(deduped_reference_df, allowMissingColumns=True)

    is_skewed = bucket.isin(list(skewed_buckets))
    key_hash = xxhash64(*keys)
    non_skewed_df = df.filter(~is_skewed) if skewed_buckets else df
    duplicate_hashes_df = (
        non_skewed_df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates_df, unique_df = split_by_hash(
        non_skewed_df, key_hash, duplicate_hashes_df
    )
    parts = [
        unique_df.withColumn("is_first", lit(True)),
        candidates_df.withColumn("is_first", _is_first_per_key(keys, order_by)),
    ]
    if skewed_buckets:
        parts.append(
            flag_first_salted(
                df.filter(is_skewed),
                keys,
                order_by,
                math.isqrt(max(skewed_buckets.values())),
            )
        )
    flagged_df = union_all(parts)
    return (
        flagged_df
        if reference_df is None
        else flagged_df.filter("_rival IS NULL").drop("_rival")
    )


def _is_first_per_key(
    keys: Sequence[str], order_by: Collection[ColumnOrName]
) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1


def _find_skewed_buckets(
    bucket_counts: dict[int, int], max_excess_rows: int
) -> dict[int, int]:
    """Return the buckets whose row count exceeds the median by more than `max_excess_rows` and random variation."""
    median_count = median(
        bucket_counts.get(bucket, 0) for bucket in range(_PROBE_BUCKETS)
    )
    threshold = median_count + max(max_excess_rows, 8 * math.sqrt(median_count))
    return {
        bucket: count for bucket, count in bucket_counts.items() if count > threshold
    }
