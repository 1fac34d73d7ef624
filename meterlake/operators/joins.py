"""Null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from meterlake.functions.measures import total
from meterlake.session import run_concurrently, smallest_heap_bytes

MAX_BROADCAST_KEYS = 2_000_000
BROADCAST_HEAP_SHARE = 1 / 6
_FILTER_WORDS = 2**20
# Per-row and per-value overhead in a broadcast hash table, excluding the bytes of the values' text.
_ROW_BYTES, _VALUE_BYTES = 80, 12


def join_on(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, keeping the left side's key columns.

    No join hint is added: Spark broadcasts a side only if it is small enough, and otherwise shuffles both. Adaptive
    query execution can split a hot key only when both sides come directly from a shuffle, which is not the case for a
    side just grouped by that key. Null-safe keys are partitioned differently from plain keys, which forces that shuffle.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in `other_df`."""
    return join_on(rows, other_df.select(*keys).distinct(), keys, "left_semi")


def prune_to_batch_keys(history_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose non-null key occurs in `batch`. Hash collisions can add rare false positives.

    The batch's key range is pushed down to the scan, which skips most of a sorted table if the batch is small or keys
    increase over time. Up to MAX_BROADCAST_KEYS hashes are broadcast to avoid shuffling the table. Above that limit,
    only the rows that pass a Bloom filter of the hashes are shuffled.
    """
    key_count, min_key, max_key = batch.agg(count(key), F.min(key), F.max(key)).first()
    hashes_df = batch.filter(col(key).isNotNull()).select(
        xxhash64(key).alias("_key_hash")
    )
    candidates_df = history_df.filter(col(key).between(min_key, max_key))
    if key_count <= MAX_BROADCAST_KEYS:
        hashes_df = broadcast(hashes_df)
    else:
        candidates_df, _ = split_by_hash(candidates_df, xxhash64(key), hashes_df)
        hashes_df = hashes_df.distinct()
    return candidates_df.join(hashes_df, xxhash64(key) == col("_key_hash"), "left_semi")


def split_by_hash(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose hash may occur in `hashes_df` and the rest.

    `hashes_df` has a single column of 64-bit hashes, which is broadcast as a Bloom filter of bounded size. The false
    positive rate grows with the number of hashes, to about 1% at three million. There are no false negatives.
    """

    def get_word_index(value: Column) -> Column:
        return pmod(value, _FILTER_WORDS)

    def get_bitmask(value: Column) -> Column:
        first_pos, second_pos = (
            pmod(shiftright(value, shift), 64).cast("int") for shift in (32, 48)
        )
        bit = lit(1).cast("bigint")
        return call_function("shiftleft", bit, first_pos).bitwiseOR(
            call_function("shiftleft", bit, second_pos)
        )

    hash_col = col(hashes_df.columns[0])
    bloom_filter_df = broadcast(
        hashes_df.groupBy(get_word_index(hash_col).alias("_word")).agg(
            bit_or(get_bitmask(hash_col)).alias("_bits")
        )
    )
    might_contain = (get_word_index(key_hash) == col("_word")) & (
        col("_bits").bitwiseAND(get_bitmask(key_hash)) == get_bitmask(key_hash)
    )
    return rows.join(bloom_filter_df, might_contain, "left_semi"), rows.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def broadcast_within_memory(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Add broadcast hints to the tables, smallest first, while their total size fits in BROADCAST_HEAP_SHARE.

    Sizes are estimated up front, because Spark only learns them once the large side of a join is being shuffled.
    A table that does not fit is returned unchanged, as the same object.
    """

    def estimate_size(table: DataFrame) -> DataFrame:
        value_sizes = [
            coalesce(octet_length(table[name].cast("string")), lit(0))
            for name in table.columns
        ]
        return table.agg(
            total(
                sum(
                    value_sizes,
                    lit(_ROW_BYTES + _VALUE_BYTES * len(value_sizes)).cast("bigint"),
                )
            )
        )

    spark = tables[0].sparkSession
    hinted_tables = list(tables)
    sizes = [
        size
        for (size,) in run_concurrently(
            spark, [estimate_size(table).first for table in tables]
        )
    ]
    remaining_bytes = smallest_heap_bytes(spark) * BROADCAST_HEAP_SHARE
    for i in sorted(range(len(tables)), key=sizes.__getitem__):
        remaining_bytes -= sizes[i]
        if remaining_bytes >= 0:
            hinted_tables[i] = broadcast(tables[i])
    return hinted_tables


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other_df`."""
    return join_on(rows, other_df.select(*keys).distinct(), keys, "left_anti")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = parts
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df
