"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts. The plan's size depends only on
the sequence length, and its packing efficiency equals that of best-fit decreasing on individual pieces. Each piece is
then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from meterlake.storage.scratch import materialize

_MAX_ROWS_PER_RANK_WINDOW = 1_000_000


class SlotRun(NamedTuple):
    """A run of equal-length pieces, starting at `first_rank`, assigned to consecutive sequences at the same offset."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Build a best-fit decreasing plan: assign pieces, longest first, to the fullest sequences that can hold them."""
    runs: list[SlotRun] = []
    open_groups: list[_OpenSequences] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit_idx = bisect_left(open_groups, (length,))
            if best_fit_idx < len(open_groups):
                free_space, first_id, available = open_groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_id = next_id
                available = max(remaining // (capacity // length), 1)
                next_id += available
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    count - remaining,
                    first_id,
                    used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= used * per_sequence
            for group in (
                _OpenSequences(free_space - per_sequence * length, first_id, used),
                _OpenSequences(free_space, first_id + used, available - used),
            ):
                if group.room and group.sequences:
                    insort(open_groups, group)
    return runs


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, overwriting those columns if present.

    A sequence holds at most `capacity` tokens, without gaps. Every row gets its own slot, including duplicates and rows
    with nulls in other columns. Rows of equal length are ordered by content hash, so the output is deterministic.
    Raises ValueError if any length is null or not between 1 and `capacity`.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    hashed_rows = materialize(rows.withColumn("draw", xxhash64(to_json("row"))))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    schema = pa.schema(dict.fromkeys(SlotRun._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [run._asdict() for run in plan_slots(histogram, capacity)], schema
    )
    assigned = (
        _rank_within_length(hashed_rows, histogram, capacity)
        .join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter("slot >= 0 AND slot < sequences * per_sequence")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + slot div per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from `tokenize_into_pieces` into one row per sequence.

    Returns `sequence_id`, token `ids`, and `segments` (`offset`, `length`, `doc_id`, `piece`) for attention masks.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based `rank` within each length. Frequent lengths are salted into buckets to avoid window skew."""
    bucket_size = min(
        sum(histogram.values()) // capacity + 1, _MAX_ROWS_PER_RANK_WINDOW
    )
    buckets_per_length = ", ".join(
        str(histogram.get(length, 0) // bucket_size + 1)
        for length in range(capacity + 1)
    )
    salted = pieces.withColumn(
        "share", expr(f"pmod(draw, array({buckets_per_length})[length])")
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_rows.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "share").orderBy("draw")
    )
    return salted.join(offsets, ["length", "share"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )
