"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words that a mask selects from a span of text; unselected positions are wildcards.
Benchmark and corpus seeds are joined, and each candidate match is verified by comparing its context word by word.
A Bloom filter of the benchmark seeds is applied during the scan, so only candidates are shuffled, never full texts.

A phrase shared by many items, such as a question template, would cause join fan-out. These frequent seeds are extended
on both sides of the join to cover every word an overlap requires, and items sharing an extended seed are deduplicated.

Items shorter than a window use dedicated masks, which are applied only if the benchmark contains such items.
"""

from __future__ import annotations

import operator
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlake.llm import spans
from meterlake.llm.batches import chunk_by_bytes, map_batches, matrix_to_list_array
from meterlake.llm.bloom import BloomFilter
from meterlake.llm.corpus import select_keyed_texts, coerce_text, without_keys
from meterlake.llm.words import HASH_BASE, WordHashes, plain_words
from meterlake.storage.scratch import intermediates, materialize

# Padding codes for out-of-bounds positions. They never match each other or a word code, since word codes are odd.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 2
_FULL_CONTEXT_SELECTION = -1


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


class _SeedSearch(NamedTuple):
    """A mask for items that require `needed` matching words, with the selections used to extend its seeds."""

    mask: str
    needed: int
    selections: list[int]


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and the seed masks validated to detect every such overlap.

    Attributes:
        window: Length in words of the aligned windows to compare.
        substitutions: Maximum number of mismatched positions per window.
        masks: Patterns in which 1 selects a word and 0 ignores it.
        max_contexts: Seeds with more distinct benchmark contexts than this are extended. This bounds the
            comparisons per candidate without affecting the results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    max_contexts: int = 32

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        if self.lead + self.window > 62:
            raise ValueError("the window is too long for these masks")
        self.selections()

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def needed(self, num_words: int | np.ndarray) -> np.ndarray:
        """Return the minimum number of matching words. Substitutions are prorated for items shorter than the window."""
        num_compared = np.minimum(num_words, self.window)
        return num_compared - num_compared * self.substitutions // self.window

    def searches(self, lengths: Iterable[int]) -> list[_SeedSearch]:
        """Build searches that find every overlap with items of these lengths. Short items get a mask per match pattern."""
        min_matches = self.window - self.substitutions
        short_masks = {
            "".join(
                "1" if pos in match_positions else "0"
                for pos in range(match_positions[0], match_positions[-1] + 1)
            )
            for num_words in lengths
            if 0 < self.needed(num_words) < min_matches
            for match_positions in combinations(
                range(num_words), self.needed(num_words)
            )
        }
        return [
            *(
                _SeedSearch(mask, min_matches, selections)
                for mask, selections in zip(self.masks, self.selections())
            ),
            *(
                _SeedSearch(mask, mask.count("1"), [int(mask[::-1], 2) << self.lead])
                for mask in sorted(short_masks)
            ),
        ]

    def selections(self) -> list[list[int]]:
        """Return, for each mask, bitmasks of the context positions that form an overlap when all their words match.

        Each match pattern of a window is assigned to exactly one mask.
        """
        selections = [[] for _ in self.masks]
        for match_positions in combinations(
            range(self.window), self.window - self.substitutions
        ):
            mask_index, shift = self._first_seed_within(set(match_positions))
            selections[mask_index].append(
                sum(1 << (self.lead - shift + pos) for pos in match_positions)
            )
        return selections

    def _first_seed_within(self, match_positions: set[int]) -> tuple[int, int]:
        """Return the index and window offset of the first mask that selects only from `match_positions`."""
        for mask_index, mask in enumerate(self.masks):
            for shift in range(self.window - len(mask) + 1):
                if all(shift + pos in match_positions for pos in _mask_positions(mask)):
                    return mask_index, shift
        raise ValueError(
            f"no mask finds a window with substitutions at {sorted(set(range(self.window)) - match_positions)}"
        )


DEFAULT_SEEDS = SeedFamily()


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Find the spans of each document that overlap benchmark items (`item_id`, `text`).

    Two aligned windows overlap if they differ in at most `family.substitutions` words, ignoring case and punctuation.
    An item shorter than the window is compared in full, with the allowed substitutions prorated and rounded down:
    by default one for 7 to 12 words and none for fewer. Single-word items are also searched.
    Texts with no words never match, and a warning reports the number of such items.

    Returns one row per row of `docs_df`, including null ids and duplicate rows: `doc_id`, `contaminated`,
    `overlap_words`, `spans` (merged overlaps, as word offsets) and `item_ids`. When items share a passage, the
    smallest id is always listed and the others may be omitted. Items with a null id can match but are not listed.
    """
    overlaps_df = (
        select_keyed_texts(docs_df)
        .select("key")
        .join(_find_overlaps(docs_df, benchmark_df, family), "key", "left")
    )
    merged_spans = coalesce("spans", array())
    return overlaps_df.select(
        "key.doc_id",
        col("spans").isNotNull().alias("contaminated"),
        aggregate(
            merged_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ).alias("overlap_words"),
        merged_spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` flags as contaminated, preserving all columns."""
    return without_keys(docs_df, _find_overlaps(docs_df, benchmark_df, family))


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return one row per contaminated document, with its merged spans and matching item ids."""
    with intermediates() as scope:
        items_df = benchmark_df.select(
            col("item_id").alias("key"), coerce_text().alias("text")
        )
        searches = family.searches(_item_lengths(items_df, family.window))
        item_seeds_df = materialize(
            _extract_seeds(items_df, family, searches, _OUTSIDE_ITEM)
            .groupBy("seed", "mask", "context", "needed")
            .agg(F.min("key").alias("item_id"))
        )
        frequent_df = materialize(
            item_seeds_df.groupBy("seed")
            .count()
            .filter(col("count") > family.max_contexts)
        )
        bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
            BloomFilter.of(item_seeds_df, "seed")
        )
        doc_seeds_df = _extract_seeds(
            select_keyed_texts(docs_df),
            family,
            searches,
            _OUTSIDE_DOCUMENT,
            bloom_filter,
        )
        probes_df = _extend_frequent_seeds(
            doc_seeds_df.drop("needed"), frequent_df, searches
        )
        candidates_df = probes_df.join(
            _build_item_index(
                _extend_frequent_seeds(item_seeds_df, frequent_df, searches)
            ),
            "seed",
        )
        verified_df = candidates_df.withColumn(
            "equal", _overlap_match_bitmask(family)
        ).filter("equal != 0")
        context_start = col("position") - family.lead
        span = struct(
            (context_start + expr("bit_count((equal & -equal) - 1)")).alias("start"),
            (context_start + length(F.bin("equal"))).alias("end"),
        )
        return scope.keep(
            verified_df.groupBy("key").agg(
                spans.merge(sort_array(collect_set(span))).alias("spans"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )


def _item_lengths(items_df: DataFrame, window: int) -> list[int]:
    """Return the distinct item lengths in words, capped at `window`. Items with no words are skipped with a warning."""

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_bytes(batch["text"]):
            yield pa.record_batch(
                {
                    "words": np.minimum(
                        np.diff(plain_words(batch["text"][rows]).offsets), window
                    )
                }
            )

    counts = dict(
        map_batches(items_df.select("text"), count_words, "words long")
        .groupBy("words")
        .count()
        .collect()
    )
    if num_skipped := counts.pop(0, 0):
        warnings.warn(
            f"benchmark items not searched for, as they have no words: {num_skipped}",
            stacklevel=4,
        )
    return list(counts)


def _extend_frequent_seeds(
    seeds_df: DataFrame, frequent_df: DataFrame, searches: list[_SeedSearch]
) -> DataFrame:
    """Explode each frequent seed into one seed per `selection` of its mask. Other seeds select their full context."""
    is_frequent = col("count").isNotNull()
    selections_by_mask = lit([search.selections for search in searches])
    selections = when(is_frequent, selections_by_mask[col("mask")]).otherwise(
        lit([_FULL_CONTEXT_SELECTION])
    )
    extended_seed = xxhash64(
        "selection", F.filter("context", lambda _, pos: _is_selected(pos))
    )
    return (
        seeds_df.join(frequent_df, "seed", "left")
        .withColumn("selection", explode(selections))
        .withColumn("seed", when(is_frequent, extended_seed).otherwise(col("seed")))
    )


def _build_item_index(item_seeds_df: DataFrame) -> DataFrame:
    """Materialize the distinct contexts of each seed, deduplicating items that match on all selected words."""
    masked_context = transform(
        "context",
        lambda code, pos: when(_is_selected(pos), code).otherwise(_OUTSIDE_ITEM),
    )
    contexts = item_seeds_df.withColumn("item_context", masked_context).groupBy(
        "seed", "item_context", "needed"
    )
    return materialize(contexts.agg(F.min("item_id").alias("item_id")))


def _is_selected(pos: Column) -> Column:
    return bit_get(col("selection").cast("long"), pos) == 1


def _overlap_match_bitmask(family: SeedFamily) -> Column:
    """Build a bitmask of the context positions that match and fall in a window that qualifies as an overlap."""

    def filter_to_overlaps(match_bits: Column) -> Column:
        windows = [
            match_bits.bitwiseAND((2**family.window - 1) << shift)
            for shift in range(family.lead + 1)
        ]
        overlaps = [
            when(bit_count(window) >= col("needed"), window).otherwise(0)
            for window in windows
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), overlaps)

    positions = range(family.lead + family.window)
    bits = [
        expr(f"if(context[{pos}] = item_context[{pos}], {2**pos}L, 0L)")
        for pos in positions
    ]
    return spans.let(reduce(operator.add, bits), filter_to_overlaps)


def _extract_seeds(
    texts_df: DataFrame,
    family: SeedFamily,
    searches: list[_SeedSearch],
    pad_code: int,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed with the word codes of its context, prefiltered by `bloom_filter` if given."""

    def extract_batch_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_bytes(batch["text"]):
            words = plain_words(batch["text"][rows])
            min_matches = family.needed(np.diff(words.offsets)).astype(np.int32)
            for mask_index, search in enumerate(searches):
                seeds = _masked_hashes(words.hashes, search.mask)
                starts = (
                    np.arange(len(seeds))
                    if bloom_filter is None
                    else bloom_filter.value.passing(seeds)
                )
                row_indices = np.searchsorted(words.offsets, starts, "right") - 1
                is_valid = starts + len(search.mask) <= words.offsets[row_indices + 1]
                if pad_code == _OUTSIDE_ITEM:
                    is_valid &= min_matches[row_indices] == search.needed
                starts = starts[is_valid]
                row_indices = row_indices[is_valid]
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows].take(row_indices),
                        "seed": seeds[starts].view(np.int64),
                        "mask": np.full(len(starts), mask_index, np.int32),
                        "position": (starts - words.offsets[row_indices]).astype(
                            np.int32
                        ),
                        "needed": min_matches[row_indices],
                        "context": matrix_to_list_array(
                            _extract_contexts(
                                words, starts, row_indices, family, pad_code
                            )
                        ),
                    }
                )

    key_ddl = f"key {texts_df.schema['key'].dataType.simpleString()}"
    return map_batches(
        texts_df,
        extract_batch_seeds,
        f"{key_ddl}, seed long, mask int, position int, needed int, context array<int>",
    )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for pos in _mask_positions(mask):
        seeds *= HASH_BASE
        seeds += hashes[pos : pos + len(seeds)]
    return seeds


def _extract_contexts(
    words: WordHashes,
    starts: np.ndarray,
    row_indices: np.ndarray,
    family: SeedFamily,
    pad_code: int,
) -> np.ndarray:
    positions = starts[:, None] + np.arange(-family.lead, family.window)
    in_bounds = (positions >= words.offsets[row_indices, None]) & (
        positions < words.offsets[row_indices + 1, None]
    )
    codes = (
        words.hashes[np.where(in_bounds, positions, starts[:, None])].astype(np.int32)
        | 1
    )
    return np.where(in_bounds, codes, np.int32(pad_code))
