"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed by their masked bits. For any pair within the Hamming radius, at least one mask clears all
the differing bits, so unlike random bit sampling there are no false negatives.

Identical fingerprints are deduplicated before the search. Oversized buckets are split by covering the bits that their
mask cleared, which also preserves every pair. Each bucket emits a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterlake.llm.batches import (
    from_list_array,
    map_batches,
    chunk_by_weight,
    make_text_udf,
)
from meterlake.llm.components import connected_components, union_components
from meterlake.llm.corpus import (
    document_key,
    having_keys,
    select_keyed_texts,
    without_keys,
)
from meterlake.storage.scratch import intermediates, materialize

_HASH_SEED = 42
_MEMBERS_PER_CHUNK = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` (a long) and `component_id`, the
    smallest id in the group. Rows with null ids are grouped normally; a group with only null ids has a null
    `component_id`. Null and blank texts have fingerprint zero. `max_bucket_size` limits the number of fingerprints
    compared pairwise in one bucket and does not affect the result.
    """
    groups = _assign_groups(docs, shingle_words, radius, max_bucket_size)
    return groups.select(
        "key.doc_id", "fingerprint", col("first_key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a content hash, so the result does
    not depend on input order.
    """
    key_counts = (
        _assign_groups(docs, shingle_words, radius, max_bucket_size)
        .groupBy("key", "first_key")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("key != first_key OR count > 1"))
    tied_docs = having_keys(docs, duplicate_keys.filter("key = first_key"))
    tiebreak_window = Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    deduplicated = (
        tied_docs.select(document_key(tied_docs).alias("key"), struct("*").alias("row"))
        .withColumn("copy", row_number().over(tiebreak_window))
        .filter("copy = 1")
    )
    return without_keys(docs, duplicate_keys).union(deduplicated.select("row.*"))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend `base_mask`, such that any `radius` other bits are all cleared by at least one mask.

    Each bit outside `base_mask` is assigned a nonzero binary vector of length radius + 1, and mask v includes the bit
    if that vector's dot product with v is odd. Any `radius` vectors have a nonzero v orthogonal to them all. Unit
    vectors are assigned first, so every mask adds at least one bit as long as more than `radius` bits remain.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    assignments = list(
        zip((bit for bit in range(64) if not base_mask >> bit & 1), cycle(vectors))
    )
    masks = [
        sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return [base_mask | (mask - 2**64 if mask >= 2**63 else mask) for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return spanning edges (`node`, `root`) over distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within Hamming distance `radius`.
    """
    if max_bucket_size < 2**radius:
        raise ValueError(
            f"max_bucket must be at least {2**radius}, the size of a bucket that cannot be split"
        )
    forests = []
    masks = {0}
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    while masks:
        entries = _split_buckets(pending, masks, radius)
        oversized_buckets = materialize(
            entries.groupBy("mask", "bucket")
            .count()
            .filter(col("count") > max_bucket_size)
        )
        buckets = (
            entries.join(oversized_buckets, ["mask", "bucket"], "left_anti")
            .repartition("mask", "bucket")
            .groupBy("mask", "bucket")
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
            .filter(size("members") > 1)
        )
        forests.append(
            map_batches(
                buckets.select("members"),
                partial(_build_spanning_forests, radius=radius),
                "node long, root long",
            )
        )
        # The possible masks depend only on the radius, so the collected set does not grow with the corpus.
        masks = {
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        }
        if masks:
            pending = materialize(
                entries.join(oversized_buckets, ["mask", "bucket"], "left_semi").drop(
                    "bucket"
                )
            )
    return reduce(DataFrame.union, forests)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, plus `first_key`, the key of its group's representative."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = make_text_udf(docs.sparkSession, compute_fingerprints, "long")(
        "text"
    )
    doc_fingerprints = materialize(
        select_keyed_texts(docs).select("key", fingerprint_col.alias("fingerprint"))
    )
    with intermediates() as scope:
        sort_key = struct(col("key.doc_id").isNull().alias("anonymous"), "key")
        distinct_fingerprints = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
        )
        roots = connected_components(
            find_spanning_edges(distinct_fingerprints, radius, max_bucket_size)
        )
        components = distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        components = components.withColumn("root", coalesce("root", "fingerprint"))
        first_keys = components.groupBy("root").agg(
            F.min("rank")["key"].alias("first_key")
        )
        representatives = scope.keep(
            components.join(first_keys, "root").select("fingerprint", "first_key")
        )
    return doc_fingerprints.join(representatives, "fingerprint")


def _split_buckets(pending: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    child_masks = {
        mask: ", ".join(f"{child}L" for child in set(covering_masks(radius, mask)))
        for mask in masks
    }
    lookup = expr(
        "map({})[mask]".format(
            ", ".join(f"{mask}L, array({child_masks[mask]})" for mask in child_masks)
        )
    )
    entries = pending.select("fingerprint", explode(lookup).alias("mask"))
    # Deduplicate because different parent masks can produce the same child mask.
    entries = entries.distinct() if len(child_masks) > 1 else entries
    return entries.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _build_spanning_forests(
    batch: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """Build each bucket's spanning forest by comparing members `lag` positions apart, vectorised across buckets.

    A bucket's edges depend only on its sorted members, so a task retried after executor loss produces the same output.
    This matters because mixing partial output from two different spanning forests could disconnect a component.
    """
    bucket_sizes = np.diff(from_list_array(batch["members"])[1])
    for chunk in chunk_by_weight(bucket_sizes, _MEMBERS_PER_CHUNK):
        members, offsets = from_list_array(batch["members"][chunk])
        bits = members.view(np.uint64)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        bucket_ends = np.repeat(offsets[1:], bucket_sizes[chunk])
        for lag in range(1, bucket_sizes[chunk].max()):
            left = left[left + lag < bucket_ends[left]]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= radius]
            union_components(roots, matches, matches + lag)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {"node": members[non_roots], "root": members[roots[non_roots]]}
        )
