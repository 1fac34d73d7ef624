"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed sparse index vector with entries of +1 and -1, derived from its hash. A word's vector is the sum
of the index vectors of its context words over the whole corpus. The sum is order-independent, so one pass is enough.
Words are hashed into a fixed number of slots, so the table does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import chunk_by_bytes, ship_package
from meterlake.llm.corpus import coerce_text
from meterlake.llm.words import WordHashes, surface_words

_INDEX_SIGNS = (1, -1, 1, -1)
_POOLED_GAPS = (1, 2)
_WORDS_AT_ONCE = 2**13


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash slot, or a zero vector if the slot had no context words."""

    table: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_slots: int = 2**15,
        dimensions: int = 64,
        window: int = 2,
    ) -> WordVectors:
        """Fit word vectors on all texts in `docs`, using a context of `window` words on each side."""
        sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_slots, dimensions), np.int64)
            for batch in batches:
                for chunk in chunk_by_bytes(batch["text"]):
                    _accumulate_context_vectors(
                        sums, surface_words(batch["text"][chunk]), window
                    )
            used_slots = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [used_slots, *sums[used_slots].T], ["slot", *sum_cols]
            )

        ship_package(docs.sparkSession)
        totals = (
            docs.select(coerce_text().alias("text"))
            .mapInArrow(
                aggregate_partition,
                ", ".join(f"{name} long" for name in ["slot", *sum_cols]),
            )
            .groupBy("slot")
            .agg(*(F.sum(name).cast("float").alias(name) for name in sum_cols))
            .toArrow()
        )
        table = np.zeros((num_slots, dimensions), np.float32)
        used_slots = totals["slot"].to_numpy()
        for dimension, name in enumerate(sum_cols):
            table[used_slots, dimension] = totals[name].to_numpy()
        _normalise_in_place(table)
        # Frequent context words bias all vectors in the same direction. Mean-centring removes that shared component.
        table[used_slots] -= table.sum(axis=0, dtype=float) / max(len(used_slots), 1)
        _normalise_in_place(table)
        return cls(table)

    @property
    def pooled_width(self) -> int:
        return 2 * self.table.shape[1] + len(_POOLED_GAPS) + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row of pooled features per text, all zeros if the text has no words.

        The features are the mean and standard deviation of the word vectors, the mean cosine similarity of nearby
        words, the log word count, and the ratio of distinct slots to words.
        """
        words = surface_words(texts)
        slots = _hash_to_slots(words, len(self.table))
        pooled = np.zeros((len(texts), self.pooled_width))
        for row, (start, end) in enumerate(pairwise(words.offsets)):
            if start < end:
                pooled[row] = self._pool_one(slots[start:end])
        return pooled

    def _pool_one(self, slots: np.ndarray) -> np.ndarray:
        unique_slots, counts = np.unique(slots, return_counts=True)
        vectors = self.table.take(unique_slots, axis=0).astype(float)
        weights = counts / len(slots)
        mean = weights @ vectors
        stddev = np.sqrt(np.maximum(weights @ vectors**2 - mean**2, 0))
        similarities = np.zeros(len(_POOLED_GAPS))
        for start in range(0, len(slots), _WORDS_AT_ONCE):
            chunk = self.table.take(
                slots[start : start + _WORDS_AT_ONCE + max(_POOLED_GAPS)], axis=0
            )
            for i, gap in enumerate(_POOLED_GAPS):
                shifted = chunk[gap : gap + _WORDS_AT_ONCE]
                similarities[i] += np.vdot(chunk[: len(shifted)], shifted) / max(
                    len(slots) - gap, 1
                )
        return np.concatenate(
            [
                mean,
                stddev,
                similarities,
                [np.log1p(len(slots)), len(unique_slots) / len(slots)],
            ]
        )


def _accumulate_context_vectors(
    sums: np.ndarray, words: WordHashes, window: int
) -> None:
    flat_sums = sums.reshape(-1)
    dimensions = sums.shape[1]
    row_offsets = _hash_to_slots(words, len(sums)) * dimensions
    text_indices = words.owners()
    same_text_masks = {
        gap: (text_indices[gap:] == text_indices[:-gap]).astype(np.int64)
        for gap in range(1, window + 1)
    }
    for i, sign in enumerate(_INDEX_SIGNS):
        columns = ((words.hashes >> (10 * i) & 1023) * dimensions >> 10).view(np.int64)
        for gap, mask in same_text_masks.items():
            np.add.at(flat_sums, row_offsets[gap:] + columns[:-gap], sign * mask)
            np.add.at(flat_sums, row_offsets[:-gap] + columns[gap:], sign * mask)


def _hash_to_slots(words: WordHashes, num_slots: int) -> np.ndarray:
    """Map each word to a slot using the high bits of its hash. The low bits determine the index vector."""
    return ((words.hashes >> 40) * num_slots >> 24).view(np.int64)


def _normalise_in_place(vectors: np.ndarray) -> None:
    vectors /= np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12)[:, None]
