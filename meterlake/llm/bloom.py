"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

MAX_BITS = 2**28
_BITS_PER_KEY = 64
_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter capped at MAX_BITS. More keys raise the false positive rate but never cause false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str) -> BloomFilter:
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        num_bits = min(MAX_BITS, _BITS_PER_KEY << rows.count().bit_length())
        low = col(hash_col).bitwiseAND(2**32 - 1)
        high = shiftrightunsigned(hash_col, 32)
        bit_positions = array(
            *((low + probe * high).bitwiseAND(num_bits - 1) for probe in range(_PROBES))
        )
        nonzero_words = (
            rows.select(explode(bit_positions).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("index"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.uint64)
        words[nonzero_words["index"].to_numpy()] = (
            nonzero_words["word"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for probe in range(_PROBES):
            bit_positions = ((hashes & (2**32 - 1)) + probe * (hashes >> 32)) & (
                64 * len(self.words) - 1
            )
            hits = np.flatnonzero(
                (
                    self.words.take((bit_positions >> 6).view(np.int64))
                    >> (bit_positions & 63)
                )
                & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices
