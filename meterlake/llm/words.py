"""Vectorised tokenisation and word hashing over chunks of texts."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.batches import CHUNK_BYTES, lengths_to_offsets

HASH_BASE = 0x9E3779B97F4A7C15

_SPACE, _SYMBOL, _LETTER, _UNSPACED = range(4)
# Unicode ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0x20000, 0x40000),
)


class WordHashes(NamedTuple):
    """The 64-bit word hashes of a batch of texts. The hashes of text i are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def plain_words(texts: pa.Array) -> WordHashes:
    """Hash lower-cased runs of letters, marks and digits. In scripts without spaces, each character is a word."""
    return _hash_char_runs(pc.utf8_lower(texts), lowest_kind=_LETTER)


def surface_words(texts: pa.Array) -> WordHashes:
    """Like `plain_words`, but preserve case and also treat each run of punctuation or symbols as a word."""
    return _hash_char_runs(texts, lowest_kind=_SYMBOL)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _hash_char_runs(texts: pa.Array, lowest_kind: int) -> WordHashes:
    """Compute a polynomial hash of each run's code points, rescaled to be independent of the run's start offset."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    char_classes = _char_class_table().take(code_points)
    run_starts = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _UNSPACED)
        )
        + 1
    )
    powers, inverse_powers = _hash_base_powers(max(len(code_points), 2 * CHUNK_BYTES))
    sums = np.add.reduceat(code_points * powers[: len(code_points)], run_starts)
    word_indices = np.flatnonzero(char_classes[run_starts] >= lowest_kind)
    run_starts = run_starts[word_indices]
    text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
    return WordHashes(
        mix64(sums[word_indices] * inverse_powers[run_starts]),
        np.searchsorted(run_starts, text_starts),
    )


@cache
def _char_class_table() -> np.ndarray:
    def classify_char(char: str) -> int:
        return (
            _LETTER
            if unicodedata.category(char)[0] in "LMN"
            else _SPACE if char.isspace() else _SYMBOL
        )

    char_classes = np.fromiter(
        map(classify_char, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        block = char_classes[start:end]
        block[block == _LETTER] = _UNSPACED
    return char_classes


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
