"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterlake.llm.batches import (
    chunk_by_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from meterlake.llm.corpus import select_texts

ID_BYTES = 4
_CHUNK_BYTES = 2**21
_CACHE_BYTES = 20 * 2**20
_ENCODE_BATCH_SIZE = 256
_SEPARATOR = "~"
_MAX_CACHED_WORD_LENGTH = 32
_PROBE_TEXT = "Two  words,\nthen\tit's 42 more .\r\n\n élan"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | Path | None = None) -> Path:
    """Return a tokenizer file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split only the documents longer than `max_tokens`.

    `tokenizer_path` points to a `tokenizers` JSON file, which only needs to exist on the driver.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32 values). A null or empty text yields the single token `eos_id`. Every row is tokenized,
    including duplicates and rows with null ids.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_broadcast.value)
        eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
        for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            encoded = [ids + eos_bytes for ids in encoder.encode(batch["text"][chunk])]
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded])
            piece_counts = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            byte_offsets = lengths_to_offsets(lengths * ID_BYTES).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(b"".join(encoded)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    return map_batches(
        select_texts(docs),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Produces the same ids as `Tokenizer.encode`, caching them per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, probe_ids = self._encode_each([_SEPARATOR, _PROBE_TEXT])
        self.by_word = bool(self.separator) and probe_ids == b"".join(
            self._encode_each(_PROBE_TEXT.split())
        )
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words through the cache. Frequent words appear early, so a full cache just stops adding entries."""
        cache_hits = self.known.filter(pc.is_in(self.known["word"], words))
        new_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_ids = [
            ids
            for batch in batched(new_words.to_pylist(), _ENCODE_BATCH_SIZE)
            for ids in self._encode_together(batch)
        ]
        new_entries = pa.table([new_words, new_ids], schema=self.known.schema)
        if self.known.nbytes < _CACHE_BYTES:
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH)
            )
            self.known = pa.concat_tables([self.known, cacheable])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as one delimited string, which is much cheaper than encoding them separately.

        Falls back to per-word encoding if the separator's ids also occur within a word.
        """
        parts = self._encode_each([f" {_SEPARATOR} ".join(words)])[0].split(
            self.separator
        )
        is_unambiguous = len(parts) == len(words) and not any(
            len(part) % ID_BYTES for part in parts
        )
        return parts if is_unambiguous else self._encode_each(words)

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self.tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    """Return this Python worker's encoder, reusing its word cache across tasks."""
    return _Encoder(tokenizer_json)
