"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language is modeled by a byte-level context tree. A text's code length is the number of bits an arithmetic coder
would need under that tree, with counts fixed after training. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, shiftright

from meterlake.llm.batches import (
    chunk_by_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from meterlake.llm.corpus import coerce_text
from meterlake.operators.ranking import number_rows
from meterlake.storage.scratch import intermediates, materialize

UNDETERMINED = "und"
_CHUNK_BYTES = 2**21
_ROOT = 1


class ContextTree:
    """PPM model of next-byte counts per context, using escape method C and full exclusion.

    A node is a byte n-gram encoded as an integer with a leading 1 sentinel. Dropping its last byte gives its context.
    """

    def __init__(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        escapes: np.ndarray,
    ):
        """Build the tree from `nodes`, which must be sorted and include every node's suffix (first byte removed).

        For each node, `totals` and `escapes` give the total and distinct counts of bytes that followed its context in
        training, including pruned nodes. Pruned bytes are encoded via the escape symbol, which absorbs their counts.
        """
        self.nodes, self.counts = nodes, counts
        self.contexts, context_starts, child_counts = np.unique(
            nodes >> 8, return_index=True, return_counts=True
        )
        self.totals = totals[context_starts]
        self.escapes = escapes[context_starts]
        self.escaping = (
            self.escapes + self.totals - np.add.reduceat(counts, context_starts)
        )
        self.unseen_bytes = max(256 - child_counts[0], 1)
        sentinels = 256 ** (np.searchsorted(256 ** np.arange(8), nodes, "right") - 2)
        # Total count of each context's bytes in the next shorter context, where they are excluded after an escape.
        self.ruled_out = np.add.reduceat(
            counts[np.searchsorted(nodes, nodes % sentinels + sentinels)],
            context_starts,
        )

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(windows))
        excluded = np.zeros(len(windows), np.int64)
        pending = np.arange(len(windows))
        for length in range(order + 1, 0, -1):
            nodes = windows[pending] & (256**length - 1) | 256**length
            context_idx, has_context = _search_sorted(self.contexts, nodes >> 8)
            matched = pending[has_context]
            context_idx = context_idx[has_context]
            node_idx, has_node = _search_sorted(self.nodes, nodes[has_context])
            denominator = (
                self.totals[context_idx] - excluded[matched] + self.escapes[context_idx]
            )
            bits[matched] += np.log2(
                denominator
                / np.where(has_node, self.counts[node_idx], self.escaping[context_idx])
            )
            excluded[matched] = self.ruled_out[context_idx]
            pending = np.concatenate([pending[~has_context], matched[~has_node]])
        bits[pending] += np.log2(self.unseen_bytes)
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one PPM context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    @intermediates()
    def fit(
        cls, docs: DataFrame, order: int = 4, max_nodes: int = 4_000_000
    ) -> LanguageIdentifier:
        """Train on all documents with a non-null `lang`, using contexts of up to `order` bytes.

        If the trees exceed `max_nodes` in total, they are pruned to that limit by dropping the nodes with the lowest
        relative frequency in their language. Pruning does not change a context's total or escape count.
        """
        if not 0 <= order <= 6:
            raise ValueError("order must be from 0 to 6")
        nodes = materialize(_count_nodes(docs, order))
        node_table = (
            nodes
            if nodes.count() <= max_nodes
            else _most_frequent_nodes(nodes, max_nodes)
        ).toArrow()
        trees = {}
        for lang in sorted(node_table["lang"].unique().to_pylist()):
            lang_nodes = node_table.filter(pc.equal(node_table["lang"], lang)).sort_by(
                "node"
            )
            trees[lang] = ContextTree(
                *(
                    lang_nodes[name].to_numpy()
                    for name in ("node", "count", "total", "escapes")
                )
            )
        return cls(trees, order)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` (the posterior probability) for each row of `docs`.

        Each language's prior is proportional to its training data size, which dominates for very short texts.
        Ties are broken by language name. Null texts and texts without letters are UNDETERMINED with score 0, as are
        all texts if the model has no languages. IDs are passed through and may be null or duplicated.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return_type = "struct<lang_pred: string, score: double>"
        predict_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: model_bc.value._guess(texts),
            return_type,
            _CHUNK_BYTES,
        )
        return docs.select("doc_id", predict_udf(coerce_text()).alias("guess")).select(
            "doc_id", "guess.*"
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        windows, offsets = _encode_byte_windows(texts, self.order)
        codes, uniques = pd.factorize(windows, sort=True)
        nonempty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits[nonempty, lang_idx] = np.add.reduceat(
                tree.code_lengths(uniques, self.order).take(codes), offsets[nonempty]
            )
        return bits

    def _guess(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees:
            bits = self.code_lengths(texts)[has_letter] - np.log2(
                [tree.totals[0] for tree in self.trees.values()]
            )
            langs[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _count_nodes(docs: DataFrame, order: int) -> DataFrame:
    """Count the highest-order byte n-grams during the scan, then derive lower-order counts from the aggregates.

    Each node also includes its context's `total` and `escapes`.
    """

    def count_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
                windows, counts = np.unique(
                    _encode_byte_windows(texts[chunk], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(windows)),
                        "window": windows,
                        "count": counts,
                    }
                )

    labeled_docs = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), coerce_text().alias("text")
    )
    partial_counts = map_batches(
        labeled_docs, count_windows, "lang string, window long, count long"
    )
    suffixes = array(
        *(col("window") % 256**length + 256**length for length in range(1, order + 2))
    )
    by_context = Window.partitionBy("lang", shiftright("node", 8))
    return (
        partial_counts.groupBy("lang", "window")
        .agg(F.sum("count").alias("count"))
        .select("lang", explode(suffixes).alias("node"), "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "total": F.sum("count").over(by_context),
                "escapes": count("*").over(by_context).cast("short"),
            }
        )
    )


def _most_frequent_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return the top nodes by relative frequency in their language. Ties favor shorter nodes to preserve suffixes."""
    lang_sizes = (
        nodes.where(shiftright("node", 8) == _ROOT)
        .groupBy("lang")
        .agg(F.sum("count").alias("bytes"))
    )
    sort_keys = [(col("count") / col("bytes")).desc(), "node", "lang"]
    ranked = number_rows(nodes.join(broadcast(lang_sizes), "lang"), sort_keys)
    return ranked.where(col("row_no") <= max_nodes).select(*nodes.columns)


def _encode_byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-encoded windows of `order` + 1 bytes and per-text offsets. Texts are left-padded with newlines."""
    lengths = pc.binary_length(texts).to_numpy()
    padded = (b"\n" * 7).join([b"", *texts.cast(pa.binary()).to_pylist(), b""])
    int64_view = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    windows = int64_view & (256 ** (order + 1) - 1)
    return windows[
        concat_ranges(lengths_to_offsets(lengths + 7)[:-1], lengths)
    ], lengths_to_offsets(lengths)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning their indices and a mask of which were found."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
