"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on a target corpus and one on the input documents (the background). They share the
vocabulary, order and smoothing, and background counts are scaled to the target's size, so the models differ
only in their training data. A document that the target model predicts better gets a negative score.

The n-gram counts grow with the corpus and are never pruned or collected on one node. Documents are processed in
blocks. Each block pre-aggregates its n-gram counts and hash-partitions them into shards; each shard sums the counts
and returns the totals to each block. This limits skew: even a frequent n-gram is sent to its shard once per block.

The vocabulary grows with the target and is partitioned across the same shards. Each block assigns local word ids,
and the shards map the in-vocabulary ones to global ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from meterlake.llm.batches import (
    CHUNK_BYTES,
    chunk_by_bytes,
    from_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_weight,
    ship_package,
    to_list_array,
)
from meterlake.llm.corpus import select_texts, coerce_text
from meterlake.llm.varints import pack, pack_deltas, unpack, unpack_deltas
from meterlake.llm.words import mix64, surface_words
from meterlake.storage.scratch import materialize

_START, _END, _UNKNOWN = 1, 2, 3
_FIRST_WORD_ID = 4
_MAX_ORDER = 3
_KEY_BITS = 62
_TOKENS_PER_CHUNK = 2**16
_ENCODED_SCHEMA = (
    "block long, doc_id long, tokens long, ids binary, words array<long>, counts binary"
)
_WORD_COUNTS_SCHEMA = (
    "block long, shard long, own_ids binary, words array<long>, counts binary"
)
_VOCABULARY_SCHEMA = (
    "block long, shard long, own_ids binary, shared_ids binary, shard_words long"
)
_NGRAM_COUNTS_SCHEMA = "block long, shard long, ngrams binary, counts binary"
_NGRAM_TOTALS_SCHEMA = "block long, shard long, target binary, background binary"
_SCORES_SCHEMA = "doc_id long, tokens long, target_bits double, background_bits double"


@dataclass(frozen=True)
class ModelOptions:
    """Configuration shared by the target and background models.

    Attributes:
        order: Words per n-gram, from 1 to 3.
        min_count: Minimum target frequency for a word to enter the vocabulary. Other words map to the unknown token.
        prior_weight: Pseudo-count given to the next lower-order model (Dirichlet smoothing).
        block_bytes: Bytes of text per block. Like `shard_ngrams`, it bounds task memory without affecting results.
        shard_ngrams: N-gram occurrences per shard.
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 500.0
    block_bytes: int = 10 * 2**20
    shard_ngrams: int = 4_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= _MAX_ORDER:
            raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
        if self.min_count < 1:
            raise ValueError("min_count must be at least 1")


class _CorpusSize(NamedTuple):
    """Size of a training corpus. The token count includes one end token per document."""

    documents: int
    tokens: int


DEFAULT_OPTIONS = ModelOptions()


def cross_entropy_difference(
    docs_df: DataFrame, target_df: DataFrame, options: ModelOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Score each document by its cross-entropy under the target model minus that under the background model.

    Returns one row per row of `docs_df`: `doc_id`, `tokens`, each model's mean loss per token as `target_bits` and
    `background_bits`, and their difference as `score`; lower is closer to the target. Scoring is leave-one-out: both
    models exclude the scored document and its duplicates, so it gains nothing from being in the training data.

    A null or empty text is scored on its end token alone. Ids do not affect scores, and rows are not deduplicated.
    If the target is empty, every score is 0.
    """
    encoded_df = materialize(_encode_corpora(docs_df, target_df, options.block_bytes))
    is_target = col("block") < 0
    sizes = {
        "target": _get_corpus_size(encoded_df.where(is_target)),
        "background": _get_corpus_size(encoded_df.where(~is_target)),
    }
    total_ngrams = options.order * sum(size.tokens for size in sizes.values())
    num_shards = max(
        total_ngrams // options.shard_ngrams,
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )

    vocab_df = materialize(_build_vocabulary(encoded_df, num_shards, options.min_count))
    shard_sizes_df = vocab_df.select("shard", "shard_words").distinct()
    vocab_size, max_shard_size = (
        shard_sizes_df.agg(F.sum("shard_words"), F.max("shard_words")).fillna(0).first()
    )
    id_bits = (_FIRST_WORD_ID + max_shard_size * num_shards).bit_length()
    scorer = _Scorer(
        options, num_shards, id_bits, vocab_size + len({_END, _UNKNOWN}), sizes
    )

    def count_block_ngrams(block: pa.Table, vocab: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        ids = _remap_to_global_ids(block, vocab)["ids"]
        return _count_ngrams(
            block_id if block_id >= 0 else None,
            _build_ngram_keys(ids, options.order, id_bits)[0],
            num_shards,
        )

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        if block["block"][0].as_py() < 0:
            return pa.table({})
        block = _remap_to_global_ids(
            block, lookups.filter(lookups["own_ids"].is_valid())
        )
        return scorer.score(block, lookups.filter(lookups["own_ids"].is_null()))

    # Counting and scoring use the same grouped blocks, including the target's, so that Spark shuffles them only once.
    blocks = encoded_df.drop("words", "counts").groupBy("block")
    vocab_df = vocab_df.select("block", "own_ids", "shared_ids")
    counts_df = blocks.cogroup(vocab_df.groupBy("block")).applyInArrow(
        count_block_ngrams, _NGRAM_COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("shard").applyInArrow(
        _sum_ngram_counts, _NGRAM_TOTALS_SCHEMA
    )
    lookups_df = totals_df.unionByName(
        vocab_df.where(~is_target), allowMissingColumns=True
    )
    scores_df = blocks.cogroup(lookups_df.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores_df.withColumn("score", col("target_bits") - col("background_bits"))


def _map_blocks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `transform` to each partition in blocks of roughly `block_bytes`, regardless of Spark's batch size."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["text"], min(block_bytes, CHUNK_BYTES))
        ):
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= block_bytes:
                yield from transform(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from transform(pa.concat_batches(buffer))

    ship_package(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)


def _encode_corpora(
    docs_df: DataFrame, target_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Tokenize and encode both corpora, with one row per text. Target blocks have negative ids."""
    background_df = select_texts(docs_df).withColumn(
        "number", monotonically_increasing_id()
    )
    target_df = target_df.select(
        lit(None).cast("long").alias("doc_id"), coerce_text().alias("text")
    )
    target_df = target_df.withColumn("number", -1 - monotonically_increasing_id())
    background_df, target_df = (
        _map_blocks(df, _encode_block, _ENCODED_SCHEMA, block_bytes)
        for df in (background_df, target_df)
    )
    return background_df.union(target_df)


def _encode_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Encode each text as a `tokens` count and packed block-local `ids`, assigned by descending word frequency.

    The first row also stores the block's word hashes in `words` and their contribution to the target's `counts`.
    """
    chunks = [
        surface_words(block["text"][rows]) for rows in chunk_by_bytes(block["text"])
    ]
    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    codes, words = pd.factorize(np.concatenate([chunk.hashes for chunk in chunks]))
    counts = np.bincount(codes)
    sort_order = np.argsort(-counts, kind="stable")
    ids = np.insert(
        (np.argsort(sort_order) + _FIRST_WORD_ID)[codes], np.cumsum(lengths), _END
    )
    vocab_offsets = lengths_to_offsets([len(words)] + [0] * (len(block) - 1))
    yield pa.record_batch(
        {
            "block": pa.repeat(block["number"][0], len(block)),
            "doc_id": block["doc_id"],
            "tokens": lengths + 1,
            "ids": pack(ids, lengths_to_offsets(lengths + 1)),
            "words": to_list_array(words[sort_order].view(np.int64), vocab_offsets),
            "counts": pack(
                counts[sort_order] * (block["number"][0].as_py() < 0), vocab_offsets
            ),
        }
    )


def _get_corpus_size(encoded_df: DataFrame) -> _CorpusSize:
    return _CorpusSize(
        *encoded_df.agg(count("*"), coalesce(F.sum("tokens"), lit(0))).first()
    )


def _build_vocabulary(
    encoded_df: DataFrame, num_shards: int, min_count: int
) -> DataFrame:
    """Map local ids (`own_ids`) of in-vocabulary words to global ids (`shared_ids`), per block and shard."""

    def partition_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(len(batch)):
            words = from_list_array(batch["words"][row : row + 1])[0]
            counts = unpack(batch["counts"][row : row + 1])[0]
            sort_order, shard_ids = _assign_shards(words, num_shards)
            unique_shards, sizes = np.unique(shard_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][row], len(unique_shards)),
                    "shard": unique_shards,
                    "own_ids": pack_deltas(
                        sort_order + _FIRST_WORD_ID, lengths_to_offsets(sizes)
                    ),
                    "words": to_list_array(
                        words[sort_order], lengths_to_offsets(sizes)
                    ),
                    "counts": pack(counts[sort_order], lengths_to_offsets(sizes)),
                }
            )

    def assign_global_ids(shard: pa.Table) -> pa.Table:
        words, offsets = from_list_array(shard["words"])
        codes = np.unique(words, return_inverse=True)[1]
        counts = np.bincount(codes, unpack(shard["counts"])[0])
        # Interleave ids across shards, most frequent words first within each, to keep the packed n-grams small.
        ids = (
            _FIRST_WORD_ID
            + np.argsort(np.argsort(-counts, kind="stable")) * num_shards
            + shard["shard"][0].as_py()
        )
        vocab_indices = np.flatnonzero(counts[codes] >= min_count)
        vocab_offsets = np.searchsorted(vocab_indices, offsets)
        return pa.table(
            {
                "block": shard["block"],
                "shard": shard["shard"],
                "own_ids": pack_deltas(
                    unpack_deltas(shard["own_ids"])[0][vocab_indices], vocab_offsets
                ),
                "shared_ids": pack(ids[codes[vocab_indices]], vocab_offsets),
                "shard_words": np.full(
                    len(shard), np.count_nonzero(counts >= min_count)
                ),
            }
        )

    block_words_df = encoded_df.select("block", "words", "counts").where(
        F.size("words") > 0
    )
    return (
        map_batches(block_words_df, partition_words, _WORD_COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(assign_global_ids, _VOCABULARY_SCHEMA)
    )


def _remap_to_global_ids(block: pa.Table, vocab: pa.Table) -> pa.Table:
    """Replace block-local word ids with global vocabulary ids."""
    ids, offsets = unpack(block["ids"])
    local_to_global = np.full(ids.max() + 1, _UNKNOWN)
    local_to_global[_END] = _END
    local_to_global[unpack_deltas(vocab["own_ids"])[0]] = unpack(vocab["shared_ids"])[0]
    return block.drop_columns("ids").append_column(
        "ids", pack(local_to_global[ids], offsets)
    )


def _build_ngram_keys(
    documents: pa.Array, order: int, id_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys to count and the documents' token offsets.

    Keys are grouped by n-gram length up to `order`, with one n-gram ending at each token. They are followed by one
    negative hash key per document, used to count exact duplicates.
    """
    ids, offsets = unpack(documents)
    keys, start_key = [ids], np.zeros(1, np.int64)
    for _ in range(1, order):
        start_key = _extend_keys(start_key, np.array([_START]), id_bits)
        keys.append(
            _extend_keys(
                _lag_within_document(keys[-1], offsets, start_key), ids, id_bits
            )
        )
    positional_keys = _extend_keys(
        concat_ranges(np.zeros(len(documents), np.int64), np.diff(offsets)),
        ids,
        id_bits,
    )
    doc_hashes = (
        np.add.reduceat(mix64(positional_keys.view(np.uint64)), offsets[:-1]) | 2**63
    )
    return np.concatenate([*keys, doc_hashes.view(np.int64)]), offsets


def _extend_keys(keys: np.ndarray, ids: np.ndarray, id_bits: int) -> np.ndarray:
    """Append a token id to each key. Keys that would overflow _KEY_BITS are hashed into a reserved range."""
    extended = keys << id_bits | ids
    overflow_indices = np.flatnonzero(keys >> (_KEY_BITS - id_bits))
    hashed = mix64(
        mix64(keys[overflow_indices].view(np.uint64))
        + ids[overflow_indices].view(np.uint64)
    )
    extended[overflow_indices] = hashed >> (64 - _KEY_BITS) | 2**_KEY_BITS
    return extended


def _lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: int | np.ndarray
) -> np.ndarray:
    """Lag values by one token within each document, using `fill_value` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _assign_shards(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition keys, returning the indices that stably sort them by shard and the shard ids in that order."""
    shard_ids = (mix64(keys.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sort_order = np.argsort(shard_ids, kind="stable")
    return sort_order, shard_ids[sort_order].astype(np.int64)


def _count_ngrams(block: int | None, keys: np.ndarray, num_shards: int) -> pa.Table:
    """Count a block's n-grams, returning one row per shard. `block` is null for target rows."""
    ngrams, counts = np.unique(keys, return_counts=True)
    sort_order, shard_ids = _assign_shards(ngrams, num_shards)
    unique_shards, sizes = np.unique(shard_ids, return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(pa.scalar(block, pa.int64()), len(unique_shards)),
            "shard": unique_shards,
            "ngrams": pack_deltas(ngrams[sort_order], lengths_to_offsets(sizes)),
            "counts": pack(counts[sort_order], lengths_to_offsets(sizes)),
        }
    )


def _sum_ngram_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the target and background totals for each background block's n-grams."""
    ngrams, offsets = unpack_deltas(partial_counts["ngrams"])
    counts = unpack(partial_counts["counts"])[0]
    codes = pd.factorize(ngrams)[0]
    is_background_row = partial_counts["block"].is_valid()
    is_background_ngram = np.repeat(is_background_row.to_numpy(), np.diff(offsets))
    totals = {
        name: pack(np.bincount(codes, counts * mask).astype(np.int64)[codes], offsets)
        for name, mask in (
            ("target", ~is_background_ngram),
            ("background", is_background_ngram),
        )
    }
    return pa.table(
        {"block": partial_counts["block"], "shard": partial_counts["shard"], **totals}
    ).filter(is_background_row)


@dataclass(frozen=True)
class _Scorer:
    """Scores blocks under both models. Holds all model state except the n-gram counts."""

    options: ModelOptions
    shards: int
    id_bits: int
    outcomes: int
    sizes: dict[str, _CorpusSize]

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        unique_keys = np.unique(
            _build_ngram_keys(block["ids"], self.options.order, self.id_bits)[0],
            return_counts=True,
        )[0]
        key_index, totals = pd.Index(
            unique_keys[_assign_shards(unique_keys, self.shards)[0]]
        ), totals.sort_by("shard")
        counts = {model: unpack(totals[model])[0] for model in self.sizes}

        def score_chunk(chunk: pa.Table) -> pa.Table:
            keys, offsets = _build_ngram_keys(
                chunk["ids"], self.options.order, self.id_bits
            )
            ngram_indices, doc_hash_indices = np.split(
                key_index.get_indexer(keys), [-len(chunk)]
            )
            ngram_indices = ngram_indices.reshape(self.options.order, -1)
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            doc_ngram_codes = pd.factorize(
                (ngram_indices * len(chunk) + row_indices).ravel()
            )[0]
            doc_ngram_counts = np.bincount(doc_ngram_codes)[doc_ngram_codes].reshape(
                ngram_indices.shape
            )
            scores = {"doc_id": chunk["doc_id"], "tokens": np.diff(offsets)}
            for model, model_counts in counts.items():
                num_copies = model_counts[doc_hash_indices]
                leave_one_out_counts = (
                    model_counts[ngram_indices]
                    - num_copies[row_indices] * doc_ngram_counts
                )
                scores[f"{model}_bits"] = self._bits_per_token(
                    self.sizes[model], leave_one_out_counts, num_copies, offsets
                )
            return pa.table(scores)

        chunk_slices = chunk_by_weight(block["tokens"].to_numpy(), _TOKENS_PER_CHUNK)
        return pa.concat_tables(score_chunk(block[rows]) for rows in chunk_slices)

    def _bits_per_token(
        self,
        size: _CorpusSize,
        counts: np.ndarray,
        num_copies: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute each document's mean loss in bits. `counts` has a row per n-gram length and a column per token."""
        lengths = np.diff(offsets)
        weight = (
            self.sizes["target"].tokens
            / max(size.tokens, 1)
            / self.options.prior_weight
        )
        probabilities = 1 / self.outcomes
        context_counts = np.repeat(size.tokens - num_copies * lengths, lengths)
        for ngram_counts in counts:
            probabilities = (weight * ngram_counts + probabilities) / (
                weight * context_counts + 1
            )
            context_counts = _lag_within_document(
                ngram_counts, offsets, size.documents - num_copies
            )
        return -np.add.reduceat(np.log2(probabilities), offsets[:-1]) / lengths
