"""Tests for the sharded n-gram models against a dictionary-based reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import varints
from meterlake.llm.batches import lengths_to_offsets
from meterlake.llm.cross_entropy import ModelOptions, cross_entropy_difference
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose


def tokenize(text):
    return re.findall(r"[雲の上]|\w+|[^\w\s]+", text or "")


def brute_force(rows, target_rows, options):
    frequencies = Counter(word for _, text in target_rows for word in tokenize(text))
    vocab = {word for word, count in frequencies.items() if count >= options.min_count}

    def extract_events(text):
        tokens = (
            ["<s>"] * options.order
            + [word if word in vocab else "<unk>" for word in tokenize(text)]
            + ["</s>"]
        )
        positions = range(options.order, len(tokens))
        return [
            [tuple(tokens[pos - size : pos + 1]) for size in range(options.order)]
            for pos in positions
        ]

    def compute_cross_entropy(doc, training_docs):
        scale = sum(map(len, target_docs)) / sum(map(len, training_docs))
        prior = options.prior_weight
        ngram_counts = Counter(
            ngram
            for other in training_docs
            if other != doc
            for event in other
            for ngram in event
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        total_bits = 0
        for event in doc:
            p = 1 / (len(vocab) + 2)
            for ngram in event:
                p = (scale * ngram_counts[ngram] + prior * p) / (
                    scale * context_counts[ngram[:-1]] + prior
                )
            total_bits -= math.log2(p)
        return total_bits / len(doc)

    target_docs, corpus_docs = (
        [extract_events(text) for _, text in dataset] for dataset in (target_rows, rows)
    )
    losses = [
        (
            len(doc),
            compute_cross_entropy(doc, target_docs),
            compute_cross_entropy(doc, corpus_docs),
        )
        for doc in corpus_docs
    ]
    return [(row[0], *loss, loss[1] - loss[2]) for row, loss in zip(rows, losses)]


@pytest.mark.parametrize(
    "options",
    [
        ModelOptions(),
        ModelOptions(order=1),
        ModelOptions(3, 2, 2.0, block_bytes=700, shard_ngrams=500),
    ],
    ids=["bigrams", "unigrams", "trigrams in many blocks"],
)
def test_scores_match_brute_force_on_edge_cases(spark, options):
    rows = [(n, prose(n, 40) + ", Yes!!") for n in range(25)] + edge_case_rows(3000)
    target_rows = rows[:8] + [(None, None), (1, prose("five")), (2, prose("other"))]
    scores_df = cross_entropy_difference(
        make_corpus(spark, rows), make_corpus(spark, target_rows), options
    )
    assert_same_rows(rows_of(scores_df), brute_force(rows, target_rows, options))


def test_vocabulary_includes_all_repeated_words_of_large_target(spark):
    num_docs, doc_length = 2200, 1000
    doc_words = [
        [f"w{i * doc_length + pos}" for pos in range(doc_length)]
        for i in range(num_docs)
    ]
    target_df = make_corpus(spark, [(None, " ".join(words)) for words in doc_words] * 2)
    docs_df = make_corpus(spark, [(0, "w5 w6 w7"), (1, "w9 w6 w7"), (2, "x5 x6 x7")])
    scores_df = cross_entropy_difference(
        docs_df, target_df, ModelOptions(order=3)
    ).select("doc_id", "target_bits")

    def compute_cross_entropy(*events):
        """Return bits per token. Each event is a unigram count, then (count, context count) per higher-order n-gram."""
        total_bits = 0
        for unigram_count, *higher_order_counts in (*events, (2 * num_docs,)):
            p = 1 / (num_docs * doc_length + 2)
            for ngram_count, context_count in (
                (unigram_count, 2 * num_docs * (doc_length + 1)),
                *higher_order_counts,
            ):
                p = (ngram_count + 500 * p) / (context_count + 500)
            total_bits -= math.log2(p)
        return total_bits / 4

    bos_counts = [(0, 2 * num_docs)] * 2
    eos_penalty = 2 * math.log2(502 / 500) / 4
    expected = [
        (
            0,
            compute_cross_entropy((2, *bos_counts), (2, (2, 2)), (2, (2, 2), (2, 2)))
            + eos_penalty,
        ),
        (
            1,
            compute_cross_entropy((2, *bos_counts), (2, (0, 2)), (2, (2, 2)))
            + eos_penalty,
        ),
        (2, compute_cross_entropy((0, *bos_counts), (0,), (0,))),
    ]
    assert_same_rows(rows_of(scores_df), expected)


def test_scores_are_sensitive_to_word_order(spark):
    forward = "one two three four "
    backward = "four three two one "
    rows = [(n, (forward if n % 2 else backward) * (20 + n)) for n in range(20)]
    scores_df = cross_entropy_difference(
        make_corpus(spark, rows), make_corpus(spark, [(0, forward * 500)])
    )
    assert all((row.score < 0) == (row.doc_id % 2 == 1) for row in scores_df.collect())


def test_handles_empty_corpus_or_target(spark):
    docs_df = make_corpus(spark, [(1, "a b"), (2, "a")])
    empty_df = make_corpus(spark, [])
    assert cross_entropy_difference(empty_df, docs_df).count() == 0
    assert_same_rows(
        rows_of(cross_entropy_difference(docs_df, empty_df).select("tokens", "score")),
        [(3, 0.0), (2, 0.0)],
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_varint_encoding_round_trips(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets([len(sublist) for sublist in lists])
    assert list(map(list, varints.unpack(varints.pack(values, offsets)))) == [
        list(values),
        list(offsets),
    ]
    assert list(
        map(list, varints.unpack_deltas(varints.pack_deltas(values, offsets)))
    ) == [list(values), list(offsets)]
