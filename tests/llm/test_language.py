"""Tests for code lengths against a reference PPM coder, and for predictions on two synthetic languages."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.language import LanguageIdentifier
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose

NORTHERN_SYLLABLES = "schü ö tz ung ein kra".split()
TRAINING = [("south", prose(n)) for n in range(20)] + [
    ("north", prose(n, 40, NORTHERN_SYLLABLES)) for n in range(20)
]


def make_training_corpus(spark, examples):
    return make_corpus(
        spark,
        [(None, text) for _, text in examples],
        lang=[lang for lang, _ in examples],
    )


def reference_bits(text, training_texts, order):
    def get_context_byte_pairs(string):
        padded = b"\n" * order + string.encode()
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        make_training_corpus(
            spark, TRAINING + [(None, "zzz"), ("south", None), ("mute", "")]
        )
    )


def test_code_lengths_match_reference_coder(identifier):
    texts = [
        "",
        prose("new"),
        "x",
        "",
        prose("new", 30, NORTHERN_SYLLABLES),
        "雲 \x00 badeki",
        "",
    ]
    training_sets = [
        [text for label, text in TRAINING if label == lang] for lang in identifier.trees
    ]
    expected = [
        [reference_bits(text, training_texts, 4) for training_texts in training_sets]
        for text in texts
    ]
    assert list(identifier.trees) == ["north", "south"]
    assert identifier.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_probabilities_sum_to_one(spark):
    pruned_model = LanguageIdentifier.fit(
        make_training_corpus(spark, TRAINING), order=3, max_nodes=1500
    )
    assert 50 < sum(len(tree.nodes) for tree in pruned_model.trees.values()) <= 1500
    for tree in pruned_model.trees.values():
        for context in (b" ba", b"sch", b"qqa", b"qqq"):
            windows = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(windows, 3)).sum() == pytest.approx(1)


def test_retains_rare_contexts_with_long_training_text(spark):
    training_texts = ["ab" * 450_000, "quiz", prose("rare")]
    texts = ["quiz", "abq", prose("new")]
    model = LanguageIdentifier.fit(
        make_training_corpus(spark, [("south", text) for text in training_texts])
    )
    expected = [reference_bits(text, training_texts, 4) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


def test_pruning_drops_only_excess_nodes_and_preserves_context_counts(
    spark, identifier
):
    max_nodes = sum(len(tree.nodes) for tree in identifier.trees.values()) - 100
    pruned_model = LanguageIdentifier.fit(
        make_training_corpus(spark, TRAINING), max_nodes=max_nodes
    )
    assert sum(len(tree.nodes) for tree in pruned_model.trees.values()) == max_nodes
    for tree, full_tree in zip(
        pruned_model.trees.values(), identifier.trees.values(), strict=True
    ):
        indices = np.searchsorted(full_tree.contexts, tree.contexts)
        assert (tree.totals == full_tree.totals[indices]).all() and (
            tree.escapes == full_tree.escapes[indices]
        ).all()


def test_prediction_uses_full_text(spark, identifier):
    rows = [
        (0, prose("a")),
        (1, prose("b", 5, NORTHERN_SYLLABLES)),
        (2, prose("c", 20_000) + prose("d", 40_000, NORTHERN_SYLLABLES)),
    ]
    predictions_df = identifier.predict(make_corpus(spark, rows))
    assert_same_rows(
        rows_of(predictions_df),
        [(0, "south", 1.0), (1, "north", 1.0), (2, "north", 1.0)],
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = edge_case_rows() + [(1, "12 + 3 = 15!")]
    predictions = identifier.predict(make_corpus(spark, rows)).collect()
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    docs_df = make_corpus(spark, [(1, "abc")])
    tied_model = LanguageIdentifier.fit(
        make_training_corpus(spark, [("b", "abc"), ("a", "abc")])
    )
    assert rows_of(tied_model.predict(docs_df)) == [(1, "a", 0.5)]
    assert tied_model.predict(make_corpus(spark, [])).count() == 0
    assert rows_of(
        LanguageIdentifier.fit(make_training_corpus(spark, [])).predict(docs_df)
    ) == [(1, "und", 0.0)]
