"""Tests for the quality classifier and its components. The low-quality text is deliberately synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import word_vectors
from meterlake.llm.network import Network
from meterlake.llm.quality import QualityClassifier
from meterlake.llm.word_vectors import WordVectors
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose

ROWS = [
    (n, prose(n) if n % 3 else prose(n).upper().replace(" ", "!!! "))
    for n in range(240)
]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(180)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
        (1101, 0),
        (1101, 1),
    ]
    return QualityClassifier.fit(
        make_corpus(spark, ROWS + edge_case_rows()),
        make_labels(spark, labels),
        max_examples=150,
    )


def test_classifies_unlabelled_documents(spark, classifier):
    predicted = rows_of(
        classifier.score(make_corpus(spark, ROWS[180:])).select("doc_id", "predicted")
    )
    assert_same_rows(predicted, [(n, int(n % 3 > 0)) for n in range(180, 240)])


def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark, classifier):
    rows = edge_case_rows() + ROWS[:3]
    texts = pa.array([text or "" for _, text in rows])
    scores = classifier.network.probabilities(classifier.vectors.pool(texts)).tolist()
    docs = make_corpus(spark, rows)
    assert all(0 <= score <= 1 for score in scores)
    assert_same_rows(
        rows_of(classifier.score(docs)),
        [(row[0], p, int(p >= 0.3)) for row, p in zip(rows, scores)],
    )
    accepted_df = classifier.keep_accepted(docs)
    assert accepted_df.schema == docs.schema
    assert_same_rows(
        rows_of(accepted_df.select("doc_id", "text")),
        [row for row, p in zip(rows, scores) if p >= 0.3],
    )


def test_scores_fall_back_to_smoothed_prior_with_no_labels_or_single_class(spark):
    docs = make_corpus(spark, ROWS[:1])
    empty_df = make_corpus(spark, [])
    untrained_classifier = QualityClassifier.fit(empty_df, make_labels(spark, []))
    assert untrained_classifier.score(empty_df).count() == 0
    assert rows_of(untrained_classifier.score(docs, threshold=0.5)) == [(0, 0.5, 1)]
    assert Network.fit(np.ones((8, 2)), np.ones(8)).probabilities(
        np.zeros((1, 2))
    ) == pytest.approx(0.9)


def test_word_vectors_match_for_identical_contexts_and_are_partition_independent(spark):
    texts = [
        "we feed cats each day",
        "we feed dogs each day",
        "a red car drove off",
        *map(prose, range(20)),
    ]
    docs = make_corpus(spark, enumerate(texts))
    vectors = WordVectors.fit(docs)
    cats, dogs, car = vectors.pool(pa.array(["cats", "dogs", "car"]))[:, :64]
    assert cats @ dogs == pytest.approx(1) and cats @ car < 0.6
    assert np.array_equal(vectors.table, WordVectors.fit(docs.repartition(7)).table)


def test_chunked_pooling_matches_single_pass(classifier, monkeypatch):
    text = pa.array([prose("long", 1000)])
    expected = classifier.vectors.pool(text)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    assert classifier.vectors.pool(text) == pytest.approx(expected, abs=1e-6)


def test_network_learns_nonlinear_boundary_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    network = Network.fit(features[:6000], labels[:6000])
    network.output_weights *= 3
    network.output_bias *= 3
    network.calibrate(features[6000:9000], labels[6000:9000])
    assert network.temperature == pytest.approx(3, rel=0.2)
    assert (
        np.abs(network.probabilities(features[9000:]) - true_probs[9000:]).mean() < 0.05
    )
