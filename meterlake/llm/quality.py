"""Document quality classification using pooled random-indexing word vectors and a small neural network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, xxhash64

from meterlake.llm.batches import from_list_array, matrix_to_list_array, make_text_udf
from meterlake.llm.corpus import prepare_lookup_keys, select_texts, coerce_text
from meterlake.llm.network import Network
from meterlake.llm.word_vectors import WordVectors
from meterlake.storage.scratch import intermediates

THRESHOLD = 0.3
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from text only. The model size is fixed: 8 MB with the default word vectors."""

    vectors: WordVectors
    network: Network

    @classmethod
    @intermediates()
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> QualityClassifier:
        """Train word vectors on all of `docs` and the network on the labeled subset.

        `labels` has `doc_id` and a `label` of 0 or 1. Null labels and labels with no matching document are ignored;
        conflicting labels for a document or for duplicate texts are averaged. At most `max_examples` distinct texts
        are sampled by hash to train the network, and a fifth of these are held out for calibration.
        If there are no labels, every score is 0.5.
        """
        vectors = WordVectors.fit(docs)
        features, targets, hashes = _sample_examples(
            docs, labels, vectors, max_examples
        )
        pa.default_memory_pool().release_unused()
        is_holdout = hashes % _CALIBRATION_FOLDS == 0
        network = Network.fit(features[~is_holdout], targets[~is_holdout])
        network.calibrate(features[is_holdout], targets[is_holdout])
        return cls(vectors, network)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` (the probability of label 1) and `predicted` (0 or 1) for each row of `docs`.

        Null and empty texts are scored as texts with no words. Identical texts get the same score regardless of ID.
        The threshold is inclusive.
        """
        scored = docs.select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that `score` predicts as 1, preserving all columns. Does not shuffle."""
        return docs.filter(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        model_bc = spark.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            probabilities = model_bc.value.network.probabilities(
                model_bc.value.vectors.pool(texts)
            )
            # Round for reproducibility: floating-point error in matmul depends on the batch shape.
            return pa.array(probabilities.round(9))

        return make_text_udf(spark, predict_proba, "double")(coerce_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_examples: int
) -> list[np.ndarray]:
    """Return pooled vectors, labels and text hashes for a labeled sample. Sampling shuffles hashes, not full texts."""
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
    )
    text_labels = (
        texts.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("text_hash")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = prepare_lookup_keys(
        text_labels.orderBy("text_hash").limit(max_examples)
    )
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    def embed_texts(chunk: pa.Array) -> pa.Array:
        return matrix_to_list_array(vectors_bc.value.pool(chunk).astype(np.float32))

    embedding = make_text_udf(docs.sparkSession, embed_texts, "array<float>")("text")
    examples = texts.join(sampled_labels, "text_hash").select(
        "text_hash", "label", embedding.alias("features")
    )
    sample = examples.dropDuplicates(["text_hash"]).toArrow()
    features = from_list_array(sample["features"])[0].reshape(
        len(sample), vectors.pooled_width
    )
    hashes = sample["text_hash"].to_numpy()
    return [
        column[hashes.argsort()]
        for column in (features, sample["label"].to_numpy(), hashes)
    ]
