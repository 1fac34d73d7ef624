"""Corpus queries that run the LLM data operators on a directory of tables, using production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each stored at `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from meterlake.llm import (
    decontamination,
    nearest,
    packing,
    personal_data,
    simhash,
    spans,
)
from meterlake.llm.corpus import assign_fold, prepare_lookup_keys
from meterlake.llm.cross_entropy import cross_entropy_difference
from meterlake.llm.language import LanguageIdentifier
from meterlake.llm.quality import QualityClassifier
from meterlake.llm.secret_scan import SecretScanner, generate_synthetic_findings
from meterlake.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from meterlake.session import apply_default_conf

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# Brute-force reference implementation of `nearest_vectors` in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_default_conf(spark).read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark (11 matching words in a 13-word window)."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "contaminated",
        "overlap_words",
        spans.format_spans(col("spans"), "start", "end").alias("word_spans"),
        concat_ws(",", col("item_ids").cast("array<string>")).alias("benchmark_items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Labels in the `held_out` fold are not trained on."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_classifier(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scores.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on the `quality` labels, holding out one of five folds for evaluation."""
    return QualityClassifier.fit(
        docs,
        labels.filter(assign_fold(5) != 0).select(
            "doc_id", col("quality").alias("label")
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts and digest, all masked spans, and the sanitised text."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in personal_data.DETECTORS]
    return personal_data.sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(
            spans.format_spans(filter_spans_by_kind(*kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        spans.format_spans(col("spans"), "kind", "start", "end").alias("spans"),
        "sanitized_text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the smallest id in its connected component.

    Two documents share an edge if their fingerprints are within Hamming distance 3.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans, and redacted text."""
    scanned = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        read_table(spark, data_dir, "documents"), path="source"
    )
    return scanned.select(
        "doc_id",
        col("candidate_count").alias("n_candidates"),
        size("secrets").alias("n_secrets"),
        spans.format_spans(col("secrets"), "start", "end").alias("spans"),
        "redacted_text",
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using high-quality, non-toxic documents as the target corpus."""
    docs = read_table(spark, data_dir, "documents")
    target_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    target_docs = docs.join(
        prepare_lookup_keys(target_ids), "doc_id", "left_semi"
    ).select("text")
    return cross_entropy_difference(docs, target_docs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantised inner product for each vector whose id is divisible by 100."""
    vectors = nearest.quantize(read_table(spark, data_dir, "embeddings"))
    return nearest.top_k_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (one of three) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
