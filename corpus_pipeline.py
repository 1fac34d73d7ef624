"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Every stage accepts nulls in any column, duplicate rows, extra columns with any name
and empty input; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from meterlake.llm import decontamination, simhash
from meterlake.llm.queries import (
    fit_quality_classifier,
    pack_with_checksums,
    read_table,
)
from meterlake.llm.secret_scan import (
    REDACTION_PLACEHOLDER,
    SecretScanner,
    generate_synthetic_findings,
)
from meterlake.session import build_session
from meterlake.storage.scratch import intermediates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; without labels all rows are kept."""
    return fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, checking each row independently. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for redacted texts. All rows are kept, and null text stays null."""
    redacted = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, path="source"
    )
    n_chars = when(
        col("text").contains(REDACTION_PLACEHOLDER), length("text")
    ).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence. Null or empty text yields a single end token."""
    return pack_with_checksums(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with intermediates() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with intermediates():
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
