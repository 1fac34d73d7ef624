"""Secret scanning: high-recall regexes find candidates, and a random forest filters out the false positives.

The scan is a single projection of built-in Spark functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    inline,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm import spans
from meterlake.llm.corpus import coerce_text
from meterlake.llm.forest import Forest
from meterlake.llm.secret_candidates import candidates, features
from meterlake.llm.secret_examples import generate_synthetic_snippets
from meterlake.storage.scratch import intermediates, materialize

REDACTION_PLACEHOLDER = "[secret]"


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret when the fraction of trees voting for it is at least `threshold`."""

    forest: Forest
    threshold: float = 0.5

    @classmethod
    @intermediates()
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 100_000,
        num_trees: int = 21,
        max_depth: int = 10,
    ) -> SecretScanner:
        """Train a scanner on findings (`value`, `before`, `after`, `path`) labelled with `is_secret`.

        Samples at most `max_findings` rows by hash. Unlabelled findings are ignored and null strings are treated as
        empty. Raises ValueError unless the sample contains both classes.
        """
        feature_vector = _feature_array(struct("value", "before", "after"), col("path"))
        examples = findings.filter("is_secret IS NOT NULL").select(
            xxhash64("value", "before", "after", "path", "is_secret").alias("draw"),
            feature_vector.alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
        sample = materialize(examples.orderBy("draw").limit(max_findings))
        if not sample.agg(F.min("label") != F.max("label")).first()[0]:
            raise ValueError(
                "the findings must include both secrets and false positives"
            )
        return cls(Forest.fit(sample, num_trees, max_depth))

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return `doc_id`, `candidate_count`, `secrets` (spans with `score`) and `redacted_text` for each input row.

        `path` optionally names the column holding a document's file path or source. Null paths and texts are treated
        as empty. Ids are only passed through, so they may be null or duplicated.
        """
        return self._scanned(docs, path).select(
            "row.doc_id",
            size("findings").alias("candidate_count"),
            transform(
                "secrets", lambda secret: secret.dropFields("value", "before", "after")
            ).alias("secrets"),
            _redact_secrets().alias("redacted_text"),
        )

    def redact(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Replace each secret in `text` with `REDACTION_PLACEHOLDER`, preserving all rows and columns.

        Texts without secrets, including nulls, are unchanged.
        """
        text = when(size("secrets") > 0, _redact_secrets()).otherwise(col("row.text"))
        return (
            self._scanned(docs, path)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def findings(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return one row per candidate, with its `score`. Label the rows with `is_secret` to retrain with `fit`."""
        return self._scanned(docs, path).select(
            "row.doc_id", "path", inline("findings")
        )

    def _scanned(self, docs: DataFrame, path: str | None) -> DataFrame:
        path_col = col(path).cast("string") if path else lit("")
        rows = docs.select(
            struct("*").alias("row"),
            coerce_text().alias("text"),
            path_col.alias("path"),
        )
        scores = self.forest.scores("features")
        scored = zip_with(
            "candidates",
            scores,
            lambda candidate, score: candidate.withField("score", score),
        )
        return (
            rows.withColumn("candidates", candidates(col("text")))
            .withColumn(
                "features",
                transform(
                    "candidates",
                    lambda candidate: _feature_array(candidate, col("path")),
                ),
            )
            .withColumn("findings", scored)
            .withColumn(
                "secrets",
                F.filter(
                    "findings", lambda finding: finding["score"] >= self.threshold
                ),
            )
        )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from synthetic snippets to bootstrap a scanner.

    A candidate is labelled as a secret if its first six characters occur in a planted secret.
    """
    candidate_rows = generate_synthetic_snippets(spark, count, seed).select(
        "*", inline(candidates(col("text")))
    )
    is_planted = contains("planted", substring("value", 1, 6))
    return candidate_rows.select(
        "value",
        "before",
        "after",
        "path",
        (col("is_secret") & is_planted).alias("is_secret"),
    )


def _feature_array(candidate: Column, path: Column) -> Column:
    return array(
        *features(
            candidate["value"], candidate["before"], candidate["after"], path
        ).values()
    )


def _redact_secrets() -> Column:
    redactions = transform(
        "secrets",
        lambda secret: secret.withField("replacement", lit(REDACTION_PLACEHOLDER)),
    )
    return spans.replace(col("text"), redactions)
