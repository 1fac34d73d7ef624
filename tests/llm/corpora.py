"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de ki lo mu na re si to vu".split()
# Intermediate and output column names used by the operators.
CLASHING_NAMES = """key row score label count rank fingerprint component_id spans mentions features path candidates
    findings secrets length offset piece start ids block tokens guess seed item_id draw text_hash dotted.name""".split()


def prose(seed: object, words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "\ufeff𝒳 雲の上 ÉTÉ \x00",
        prose("long", long_text_words),
        "a" * 100_000,
    ]
    duplicate_id_rows = [
        (None, prose("one")),
        (None, prose("two")),
        (None, None),
        (1100, prose("three")),
        (1100, prose("four")),
    ]
    return [*enumerate(texts, 1000), *duplicate_id_rows, *[(1101, prose("five"))] * 3]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with three partitions and an extra column for each name in CLASHING_NAMES."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return with_clashing_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **extra_columns}))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_NAMES if name not in df.columns}
    ).repartition(3)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
