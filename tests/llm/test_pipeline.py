"""Tests for the corpus pipeline. The documents and the credential are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from meterlake.storage.scratch import materialize
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose

BENCHMARK_ITEM = prose("benchmark", 30)
GOOD_DOCS = [(n, prose(n, 150)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, prose(n, 150).upper().replace(" ", "!!! ")) for n in range(60, 100)
]
DUPLICATE_DOCS = [
    (100, GOOD_DOCS[1][1]),
    (101, GOOD_DOCS[2][1].replace(" ", "  ")),
    GOOD_DOCS[3],
]
CONTAMINATED_DOC = (102, f"{prose('before')} {BENCHMARK_ITEM} {prose('after')}")
SECRET_DOC = (103, prose("secret", 400) + " password=9f2c41d07be35a68c1 ba")


def write_tables(spark, landing_dir, rows):
    docs_df = make_corpus(
        spark, rows, lang=[None] * len(rows), source=[None] * len(rows)
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{landing_dir}/documents.parquet"
    )
    labels = [(n, int(n < 60), None) for n in range(10, 90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{landing_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{landing_dir}/benchmark.parquet")
    return str(landing_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    landing_dir = write_tables(
        spark,
        tmp_path,
        [*GOOD_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, SECRET_DOC],
    )
    results = [spark.read.parquet(f"{landing_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], landing_dir)))

    ids_by_stage = [
        sorted(doc_id for (doc_id,) in rows_of(df.select("doc_id")))
        for df in results[1:]
    ]
    clean_ids = list(range(60))
    assert ids_by_stage == [
        sorted([*clean_ids, 3, 100, 101, 102, 103]),
        [*clean_ids, 102, 103],
        *[[*clean_ids, 103]] * 3,
    ]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    masked_text = prose("secret", 400) + " password=[secret] ba"
    assert rows_of(results[4].filter("doc_id = 103").select("text", "n_chars")) == [
        (masked_text, len(masked_text))
    ]
    assert_same_rows(
        rows_of(corpus_pipeline.run(spark, landing_dir)), rows_of(results[-1])
    )


@pytest.mark.parametrize(
    ("name", "rows_lost"),
    [("simhash_near_dedup", 5), ("benchmark_decontamination", 0), ("secret_scan", 0)],
)
def test_stage_preserves_edge_case_rows_except_duplicates(
    spark, tmp_path, name, rows_lost
):
    landing_dir = write_tables(spark, tmp_path, edge_case_rows())
    docs_df = spark.read.parquet(f"{landing_dir}/documents.parquet")
    output_rows = rows_of(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, landing_dir)
    )
    assert len(output_rows) == len(edge_case_rows()) - rows_lost and set(
        output_rows
    ) <= set(rows_of(docs_df))


@pytest.mark.parametrize(
    ("rows", "documents"),
    [(edge_case_rows(), 10), ([], 0)],
    ids=["odd rows", "no rows"],
)
def test_pipeline_completes_on_unlabeled_corpus(spark, tmp_path, rows, documents):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
        .filter("piece = 0")
        .count()
        == documents
    )
