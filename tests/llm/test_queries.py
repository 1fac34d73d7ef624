"""Tests for the built-in corpus queries, run against the generated tables."""

import hashlib
import re
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterlake.llm import queries
from meterlake.llm.tokenizing import resolve_tokenizer_path
from tests.brute_force import area_under_curve
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.test_packing import gapless_loads
from tests.llm.test_personal_data import RULES, entity_spans
from tests.llm.test_simhash import reference_fingerprint, reference_component_roots


def column_by_id(folder, table, column):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return column_by_id(folder, "documents", "text")


def test_flags_documents_containing_benchmark_text_as_contaminated(
    spark, folder, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize(item) for item in column_by_id(folder, "benchmark", "text").values()
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, benchmark_texts))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            rows_of(
                queries.benchmark_overlaps(spark, folder).select(
                    "doc_id", "contaminated"
                )
            )
        )
        == expected
    )


def test_predicts_quality_of_held_out_documents(spark, folder, texts):
    labels = column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 5 == 0 for n in texts
    }
    holdout = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        area_under_curve(
            [row.score for row in holdout], [labels[row.doc_id] == 1 for row in holdout]
        )
        > 0.95
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout]) > 0.95


def test_personal_data_digests_match_reference_patterns(spark, folder, texts):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts) and any("term" in row.spans for row in rows)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in entity_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            ",".join(expected).count(kind) for kind in RULES
        ]
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == (
            row.sanitized_text != texts[row.doc_id]
        )


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in column_by_id(folder, "documents", "text").items()
    }
    roots = reference_component_roots(fingerprints.values())
    min_id_by_root = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_id_by_root[roots[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(rows_of(queries.near_duplicate_groups(spark, folder)), expected)


def test_redacts_only_token_assignments(spark, folder, texts):
    expected = {
        doc_id: re.sub(r'(?i)(?<=token = ")\w+', "[secret]", text)
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            rows_of(
                queries.secret_findings(spark, folder).select("doc_id", "redacted_text")
            )
        )
        == expected
        != texts
    )


def test_cross_entropy_is_higher_for_low_quality_documents_outside_target_set(
    spark, folder, texts
):
    scores = dict(
        rows_of(queries.cross_entropy_scores(spark, folder).select("doc_id", "score"))
    )
    quality, toxic = (
        column_by_id(folder, "labels", name) for name in ("quality", "toxic")
    )
    non_target_ids = [
        doc_id for doc_id in quality if toxic[doc_id] or not quality[doc_id]
    ]
    assert scores.keys() == texts.keys()
    assert (
        area_under_curve(
            [scores[doc_id] for doc_id in non_target_ids],
            [not quality[doc_id] for doc_id in non_target_ids],
        )
        > 0.85
    )


def test_packing_preserves_all_tokens_with_high_utilization(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        expected += [
            (doc_id, start, crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed_df = queries.packed_pieces(spark, folder)
    assert_same_rows(
        rows_of(packed_df.select("doc_id", "start", "ids_crc32")), expected
    )
    sequence_lengths = gapless_loads(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    )
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_nearest_vectors_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), queries.NEAREST_VECTORS_SQL, folder
    )


def test_predicts_language_of_held_out_documents(spark, folder):
    languages = column_by_id(folder, "documents", "lang")
    rows = queries.document_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 3 == 1 for n in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
