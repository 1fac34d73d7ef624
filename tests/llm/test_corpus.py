"""Tests for filtering documents by join key."""

import pytest

from meterlake.llm import corpus as corpus_module
from meterlake.llm.corpus import having_keys, select_keyed_texts, without_keys
from meterlake.session import overriding
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, executed_plan, edge_case_rows


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (2, False)])
def test_broadcasts_keys_only_below_limit_with_same_results(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_KEYS", limit)
    rows = edge_case_rows(100)
    key_rows = edge_case_rows(100)[::3]
    docs_df = make_corpus(spark, rows)
    keys_df = select_keyed_texts(make_corpus(spark, key_rows))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for filter_fn, keeps_matches in ((having_keys, True), (without_keys, False)):
            filtered_df = filter_fn(docs_df, keys_df).select("doc_id", "text")
            assert_same_rows(
                rows_of(filtered_df),
                [row for row in rows if (row in key_rows) == keeps_matches],
            )
            assert ("Broadcast" in executed_plan(filtered_df)) == is_broadcast
