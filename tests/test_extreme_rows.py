"""Tests that jobs tolerate timestamps outside Python's datetime range, a line with 25,001 fields and truncated JSON."""

import pytest
from pyspark.sql.functions import expr

from meterlake.jobs import events
from meterlake.queries import ingestion, operations, profiles, streams, usage
from tests import awkward
from tests.comparing import assert_same_rows, rows_of
from tests.samples import dimensions, make_dataframe, resource, write_landing

DAYS = [("0000-12-31",), ("2025-08-10",), ("+10000-01-01",)]
EXPECTED = {
    streams.stream_refresh_daily_usage: (["usage_date"], DAYS),
    streams.stream_progress: (
        ["year(max_event_ts) > 9000", "input_rows"],
        [("false", "3"), ("true", "1")],
    ),
    operations.lake_end_to_end: (["usage_date"], DAYS),
    operations.bronze_compaction: (["event_date"], DAYS),
    operations.retention_purge: (["sum(rows_removed)", "max(rows_kept)"], [("3", "2")]),
    usage.top_services_lookup: (["as_of_date"], DAYS[-1:]),
    ingestion.jsonl_scan: (["count_if(is_corrupt AND event_id IS NULL)"], [("1",)]),
    ingestion.csv_typed_scan: (
        ["org_name", "nps_score", "length(corrupt_record)"],
        [("Acme", None, None), ("End, less", "7.0", "50009")],
    ),
    ingestion.bronze_snapshot_ingest: (
        ["natural_key || rule_id"],
        [(None,), (None,), ("endlessB00",)],
    ),
    profiles.source_inventory: (["sum(record_count)"], [("7",)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("extreme"), **awkward.EXTREME_TABLES)


def collect_as_strings(df, expressions):
    return rows_of(
        df.select(*(expr(expression).cast("string") for expression in expressions))
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_results_include_extreme_rows(spark, folder, query):
    expressions, expected = EXPECTED[query]
    assert_same_rows(collect_as_strings(query(spark, folder), expressions), expected)


def test_quarantine_replay_releases_events_with_extreme_dates(spark, lake):
    raw_df = make_dataframe(
        spark, "usage_events", awkward.EXTREME_TABLES["usage_events"]
    )
    events.rebuild_silver(
        lake, raw_df, dimensions(spark, resources=[resource("other")])
    )
    assert_same_rows(
        collect_as_strings(
            events.replay_quarantine(lake, dimensions(spark)).filter("released"),
            ["event_date"],
        ),
        DAYS,
    )
