"""Test streaming queries with late data, duplicates, restarts, and replayed or out-of-order batches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake import catalog
from meterlake.jobs import events
from meterlake.lake import Lake
from meterlake.queries.streams import stream_freshness
from meterlake.settings import Settings
from meterlake.storage.batch_table import BatchTable
from meterlake.storage.location import Location
from meterlake.streaming import alerts, freshness, ingest, merge, running
from tests.comparing import assert_same_rows, rows_of
from tests.samples import (
    data_files,
    event,
    event_line,
    make_dataframe,
    line,
    org,
    resource,
    store_dimensions,
    write_landing,
)

# Synthetic data with one deliberately truncated line. The watermark delay is two days, so from delivery 2 onward,
# events at or before 2025-08-18T12:00:00.0005Z are late.
EVENT_LINES = [
    event_line("newest", "2025-08-20T12:00:00.0005Z"),
    event_line("newest", "2025-08-20T12:00:00.0005Z"),
    event_line("unset-clock", "1970-01-01"),
    line('{"event_id": "cut", "timesta'),
    line(""),
    event_line("second-delivery", "2025-01-01", 1),
    event_line(None, delivered=1),
    event_line("on-the-limit", "2025-08-18T12:00:00.0005Z", 2),
    event_line("just-inside", "2025-08-18T12:00:00.000501Z", 2),
    event_line("mended", "2025-08-01", 2),
    event_line("mended", "2025-08-19", 2),
    event_line("newest", "2025-08-21", 3),
    event_line("just-inside", "2025-08-19", 3),
    event_line("on-the-limit", "2025-08-02", 3),
]
EXPECTED_STORED_EVENTS = [
    ("newest", date(2025, 8, 20)),
    ("unset-clock", date(1970, 1, 1)),
    ("second-delivery", date(2025, 1, 1)),
    ("just-inside", date(2025, 8, 18)),
    ("mended", date(2025, 8, 19)),
]


def stored(lake, spec, *columns):
    return rows_of(lake[spec].read().select(*columns))


def drain(stream):
    with stream:
        stream.wait()
    return stream


def fail_before_checkpoint_commit(monkeypatch, spec, failing_label):
    """Inject a failure after the batch is written but before it is committed to the checkpoint."""
    original_append_batch = BatchTable.append_batch

    def append_and_fail(table, df, label):
        count = original_append_batch(table, df, label)
        if (table.spec, label) == (spec, failing_label):
            raise OSError("power cut")
        return count

    monkeypatch.setattr(BatchTable, "append_batch", append_and_fail)


def test_cluster_dedup_state_uses_rocksdb_and_survives_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running, "is_local", lambda _: False)
    lake = Lake(spark, tmp_path, Settings(ingest_dedup="state"))
    for delivery_index, event_ids in enumerate(["ab", "bc"]):
        lines_df = make_dataframe(
            spark,
            "usage_lines",
            [event_line(event_id, delivered=delivery_index) for event_id in event_ids],
        )
        lake[catalog.LANDING_LINES].append(lines_df)
        stream = drain(ingest.start_ingest(lake))
    assert "rocksdb" in stream.helper.query.lastProgress.json
    assert_same_rows(
        stored(lake, catalog.BRONZE_EVENTS, "event_id"),
        [(event_id,) for event_id in "abc"],
    )


def test_splitting_delivery_across_batches_produces_no_late_rows(spark, tmp_path):
    lake = Lake(spark, tmp_path, Settings(lateness_days=1, landed_files_per_batch=1))
    for event_id, event_time in {
        "new": "2025-08-20",
        "next": "2025-08-20",
        "old": "2025-01-01",
    }.items():
        lake[catalog.LANDING_LINES].append(
            make_dataframe(spark, "usage_lines", [event_line(event_id, event_time)])
        )
    drain(ingest.start_ingest(lake))
    assert rows_of(
        ingest.read_progress(lake).agg(
            F.count("*"), F.sum("late_rows"), F.max("state_rows")
        )
    ) == [(3, 0, 3)]


def test_ingest_keeps_first_of_conflicting_duplicates_within_delivery(spark, lake):
    duplicates = [
        event_line("contested", cost_usd_increment=float(i)) for i in range(200)
    ]
    lake[catalog.LANDING_LINES].append(
        make_dataframe(spark, "usage_lines", duplicates[::-1]).repartition(6)
    )
    assert drain(ingest.start_ingest(lake)).rows_read == 200
    assert stored(lake, catalog.BRONZE_EVENTS, "cost_usd_increment") == [(0.0,)]


def test_merge_is_idempotent_and_independent_of_batch_order(spark, lake):
    early_df = make_dataframe(
        spark,
        "usage_events",
        [event("a", "first", 0), event("b", "first", 0), event(None)],
    )
    late_df = make_dataframe(
        spark,
        "usage_events",
        [event("a", "second", 1), event("c", "first", 1), event("b", "second", 2)],
    )
    for batch_df in (late_df, early_df):
        lake[catalog.LANDING_EVENTS].append(batch_df)
        drain(merge.start_merge(lake))

    assert [
        merge.merge_batch(lake, batch_df, batch_id)
        for batch_id, batch_df in enumerate((late_df, early_df))
    ] == [0, 0]
    assert_same_rows(
        stored(lake, catalog.MERGED_EVENTS, "event_id", "event_time"),
        [(event_id, "first") for event_id in "abc"],
    )
    assert stored(lake, catalog.MISSING_ID_EVENTS, "reason") == [("null_event_id",)]


def test_cost_spike_alerts_exactly_once_and_only_on_first_arrival(
    spark, lake, monkeypatch
):
    def process_delivery(delivery_index, **costs):
        rows = [
            event(event_id, delivered=delivery_index, cost_usd_increment=cost)
            for event_id, cost in costs.items()
        ]
        lake[catalog.LANDING_EVENTS].append(make_dataframe(spark, "usage_events", rows))
        drain(alerts.start_alerts(lake, history_df))

    history_df = make_dataframe(
        spark,
        "usage_events",
        [event(f"old{n}", cost_usd_increment=1 + n / 10) for n in range(5)],
    )
    store_dimensions(lake)
    alerts.store_baselines(lake, history_df)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        fail_before_checkpoint_commit(patch, catalog.COST_ALERTS, 0)
        process_delivery(1, spike=50.0, calm=1.2, old0=50.0, unpriced=None)
    process_delivery(2, spike=60.0, calm=60.0, unpriced=60.0, another=70.0)
    assert_same_rows(
        stored(lake, catalog.COST_ALERTS, "event_id", "cost_usd"),
        [("spike", 50.0), ("another", 70.0)],
    )


@pytest.mark.parametrize(
    ("target_seconds", "within_target"), [(300, True), (0.1, False)]
)
def test_freshness_is_measured_for_every_delivery(
    spark, tmp_path, target_seconds, within_target
):
    lines = [
        event_line("a"),
        event_line("b", delivered=1),
        event_line("c", delivered=1),
        line("", 2),
    ]
    landing_dir = write_landing(
        tmp_path, usage_lines=lines, customer_orgs=[org()], cloud_resources=[resource()]
    )
    deliveries = (
        stream_freshness(spark, landing_dir, "1 second", target_seconds)
        .orderBy("ingest_ts")
        .collect()
    )
    assert [(row.events, row.within_target) for row in deliveries] == [
        (count, within_target) for count in (1, 2, 0)
    ]
    assert all(0 < row.seconds_to_bronze <= row.seconds_to_gold for row in deliveries)
    first_bronze_ts, _, last_bronze_ts = (
        row.landed_at.timestamp() + row.seconds_to_bronze for row in deliveries
    )
    assert (
        len({row.landed_at for row in deliveries}) == 3
        and last_bronze_ts - first_bronze_ts > 0.2
    )


def test_wait_for_rows_times_out_without_input(lake):
    with ingest.start_ingest(lake, "1 second") as stream, pytest.raises(TimeoutError):
        stream.wait_for_rows(1, seconds=0)


def test_running_streams_propagate_new_file_to_serving_table(spark, lake, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    store_dimensions(lake)
    with freshness.following(
        lake, Location(spark, input_dir), every="200 milliseconds"
    ) as streams:
        temp_file = input_dir / ".upload"
        temp_file.write_text(
            event_line("a")["line_text"] + "\n\n" + event_line("b")["line_text"]
        )
        temp_file.rename(input_dir / "usage.jsonl")
        for stream in streams:
            stream.catch_up()
    assert_same_rows(
        stored(lake, catalog.FACT_USAGE, "event_id", "line_no"), [("a", 1), ("b", 3)]
    )
    assert stored(lake, catalog.SERVING_DAILY, "events") == [(2,)]
