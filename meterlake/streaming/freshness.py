"""Run the ingest and refresh streams on a processing-time trigger and measure end-to-end latency to the mart."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from meterlake.catalog import BRONZE_EVENTS, DELIVERY_TIMES, LANDING_LINES
from meterlake.functions.measures import alias_columns
from meterlake.lake import Lake
from meterlake.sources.schemas import columns
from meterlake.storage.location import Location
from meterlake.streaming.deliveries import landed_micros, stage_deliveries
from meterlake.streaming.ingest import read_ledger, start_ingest
from meterlake.streaming.refresh import start_refresh
from meterlake.streaming.running import RunningStream

TRIGGER_INTERVAL = "1 minute"
TARGET_SECONDS = 300


@contextmanager
def following(
    lake: Lake, folder: Location, every: str = TRIGGER_INTERVAL
) -> Iterator[list[RunningStream]]:
    """Stream new `.jsonl` files under `folder` into the mart and its lookup tables until the context exits."""
    with start_ingest(lake, every, folder) as ingest, start_refresh(
        lake, every, lake.settings.serving
    ) as refresh:
        yield [ingest, refresh]


def measure_freshness(
    lake: Lake,
    lines: DataFrame,
    every: str = TRIGGER_INTERVAL,
    target_seconds: float = TARGET_SECONDS,
    delay_seconds: float = 5,
    timeout_seconds: float = 3600,
) -> DataFrame:
    """Commit the deliveries in `lines` one at a time while both streams run, and measure their latency to the mart.

    The lake must have no events yet. Returns one row per delivery with `landed_at`, its Bronze `events` count, the
    seconds until its last event reached Bronze and the mart, and a `within_target` flag. Raises TimeoutError if a
    stream has not caught up within `timeout_seconds`.
    """
    landing_table = lake[LANDING_LINES]
    delivery_times = lake[DELIVERY_TIMES]
    if landing_table.labels() or lake[BRONZE_EVENTS].labels():
        raise ValueError("freshness must be measured in a lake that has no events yet")
    delivery_times.create()
    landings = lake.journal(
        "landings", columns("landed_micros bigint, landed_at double")
    )
    staged_batches = stage_deliveries(landing_table, lines)
    line_count = lines.count()

    def record_gold_arrival(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.groupBy("ingest_ts").agg(
            *alias_columns(events=count("*"), in_gold_at=current_timestamp())
        )
        delivery_times.append_batch(deliveries, batch_id)

    def commit_deliveries(deliveries: list[Location], delay: float) -> None:
        for delivery in deliveries:
            time.sleep(delay)
            landings.append(
                [{"landed_micros": landed_micros(delivery), "landed_at": time.time()}]
            )
            landing_table.commit(delivery)

    with start_refresh(
        lake, every, lake.settings.serving, record_gold_arrival
    ) as refresh:
        # The first trigger fires immediately. Give it one delivery so the rest have to wait for the trigger interval.
        commit_deliveries(staged_batches[:1], 0)
        with start_ingest(lake, every) as ingest:
            commit_deliveries(staged_batches[1:], delay_seconds)
            ingest.wait_for_rows(line_count, timeout_seconds)
            refresh.wait_for_rows(ingest.rows_written, timeout_seconds)

    bronze_times = (
        read_ledger(lake)
        .groupBy("landed_micros")
        .agg(F.max("stored_at").alias("in_bronze_at"))
    )
    arrivals = delivery_times.read().groupBy(
        unix_micros("ingest_ts").alias("landed_micros")
    )
    gold_times = arrivals.agg(
        *alias_columns(
            events=F.sum("events"), in_gold_at=unix_micros(F.max("in_gold_at")) / 1e6
        )
    )
    seconds_to_gold = greatest("in_gold_at", "in_bronze_at") - col("landed_at")
    metric_exprs = alias_columns(
        ingest_ts=timestamp_micros("landed_micros"),
        events=coalesce("events", lit(0)),
        trigger_interval=lit(every),
        landed_at=timestamp_seconds("landed_at"),
        seconds_to_bronze=F.round(col("in_bronze_at") - col("landed_at"), 1),
        seconds_to_gold=F.round(seconds_to_gold, 1),
        within_target=seconds_to_gold <= target_seconds,
    )
    return (
        landings.read()
        .join(bronze_times, "landed_micros")
        .join(gold_times, "landed_micros", "left")
        .select(*metric_exprs)
    )
