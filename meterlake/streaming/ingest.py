"""Ingest JSON usage lines into Bronze exactly once, dropping duplicate IDs and events past the lateness threshold.

Each micro-batch filters out late events and lines without an ID or a valid timestamp, then keeps the first record for
each ID. Reconciliation later finds and quarantines the dropped lines. Results do not depend on batch boundaries.

`Settings.ingest_dedup` selects how events are deduplicated across batches:

- `arrival` looks up IDs in the Bronze index. There is no state store to size and IDs never expire, but a large batch of
  random IDs scans most of the index. It suits a few large deliveries a day.
- `state` sends each deduplicated batch through a second stream that tracks IDs in Spark's state store. Batch cost is
  independent of the size of Bronze, which suits short trigger intervals. An ID is evicted once it is well past the
  lateness threshold, so a duplicate with a much later timestamp is written again and then quarantined by Silver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from meterlake.catalog import (
    BRONZE_EVENTS,
    LANDING_LINES,
    INGESTED_FILES,
    ON_TIME_EVENTS,
)
from meterlake.functions.dates import MICROS_PER_DAY
from meterlake.functions.measures import alias_columns
from meterlake.functions.text import is_blank
from meterlake.jobs.upkeep import retire
from meterlake.lake import Lake
from meterlake.operators.joins import prune_to_batch_keys
from meterlake.plans.completeness import delivery_of
from meterlake.plans.events import deduplicate_events
from meterlake.session import overriding, run_concurrently
from meterlake.sources import text_files
from meterlake.sources.json_events import is_keyed, parse_events
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import columns
from meterlake.storage.location import Location
from meterlake.storage.scratch import cached
from meterlake.streaming.deliveries import list_source_files, replay, stage_deliveries
from meterlake.streaming.lateness import lateness_of
from meterlake.streaming.running import (
    IMMEDIATE_TRIGGER,
    RunningStream,
    stored_progress,
)

STAGE = "bronze_stream"
_STATE_STAGE = "bronze_state"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_LEDGER_COLUMNS = columns(
    """batch_no int, landed_micros bigint, file string, newest_micros bigint, late_rows bigint,
    stored_at double"""
)


def ingest_landing(lake: Lake, landing: Landing) -> None:
    """Ingest all new usage lines, blocking until they are written to Bronze."""
    if landing.has_table("usage_lines"):
        ingest_lines(lake, landing.usage_lines())
    else:
        ingest_files(lake, landing.folder)


def ingest_lines(lake: Lake, lines: DataFrame) -> None:
    """Ingest the new deliveries in `lines` through the landing table, then purge that table."""
    landing_table = lake[LANDING_LINES]
    with lake.log.step(STAGE, BRONZE_EVENTS.name) as step:
        staged_batches = stage_deliveries(
            landing_table, lines, passed=lake[INGESTED_FILES]
        )
        # Lines compress so well that Spark's minimum split takes seconds to parse while other cores sit idle.
        split_conf = {
            _OPEN_COST_CONF: lake.spark.conf.get(_OPEN_COST_CONF, None) or "256k"
        }
        with overriding(lake.spark, split_conf), start_ingest(
            lake, IMMEDIATE_TRIGGER
        ) as stream:
            replay(stream, landing_table, staged_batches)
        _purge_inbox(lake)
        step.rows_in, step.rows_out = stream.rows_read, stream.rows_written


def ingest_files(lake: Lake, folder: Location) -> None:
    """Ingest new `.jsonl` files directly from a landing folder."""
    with lake.log.step(STAGE, BRONZE_EVENTS.name) as step:
        with start_ingest(lake, folder=folder) as stream:
            stream.wait()
        step.rows_in, step.rows_out = stream.rows_read, stream.rows_written


def start_ingest(
    lake: Lake, every: str | None = None, folder: Location | None = None
) -> RunningStream:
    """Start ingesting from `folder`, or else the landing table, on an interval or until the backlog is drained."""
    lake[BRONZE_EVENTS].create()
    max_files = lake.settings.landed_files_per_batch
    lines = (
        lake[LANDING_LINES].stream(max_files)
        if folder is None
        else text_files.stream_usage_files(folder, max_files)
    )
    # The parser skips blank lines, but they count toward their file's lines, and a delivery may be entirely blank.
    lines = lines.withColumn(
        "line_text", when(is_blank("line_text"), "{}").otherwise(col("line_text"))
    )
    state = _start_state_stream(lake) if lake.settings.ingest_dedup == "state" else None

    def process_batch(batch: DataFrame, batch_id: int) -> int:
        with cached(batch):
            return _ingest_batch(lake, batch, batch_id, state)

    return RunningStream(
        lake,
        STAGE,
        parse_events(lines).drop("line_text", "is_corrupt"),
        process_batch,
        every,
        helper=state,
    )


def read_ledger(lake: Lake) -> DataFrame:
    """Return the maximum event time, late row count and write time for each delivery in each ingested batch."""
    entries = lake.journal("ingest_ledger", _LEDGER_COLUMNS).read()
    return entries.groupBy(*list(_LEDGER_COLUMNS)[:-1]).agg(
        F.min("stored_at").alias("stored_at")
    )


def read_progress(lake: Lake) -> DataFrame:
    """Return per-batch metrics across runs, with times truncated to milliseconds. `state_rows` counts tracked IDs."""
    max_event_time = F.max("newest_micros") - pmod(F.max("newest_micros"), 1000)
    stats = (
        read_ledger(lake)
        .groupBy("batch_no")
        .agg(*alias_columns(newest=max_event_time, late_rows=F.sum("late_rows")))
    )
    batch_window = Window.orderBy("batch_no")
    prev_max_event_time = F.max("newest").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    metric_exprs = alias_columns(
        max_event_ts=timestamp_micros("newest"),
        watermark_ts=timestamp_micros(
            prev_max_event_time - lake.settings.lateness_days * MICROS_PER_DAY
        ),
        late_rows=col("late_rows"),
        state_rows=coalesce("state_rows", F.sum("output_rows").over(batch_window)),
    )
    batches = stored_progress(lake, STAGE).join(stats, "batch_no")
    return batches.select("batch_no", "input_rows", *metric_exprs, "duration_ms")


def _purge_inbox(lake: Lake) -> None:
    """Purge the drained landing table. Source files are recorded first so an interruption cannot cause a reload."""
    landing_table = lake[LANDING_LINES]
    if processed_folders := landing_table.data_folders():
        lake[INGESTED_FILES].append(list_source_files(landing_table))
        landing_table.adopt_compacted(landing_table.new_draft(), landing_table.labels())
        retire(lake, processed_folders)


def _ingest_batch(
    lake: Lake, events: DataFrame, batch_id: int, state: RunningStream | None
) -> int:
    is_late, newest_micros = lateness_of(
        events, lake.checkpoint(f"{STAGE}_deliveries"), batch_id, lake.settings
    )
    numbered = (
        events if "line_no" in events.columns else text_files.number_lines(events)
    )
    deduplicated = deduplicate_events(numbered.filter(is_keyed() & ~is_late))

    def write_bronze() -> int:
        if state:
            return _write_via_state_stream(
                lake, state, deduplicated, batch_id, newest_micros
            )
        existing_ids = prune_to_batch_keys(
            lake[BRONZE_EVENTS].index().select("event_id"), events, "event_id"
        )
        return lake[BRONZE_EVENTS].append_batch(
            deduplicated.join(existing_ids, "event_id", "left_anti"), batch_id
        )

    metric_exprs = alias_columns(
        newest_micros=F.max(when(is_keyed(), unix_micros("event_ts"))),
        late_rows=count_if(is_late),
    )
    stats = events.groupBy(delivery_of(lake.settings).alias("delivery")).agg(
        *metric_exprs
    )
    count, deliveries = run_concurrently(
        lake.spark,
        [write_bronze, stats.select("*", "delivery.*").drop("delivery").collect],
    )
    entries = [
        {"batch_no": batch_id, "stored_at": time.time(), **delivery.asDict()}
        for delivery in deliveries
    ]
    lake.journal("ingest_ledger", _LEDGER_COLUMNS).append(entries)
    return count


def _write_via_state_stream(
    lake: Lake,
    state: RunningStream,
    deduplicated: DataFrame,
    batch_id: int,
    newest_micros: int | None,
) -> int:
    staging_table = lake[ON_TIME_EVENTS]
    prev_rows_written = state.rows_written
    # The initial watermark is the Unix epoch. Clamp the timestamp so events from an unset clock are not dropped.
    newest_ts = timestamp_micros(lit(max(newest_micros or 0, MICROS_PER_DAY)))
    staging_table.append_batch(
        deduplicated.withColumn("newest_ts", newest_ts), batch_id
    )
    state.catch_up()
    retire(lake, [staging_table.batch_folder(batch_id)])
    return state.rows_written - prev_rows_written


def _start_state_stream(lake: Lake) -> RunningStream:
    """Start the stateful deduplication stream.

    The watermark is based on `newest_ts`, which never decreases, so it evicts old IDs but never drops a row as late.
    """
    bronze = lake[BRONZE_EVENTS]

    def append(new_events: DataFrame, batch_id: int) -> int:
        if bronze.has_batch(batch_id):
            # A batch replayed after a restart must still be evaluated, or its IDs would be missing from the state.
            new_events.write.format("noop").mode("append").save()
        return bronze.append_batch(new_events, batch_id)

    # No rate limit is needed: ingestion blocks on each batch, so at most one bounded batch is pending here.
    events = (
        lake[ON_TIME_EVENTS]
        .stream(None)
        .withWatermark("newest_ts", f"{lake.settings.lateness_days} days")
    )
    return RunningStream(
        lake,
        _STATE_STAGE,
        events.dropDuplicatesWithinWatermark(["event_id"]),
        append,
        IMMEDIATE_TRIGGER,
    )
