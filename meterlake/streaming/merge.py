"""Deduplicate events by merging them into a target table, for feeds that must never drop late events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from meterlake.catalog import LANDING_EVENTS, MERGED_EVENTS, MISSING_ID_EVENTS
from meterlake.functions.dates import format_date, utc_date
from meterlake.lake import Lake
from meterlake.operators.joins import anti_join
from meterlake.plans.events import deduplicate_events, find_stored_duplicates
from meterlake.sources.schemas import EVENT_ARRIVAL
from meterlake.storage.scratch import cached, intermediates, materialize
from meterlake.streaming.running import RunningStream

STAGE = "event_merge"


def start_merge(lake: Lake, every: str | None = None) -> RunningStream:
    """Start merging typed events from the landing table, on an interval or until the backlog is drained."""
    lake[MERGED_EVENTS].create()
    events = lake[LANDING_EVENTS].stream(lake.settings.landed_files_per_batch)
    return RunningStream(lake, STAGE, events, partial(merge_batch, lake), every)


@intermediates()
def merge_batch(lake: Lake, batch: DataFrame, batch_id: int) -> int:
    """Upsert a batch, keeping the earliest arrival of each event ID regardless of batch order.

    Appending new IDs reads only the table's ID and arrival columns. Existing rows are rewritten only when an
    out-of-order batch supersedes some, and only in the affected `ingest_date` partitions. Pending changes are derived
    from the table itself, so replaying a batch completes an interrupted merge.
    """
    table = lake[MERGED_EVENTS]
    with lake.log.step(STAGE, MERGED_EVENTS.name, batch_id) as step, cached(batch):
        step.rows_in = batch.count()
        null_id_events = batch.filter("event_id IS NULL").selectExpr(
            "*", "'Q01' AS rule_id", "'null_event_id' AS reason"
        )
        step.rows_quarantine = lake[MISSING_ID_EVENTS].append_batch(
            null_id_events, batch_id
        )

        candidates = deduplicate_events(batch).withColumn(
            "ingest_date", utc_date("ingest_ts")
        )
        join_keys = ["event_id", *EVENT_ARRIVAL]
        duplicates = materialize(
            find_stored_duplicates(
                table.read().select(*join_keys, "ingest_date"), batch
            )
        )
        superseded = duplicates.filter("arrival > own_arrival")
        (affected_dates,) = superseded.agg(
            collect_set(format_date("ingest_date"))
        ).first()
        # Candidates are unique and already partitioned by ID, so a plain join does not shuffle them again.
        existing_ids = duplicates.filter("arrival <= own_arrival").select("event_id")
        step.rows_out = table.append(
            candidates.join(existing_ids, "event_id", "left_anti")
        )
        if affected_dates:
            table.overwrite(
                anti_join(table.read(affected_dates), superseded, join_keys),
                affected_dates,
            )
    return step.rows_out
