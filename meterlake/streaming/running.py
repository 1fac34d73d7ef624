"""Streaming query lifecycle management and per-batch progress tracking."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.lake import Lake
from meterlake.session import is_local, overriding
from meterlake.sources.schemas import columns
from meterlake.storage.scratch import intermediates

# Trigger interval that starts each micro-batch as soon as data is available.
IMMEDIATE_TRIGGER = "0 seconds"

_JOURNAL_COLUMNS = columns(
    """stream string, started_at timestamp, batch_no int, input_rows bigint, output_rows bigint,
    state_rows bigint, duration_ms bigint"""
)
_SAVE_EVERY_SECONDS = 5
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_start_lock = threading.Lock()


class RunningStream:
    """A running `foreachBatch` streaming query. When used as a context manager, it stops on exit.

    If `every` sets a trigger interval, the query runs until stopped; otherwise it ends once the backlog is drained.
    `batch_handler` may return the number of rows it wrote. `helper` is an optional downstream stream that the handler
    feeds; it is stopped with this one.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        rows: DataFrame,
        batch_handler: Callable[[DataFrame, int], int | None],
        every: str | None,
        helper: RunningStream | None = None,
    ):
        self.name, self.helper = name, helper
        self.rows_read = self.rows_written = 0
        self.state_rows: int | None = None
        self._journal = lake.journal("stream_progress", _JOURNAL_COLUMNS)
        self._unsaved: dict[int, dict] = {}

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            # Stateful streams disable adaptive query execution, but the batch handler needs it to split skewed keys.
            with overriding(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ), intermediates():
                row_count = batch_handler(batch, batch_id) or 0
            self.rows_written += row_count
            self._unsaved[batch_id] = {"output_rows": row_count} | (
                {"state_rows": helper.state_rows} if helper else {}
            )

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = rows.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", lake.checkpoint(name).path
        )
        with _start_lock, overriding(lake.spark, _stream_conf(lake.spark)):
            self.query = writer.trigger(**trigger).start()

    def __enter__(self) -> RunningStream:
        return self

    def __exit__(self, *_: object) -> None:
        with self.helper or nullcontext():
            self.query.stop()
            self.save_progress()

    def catch_up(self) -> None:
        """Block until all currently available input is processed."""
        # The first wait may return based on a file listing that began before this call. The second cannot.
        self.query.processAllAvailable()
        self.query.processAllAvailable()
        self.save_progress()

    def wait(self, seconds: int | None = None) -> bool:
        """Wait for the query to terminate, up to `seconds` if given, and return whether it did. Raises on failure."""
        while True:
            terminated = self.query.awaitTermination(seconds or _SAVE_EVERY_SECONDS)
            self.save_progress()
            if terminated or seconds:
                return terminated

    def wait_for_rows(self, count: int, seconds: float) -> None:
        """Block until `count` input rows are processed. Unlike `catch_up`, this does not wait for an extra trigger."""
        deadline = time.monotonic() + seconds
        while self.rows_read < count and not self.wait(1):
            if self.rows_read < count and time.monotonic() > deadline:
                raise TimeoutError(
                    f"{self.name} read only {self.rows_read} of {count} rows in {seconds} seconds"
                )

    def save_progress(self) -> None:
        """Save metrics for batches completed since the last call. Spark retains only the last 100 progress updates."""
        reports = [json.loads(progress.json) for progress in self.query.recentProgress]
        completed = [report for report in reports if "addBatch" in report["durationMs"]]
        if unsaved := [
            report for report in completed if report["batchId"] in self._unsaved
        ]:
            records = [
                _extract_progress_metrics(report) | self._unsaved.pop(report["batchId"])
                for report in unsaved
            ]
            self._journal.append(
                [{"stream": self.name, **record} for record in records]
            )
            self.rows_read += sum(record["input_rows"] for record in records)
            self.state_rows = records[-1]["state_rows"]


def stored_progress(lake: Lake, stream: str) -> DataFrame:
    """Return one row per completed batch of a stream, across all runs."""
    return (
        lake.journal("stream_progress", _JOURNAL_COLUMNS)
        .read()
        .filter(col("stream") == stream)
    )


def _stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config overrides that a streaming query captures at startup."""
    # No-data micro-batches would only evict state slightly sooner, at the cost of an empty batch in the sink.
    conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.conf.get(_PARTITION_SIZE_CONF, None) is None:
        # Batches are skewed toward a few dates. At the default partition size, each would be written by a single task.
        conf[_PARTITION_SIZE_CONF] = "16m"
    if is_local(spark):
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    elif spark.conf.get(_STATE_STORE_CONF, None) is None:
        conf[_STATE_STORE_CONF] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        conf[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return conf


def _extract_progress_metrics(report: dict) -> dict:
    state_operators = report["stateOperators"]
    return {
        "started_at": report["timestamp"],
        "batch_no": report["batchId"],
        "input_rows": report["numInputRows"],
        "state_rows": state_operators[0]["numRowsTotal"] if state_operators else None,
        "duration_ms": report["durationMs"]["triggerExecution"],
    }
