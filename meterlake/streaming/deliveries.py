"""Load landed table data, in arrival order, into the batch tables that serve as streaming sources."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, unix_micros

from meterlake.operators.joins import join_on, union_all
from meterlake.storage.batch_table import BatchTable
from meterlake.storage.location import Location
from meterlake.storage.scratch import intermediates, materialize
from meterlake.streaming.running import RunningStream


@intermediates()
def stage_deliveries(
    table: BatchTable, df: DataFrame, passed: BatchTable | None = None
) -> list[Location]:
    """Stage rows from source files not yet loaded into the table, one batch per `ingest_ts`, in arrival order.

    `passed` lists files that were already loaded and have since been purged from the table.
    """
    if file_dfs := [
        list_source_files(source)
        for source in (table, passed)
        if source and source.labels()
    ]:
        loaded_files = materialize(union_all(file_dfs))
        df = join_on(df, loaded_files, loaded_files.columns, "left_anti")
    label = concat(
        lit(f"{uuid.uuid4().hex[:8]}_"), unix_micros("ingest_ts").cast("string")
    )
    return sorted(table.stage(df.withColumn("batch", label)), key=landed_micros)


def list_source_files(table: BatchTable) -> DataFrame:
    """Return the distinct `ingest_ts` and `source_file` pairs in a table."""
    return table.read().select("ingest_ts", "source_file").distinct()


def landed_micros(staged_batch: Location) -> int:
    """Return the `ingest_ts` of a staged delivery in epoch microseconds."""
    return int(staged_batch.name.rpartition("_")[2])


def replay(
    stream: RunningStream, table: BatchTable, staged_batches: Sequence[Location]
) -> None:
    """Commit staged deliveries one at a time, waiting for the stream to process each."""
    stream.catch_up()
    for batch in staged_batches:
        table.commit(batch)
        stream.catch_up()
