"""Select and deduplicate rows from a table that holds multiple dated snapshots of one source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake.operators.dedup import keep_first
from meterlake.operators.joins import join_on, union_all

POSITION_COLUMNS = ("source_file", "line_no")


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `ingest_date`. If the table is partitioned by it, other partitions are pruned."""
    return df.filter(col("ingest_date") == df.agg(F.max("ingest_date")).scalar())


def deduplicate_snapshots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each snapshot, dropping rows with a null in any key column."""
    return keep_first(
        df.dropna(subset=list(keys)), ["ingest_date", *keys], POSITION_COLUMNS
    )


def get_current_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys, then return the latest remaining snapshot, deduplicated."""
    return deduplicate_snapshots(
        get_latest_snapshot(df.dropna(subset=list(keys))), keys
    )


def get_latest_snapshot_per_period(
    df: DataFrame, period_col: str, rivals: DataFrame | None = None
) -> DataFrame:
    """Return each period's rows from the latest snapshot that covers it, treating null as its own period.

    A restatement therefore replaces the entire period, and any row it omits is dropped. Rows in `rivals` also count
    when determining the latest snapshot, but are not returned.
    """
    snapshot_dates = union_all(
        [
            input_df.select(period_col, "ingest_date")
            for input_df in (df, rivals)
            if input_df is not None
        ]
    )
    latest_dates = snapshot_dates.groupBy(period_col).agg(
        F.max("ingest_date").alias("ingest_date")
    )
    return join_on(df, latest_dates, [period_col, "ingest_date"], "left_semi")
