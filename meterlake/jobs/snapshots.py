"""Ingest exported snapshots into Bronze."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.catalog import BRONZE_SNAPSHOTS, REJECTED_RECORDS
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.operators.rules import accepted, filter_rejected
from meterlake.operators.snapshots import get_latest_snapshot_per_period
from meterlake.plans import admission
from meterlake.plans.source_profiles import header_check
from meterlake.session import run_concurrently
from meterlake.sources.schemas import SNAPSHOT_ARRIVAL, SOURCES, Source
from meterlake.storage.scratch import cached, intermediates, materialize
from meterlake.storage.table import Table

STAGE = "bronze_batch"
_SMALL_SNAPSHOT_COUNT = 3


def ingest_csv_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Load CSV snapshot lines into one Bronze table per source and return each record's validation result.

    Fields are mapped by position, ignoring headers, so the run log counts each source's files with a changed header.
    """
    with lake.log.step(STAGE, "csv_lines") as step:
        validated_df, step.counts = run_concurrently(
            lake.spark,
            [
                lambda: materialize(admission.validate_csv_lines(lines), "source_name"),
                partial(_count_changed_headers, lines),
            ],
        )
        row_counts = (
            validated_df.groupBy("source_name", "ingest_date").count().collect()
        )
        step.rows_out = sum(count for _, _, count in row_counts)

    def load_source(source: Source) -> DataFrame:
        records = admission.select_source_records(validated_df, source)
        snapshot_sizes = {
            day: count for name, day, count in row_counts if name == source.name
        }
        # With few snapshots, rebalancing by date barely reduces the file count and limits write parallelism.
        _write_snapshots(
            lake,
            source,
            records,
            snapshot_sizes,
            rebalanced=len(snapshot_sizes) > _SMALL_SNAPSHOT_COUNT,
        )
        return records.select(
            "source_name",
            *SNAPSHOT_ARRIVAL,
            "natural_key",
            "rule_id",
            "reason",
            "record_hash",
        )

    return union_all(
        run_concurrently(
            lake.spark, [partial(load_source, source) for source in SOURCES]
        )
    )


def ingest_typed_snapshots(lake: Lake, source: Source, df: DataFrame) -> None:
    """Load already typed snapshots one at a time, oldest first."""
    lake[BRONZE_SNAPSHOTS[source.name]].create()
    with cached(admission.validate_typed_rows(df, source)) as validated_df:
        for day, count in sorted(validated_df.groupBy("ingest_date").count().collect()):
            _write_snapshots(
                lake,
                source,
                validated_df.filter(col("ingest_date") == day),
                {day: count},
            )


def stored_snapshots(lake: Lake, source: Source) -> DataFrame:
    """Read a source's valid records from Bronze."""
    return lake[BRONZE_SNAPSHOTS[source.name]].read()


def _write_snapshots(
    lake: Lake,
    source: Source,
    validated_df: DataFrame,
    snapshot_sizes: Mapping[date, int],
    rebalanced: bool = True,
) -> None:
    """Overwrite the ingest date or period partitions covered by the snapshots, and quarantine rejected rows."""
    bronze = lake[replace(BRONZE_SNAPSHOTS[source.name], rebalanced=rebalanced)]
    quarantine = lake[REJECTED_RECORDS[source.name]]
    dates = list(snapshot_sizes)
    if bronze.spec.partition == "ingest_date":
        write_accepted = partial(bronze.overwrite, accepted(validated_df), dates)
    else:
        write_accepted = partial(
            bronze.overwrite_covered,
            _get_latest_per_period(accepted(validated_df), bronze),
        )
    with lake.log.step(STAGE, source.name) as step:
        step.rows_in = sum(snapshot_sizes.values())
        write_rejected = partial(
            quarantine.overwrite, filter_rejected(validated_df), dates
        )
        step.rows_out, step.rows_quarantine = run_concurrently(
            lake.spark, [write_accepted, write_rejected]
        )
        step.counts["restated_since"] = (
            step.rows_in - step.rows_out - step.rows_quarantine
        )


def _get_latest_per_period(df: DataFrame, bronze: Table) -> DataFrame:
    """Return the latest snapshot for each period, skipping periods that already have a newer one in Bronze."""
    return get_latest_snapshot_per_period(
        df, bronze.spec.partition, rivals=bronze.read() if bronze.exists() else None
    )


@intermediates()
def _count_changed_headers(lines: DataFrame) -> dict[str, int]:
    changed_df = header_check(lines).filter(
        "NOT width_matches OR size(unmatched_columns) > 0"
    )
    return {
        f"changed_headers_{name}": count
        for name, count in changed_df.groupBy("source_name").count().collect()
    }
