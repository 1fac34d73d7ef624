"""Statistics and audit checks for the tables stored in a lake."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from meterlake.functions.measures import alias_columns, total
from meterlake.lake import Lake
from meterlake.operators.comparison import count_duplicate_keys
from meterlake.operators.joins import union_all
from meterlake.plans import quality
from meterlake.session import run_concurrently
from meterlake.sources.schemas import columns
from meterlake.storage.table import MissingTableError, Table, TableSpec

_AUDIT_COLUMNS = columns("table_name string, row_count bigint, duplicate_keys bigint")


def list_data_files(table: Table) -> DataFrame:
    """List the `path` and `length` of a table's data files without opening them."""
    folders = [folder.path for folder in table.data_folders()] or [table.location.path]
    reader = table.spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.parquet"
    )
    return reader.load(folders).select("path", "length")


def inventory(lake: Lake, tables: Mapping[str, TableSpec]) -> DataFrame:
    """Return row, duplicate key, partition and file counts, plus file sizes, for each name in `tables`."""
    all_stats = []
    for name, spec in tables.items():
        df = lake[spec].read()
        table_stats = [
            count_duplicate_keys(df, spec.key),
            list_data_files(lake[spec]).agg(
                *alias_columns(file_count=count("*"), total_bytes=total("length"))
            ),
            (
                df.select(spec.partition).distinct() if spec.partition else df.limit(0)
            ).agg(count("*").alias("partition_count")),
        ]
        all_stats += [
            stats.withColumn("table_name", lit(name)) for stats in table_stats
        ]
    metrics = (
        "row_count",
        "duplicate_keys",
        "partition_count",
        "file_count",
        "total_bytes",
    )
    return (
        union_all(all_stats)
        .groupBy("table_name")
        .agg(*[F.max(metric).alias(metric) for metric in metrics])
        .withColumn(
            "avg_file_kb",
            expr("coalesce(round(try_divide(total_bytes, file_count) / 1024, 1), 0)"),
        )
    )


def quarantine_summary(lake: Lake) -> DataFrame:
    """Count the rows in all stored quarantine tables by table, rule and reason."""
    rejects = {
        table.spec.name: table.read()
        for table in lake.stored_tables()
        if table.spec.zone == "quarantine"
    }
    if not rejects:
        raise MissingTableError("no quarantine has been written yet")
    return quality.quarantine_summary(rejects)


def record_audit(lake: Lake, tables: Mapping[str, TableSpec]) -> None:
    """Record each table's current row and duplicate key counts in the audit journal for this run."""

    def audit_table(name: str) -> dict:
        spec = tables[name]
        return {
            "table_name": name,
            **count_duplicate_keys(lake[spec].read(), spec.key).first().asDict(),
        }

    lake.journal("audits", _AUDIT_COLUMNS).append(
        run_concurrently(lake.spark, [partial(audit_table, name) for name in tables])
    )


def compare_audits(lake: Lake, run_ids: Mapping[str, str]) -> DataFrame:
    """Return each table's `rows_<label>` count per run, with `passed` true if counts match and keys are unique."""
    run_col = col("run_id")
    audits = (
        lake.journal("audits", _AUDIT_COLUMNS)
        .read()
        .filter(run_col.isin(*run_ids.values()))
    )
    counts = {
        f"rows_{label}": F.max(when(run_col == run_id, col("row_count")))
        for label, run_id in run_ids.items()
    }
    consistent = expr(
        "min(row_count) = max(row_count) AND coalesce(max(duplicate_keys), 0) = 0"
    )
    return audits.groupBy("table_name").agg(
        *alias_columns(
            **counts,
            duplicate_keys=F.max("duplicate_keys"),
            passed=consistent & (count("*") == len(run_ids)),
        )
    )
