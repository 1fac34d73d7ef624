"""Plain Parquet tables with an explicit schema, supporting full and per-partition overwrites."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterlake.functions.dates import Day, is_before, is_in_dates
from meterlake.session import run_concurrently
from meterlake.sources.schemas import ddl
from meterlake.storage.location import Location

type Dates = Collection[Day] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark truncates an unpartitioned table before writing, but replaces a partition only after the write succeeds.
# Unpartitioned tables therefore use this dummy partition column, so a failed write leaves the existing data intact.
_UNPARTITIONED = "whole"
_SCHEMA_FILE = "_schema.ddl"
_CUTOFFS_FOLDER = "_retained_from"
_TIMESTAMP_COLUMNS = {
    "landing": "landed_at",
    "bronze": "loaded_at",
    "quarantine": "quarantined_at",
}


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream stage has written."""


@dataclass(frozen=True)
class TableSpec:
    """Table schema and layout. Stored rows contain `columns`, `lineage`, `run_id` and a write timestamp.

    A table is stored in `<zone>/<name>`, or in `<shared_folder>/zone=<zone>` if it is written together with others.
    If `rebalanced` is false, rows are written without a shuffle, so each task should cover few table partitions.
    """

    zone: str
    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None
    shared_folder: str | None = None
    lineage: dict[str, str] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()
    rebalanced: bool = True


class Table:
    """Reader and writer for a lake table, bound to a single pipeline run."""

    _file_options: Mapping[str, object] = {"compression": "zstd"}

    def __init__(self, spec: TableSpec, root: Location, run_id: str):
        self.spec = spec
        self.spark = root.spark
        folder = (
            f"{spec.shared_folder}/zone={spec.zone}"
            if spec.shared_folder
            else f"{spec.zone}/{spec.name}"
        )
        self.location = root / folder
        timestamp_col = _TIMESTAMP_COLUMNS.get(spec.zone, "updated_at")
        input_types = spec.columns | spec.lineage
        self.types = input_types | {"run_id": "string", timestamp_col: "timestamp"}
        self._stored_values = {
            name: f"CAST(`{name}` AS {data_type})"
            for name, data_type in input_types.items()
        }
        self._stored_values |= {
            "run_id": f"'{run_id}'",
            timestamp_col: "current_timestamp()",
        }
        self._partition = spec.partition or _UNPARTITIONED

    def exists(self) -> bool:
        """Return whether a write has ever completed, even if the table is empty."""
        return (self.location / _SCHEMA_FILE).exists()

    def create(self) -> None:
        """Create the table if it does not exist, leaving any existing data untouched."""
        if not self.exists():
            (self.location / _SCHEMA_FILE).write_text(ddl(self.types) + "\n")

    def read(self, dates: Dates = None) -> DataFrame:
        """Read unexpired rows, optionally limited to the given date partitions."""
        self._require()
        df = self._unexpired(self._scan(dates))
        return (
            df if dates is None else df.filter(is_in_dates(self.spec.partition, dates))
        )

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""
        self.location.claim()
        count = self._write_new(self._stamped(df), self.location, [self._partition])
        self.create()
        return count

    def overwrite(self, df: DataFrame, dates: Dates = None) -> int:
        """Overwrite the whole table or, if `dates` is given, the partitions in `df` and `dates`. Return the row count.

        Targeted partitions that receive no rows are emptied. Partitions are replaced only after all new files are
        written, so `df` may be derived from this table.
        """
        return self._replace(self._stamped(df), self._scope(dates))

    def overwrite_covered(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written."""
        return self.overwrite(df, dates=())

    @staticmethod
    def overwrite_together(
        tables: Sequence[Table], df: DataFrame, dates: Dates = None
    ) -> list[int]:
        """Overwrite the tables in a shared folder in one pass and return the number of rows written to each.

        Rows are routed by their `zone` column. Separate writes would have to cache `df` or recompute it per table.
        """
        return Table._write_together(
            tables, df, "overwrite", [table._scope(dates) for table in tables]
        )

    @staticmethod
    def append_together(tables: Sequence[Table], df: DataFrame) -> list[int]:
        """Append to the tables in a shared folder in one pass and return the number of rows written to each."""
        return Table._write_together(tables, df, "append", [set() for _ in tables])

    def data_folders(self) -> list[Location]:
        """Return the folders that contain all active data files."""
        return [self.location]

    def partition_folders(self) -> list[tuple[str | None, Location]]:
        """Return the string value and folder of each partition."""
        return self._partitions_in(self.location)

    def stored_dates(self) -> set[Day]:
        """Return all partition dates, including those of empty or expired partitions."""
        return {day for day, _ in self.partition_folders()}

    def dates_backed_by(self, source: Table) -> Dates:
        """Return the dates to overwrite when rebuilding this table from all of `source`, or None for all dates.

        Downstream zones have longer retention, so a date that has expired in the source must not be emptied here.
        """
        cutoff = source.retained_from()
        if cutoff is None:
            return None
        return {day for day in self.stored_dates() if not is_before(day, cutoff)}

    def retained_from(self) -> date | None:
        """Return the retention cutoff, before which rows have expired, or None if there is none."""
        cutoffs = (self.location / _CUTOFFS_FOLDER).names()
        return date.fromisoformat(cutoffs[-1]) if cutoffs else None

    def retain_from(self, cutoff: date) -> None:
        """Atomically and permanently exclude dates before `cutoff` from `read`."""
        if cutoff > (self.retained_from() or date.min):
            (self.location / _CUTOFFS_FOLDER / cutoff.isoformat()).write_text("")

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(
                f"table {self.spec.zone}/{self.spec.name} has not been written yet"
            )

    def _unexpired(self, df: DataFrame) -> DataFrame:
        cutoff = self.retained_from()
        return (
            df.filter(coalesce(col(self.spec.partition) >= cutoff, lit(True)))
            if cutoff
            else df
        )

    def _scan(self, dates: Dates) -> DataFrame:
        """Read at least the rows for the given dates. Explicit partition paths avoid listing the whole table."""
        if dates is None:
            return self._read_folders(self.location, [self.location]).drop(
                _UNPARTITIONED
            )
        return self._read_partitions(self._scope(dates))

    def _read_partitions(self, values: Iterable[str]) -> DataFrame:
        return self._read_folders(
            self.location, [self._folder_of(value) for value in sorted(values)]
        )

    def _read_folders(self, base: Location, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return self._no_rows()
        return (
            self.spark.read.schema(ddl(self.types))
            .option("basePath", base.path)
            .parquet(*map(str, folders))
        )

    def _folder_of(self, value: str) -> Location:
        return self.location / f"{self._partition}={value}"

    def _partitions_in(self, folder: Location) -> list[tuple[str | None, Location]]:
        prefix = f"{self._partition}="
        values = [name.removeprefix(prefix) for name in folder.names(prefix)]
        return [
            (None if value == _NULL_PARTITION else value, folder / f"{prefix}{value}")
            for value in values
        ]

    def _stamped(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            *[f"{expr} AS `{name}`" for name, expr in self._stored_values.items()],
            *extra_exprs,
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def _partition_text(self) -> str:
        return f"coalesce(CAST(`{self._partition}` AS string), '{_NULL_PARTITION}')"

    def _scope(self, dates: Dates) -> set[str]:
        """Return existing partition values as they appear in folder names, optionally limited to `dates`."""
        existing = {value or _NULL_PARTITION for value, _ in self.partition_folders()}
        return (
            existing
            if dates is None
            else existing & {str(day or _NULL_PARTITION) for day in dates}
        )

    def _write_new(
        self, df: DataFrame, target: Location, partition_cols: Sequence[str]
    ) -> int:
        return self._write(df, target, "append", partition_cols, {"rows": "count(*)"})[
            "rows"
        ]

    def _replace(self, df: DataFrame, scope: set[str]) -> int:
        self.location.claim()
        metric_exprs = {
            "rows": "count(*)",
            "partitions": f"collect_set({self._partition_text()})",
        }
        metrics = self._write(
            df, self.location, "overwrite", [self._partition], metric_exprs
        )
        self._finish_replacing(scope - set(metrics["partitions"]))
        return metrics["rows"]

    @staticmethod
    def _write_together(
        tables: Sequence[Table], df: DataFrame, mode: str, scopes: Sequence[set[str]]
    ) -> list[int]:
        """Write the tables in one pass using the union of their schemas, with nulls for columns a table lacks."""
        cases: dict[str, list[str]] = {}
        metric_exprs = {}
        for table in tables:
            table.location.claim()
            in_zone = f"zone = '{table.spec.zone}'"
            for name, expr in table._stored_values.items():
                cases.setdefault(name, []).append(f"WHEN {in_zone} THEN {expr}")
            metric_exprs[f"{table.spec.zone}_rows"] = f"count_if({in_zone})"
            metric_exprs[table.spec.zone] = (
                f"collect_set(CASE WHEN {in_zone} THEN {table._partition_text()} END)"
            )
        output = df.selectExpr(
            "zone", *[f"CASE {' '.join(cases[name])} END AS `{name}`" for name in cases]
        )

        metrics = tables[0]._write(
            output,
            tables[0].location.parent,
            mode,
            ["zone", tables[0]._partition],
            metric_exprs,
        )
        for table, scope in zip(tables, scopes):
            table._finish_replacing(scope - set(metrics[table.spec.zone]))
        return [metrics[f"{table.spec.zone}_rows"] for table in tables]

    def _finish_replacing(self, stale_partitions: set[str]) -> None:
        """Empty the partitions that received no rows, since dynamic partition overwrite skips them."""

        def write_empty(value: str) -> None:
            self._no_rows().drop(self._partition).write.mode("overwrite").parquet(
                self._folder_of(value).path
            )

        run_concurrently(
            self.spark,
            [partial(write_empty, value) for value in sorted(stale_partitions)],
        )
        self.create()

    def _write(
        self,
        df: DataFrame,
        target: Location,
        mode: str,
        partition_cols: Sequence[str],
        metric_exprs: Mapping[str, str],
    ) -> dict:
        """Write `df` and return its metrics, observed in the write tasks so that retries are not double-counted.

        Rebalancing writes a small partition as one file and splits a large one across tasks according to its size.
        """
        observation = Observation()
        sort_cols = self.spec.sorted_by
        if _UNPARTITIONED in partition_cols:
            df = df.withColumn(_UNPARTITIONED, lit("table"))
        elif partition_cols and self.spec.rebalanced:
            df = df.hint("rebalance", *partition_cols)
        df = df.observe(
            observation,
            *[F.expr(f"{expr} AS `{name}`") for name, expr in metric_exprs.items()],
        )
        df = df.sortWithinPartitions(*partition_cols, *sort_cols) if sort_cols else df
        writer = df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **self._file_options
        )
        writer.partitionBy(*partition_cols).parquet(target.path)
        return observation.get
