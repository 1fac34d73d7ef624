"""The data lake context: root location, active settings and current run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake import catalog
from meterlake.session import apply_default_conf
from meterlake.settings import DEFAULTS, Settings
from meterlake.storage import scratch
from meterlake.storage.batch_table import BatchTable, BatchTableSpec
from meterlake.storage.journal import Journal, RunLog
from meterlake.storage.location import Location
from meterlake.storage.serving_table import ServingTable, ServingTableSpec
from meterlake.storage.table import Table, TableSpec


class Lake:
    """Provides jobs with table access, e.g. `lake[catalog.DAILY_USAGE]`, and a run log.

    Only one run may write to a table at a time. Multiple lakes can share a log by using the same `log_folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        settings: Settings = DEFAULTS,
        log_folder: object = None,
    ):
        self.spark = apply_default_conf(spark)
        self.root = Location(spark, root)
        self.settings = settings
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        self.log = RunLog(
            Location(spark, log_folder or self.root / "metadata" / "run_log"),
            self.run_id,
        )

    @classmethod
    def temporary(cls, spark: SparkSession, settings: Settings = DEFAULTS) -> Lake:
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, scratch.new_folder(spark, "lake"), settings)

    def next_run(self) -> Lake:
        """Return the same lake with a new run ID. Run IDs sort by creation time."""
        return Lake(self.spark, self.root, self.settings, self.log.location)

    def __getitem__(self, spec: TableSpec) -> Table:
        table_cls = {
            TableSpec: Table,
            BatchTableSpec: BatchTable,
            ServingTableSpec: ServingTable,
        }[type(spec)]
        return table_cls(spec, self.root, self.run_id)

    def contents(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns, excluding lineage, run ID and write time."""
        return self[spec].read().selectExpr(*spec.columns)

    def stored_tables(self) -> list[Table]:
        """Return the catalog tables that exist in storage."""
        return [table for spec in catalog.TABLES if (table := self[spec]).exists()]

    def journal(self, name: str, column_types: Mapping[str, str]) -> Journal:
        """Return the named journal of run metadata."""
        return Journal(self.root / "metadata" / name, column_types, self.run_id)

    def checkpoint(self, stream_name: str) -> Location:
        """Return a stream's checkpoint location. It is inside the lake because it is only valid with these tables."""
        return self.root / "checkpoints" / stream_name
