"""Append-only batch tables that support exactly-once streaming writes and downstream streaming reads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterlake.functions.dates import Day
from meterlake.sources.schemas import ddl
from meterlake.sources.text_files import stream_options
from meterlake.storage.location import Location
from meterlake.storage.table import Dates, Table, TableSpec

_BATCH_PREFIX = "batch="
_GENERATION_PREFIX = "generation="
_COMPACTED_BATCHES_FILE = "_batches.json"
_INDEX_FOLDER = "_index/keys"
# Keep row groups small: a micro-batch has few files, and Spark splits files across tasks only at row group boundaries.
_ROW_GROUP_BYTES = 2 * 2**20


@dataclass(frozen=True)
class BatchTableSpec(TableSpec):
    """Spec for a table laid out as `batch=<label>/<partition>=<date>/`.

    Each batch also stores the `indexed` columns in a few index files, sorted by the first indexed column.
    Use a smaller `row_group_bytes` for rows that are expensive to process, to distribute them evenly across tasks.
    """

    indexed: tuple[str, ...] = ()
    row_group_bytes: int = _ROW_GROUP_BYTES


class BatchTable(Table):
    """A table that commits each batch atomically by writing to a hidden staging folder and renaming it.

    Reads expose the batch label in the `batch` column. Once committed, a compacted date partition supersedes its
    source batches and any older generation. Compacted data is hidden from streams, which have already read those rows.
    """

    def __init__(self, spec: BatchTableSpec, root: Location, run_id: str):
        super().__init__(spec, root, run_id)
        self.types |= {"batch": "string"}
        self._file_options = {
            **Table._file_options,
            "parquet.block.size": spec.row_group_bytes,
        }
        self._partitions = [spec.partition] if spec.partition else []
        self._copies = self.location / "_compacted"

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, including compacted ones."""
        return sorted({*self._covered(), *self._folder_labels()})

    def batch_folder(self, label: object) -> Location:
        return self.location / f"{_BATCH_PREFIX}{label}"

    def has_batch(self, label: object) -> bool:
        return self.batch_folder(label).exists() or str(label) in self._covered()

    def append(self, df: DataFrame) -> int:
        return self.append_batch(df, uuid.uuid4().hex)

    def append_batch(self, df: DataFrame, label: object) -> int:
        """Append a labeled batch and return the number of rows written. No-op if the label already exists."""
        if self.has_batch(label):
            return 0
        staging_folder = self.new_draft() / f"{_BATCH_PREFIX}{label}"
        row_count = self._write_new(self._stamped(df), staging_folder, self._partitions)
        self.commit(staging_folder)
        return row_count

    def stage(self, df: DataFrame) -> list[Location]:
        """Stage one batch per value of the `batch` column in a single job. Batches are not visible until `commit`."""
        staging_folder = self.new_draft()
        output_df = self._stamped(df, "batch")
        if self._partitions:
            self._write_new(output_df, staging_folder, ["batch", *self._partitions])
        else:
            # A batch's rows arrive together and are already co-located, so a shuffle would only reduce parallelism.
            output_df.write.options(**self._file_options).partitionBy("batch").parquet(
                staging_folder.path
            )
        self.create()
        return [staging_folder / name for name in staging_folder.names(_BATCH_PREFIX)]

    def commit(self, staged_batch: Location) -> None:
        """Make a staged batch visible to readers."""
        self.create()
        if self.spec.indexed:
            self._write_index(
                self._read_folders(staged_batch.parent, [staged_batch]), staged_batch
            )
        staged_batch.move_to(self.location / staged_batch.name)

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Stream batches as they are committed, without the partition columns, which exist only in folder names."""
        self.create()
        file_schema = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in ("batch", self.spec.partition)
        }
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", **stream_options(files_per_batch)
        )
        return reader.schema(ddl(file_schema)).parquet(self.location.path)

    def index(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Return the indexed columns of all unexpired rows. `labels` restricts which uncompacted batches are read."""
        self._require()
        batches = [
            batch
            for batch in self._loose_batches()
            if labels is None or _batch_label(batch) in labels
        ]
        folders = [
            str(folder / _INDEX_FOLDER)
            for folder in [*self._generations()[-1:], *batches]
        ]
        empty_df = self._no_rows().select(*self.spec.indexed)
        return (
            self._unexpired(self.spark.read.schema(empty_df.schema).parquet(*folders))
            if folders
            else empty_df
        )

    def new_draft(self) -> Location:
        """Return a unique staging folder that is hidden from table readers."""
        return self.location / "_drafts" / uuid.uuid4().hex

    def uncompacted_dates(self) -> set[Day]:
        """Return the partition dates appended to since the last compaction."""
        return {
            day
            for batch in self._loose_batches()
            for day, _ in self._partitions_in(batch)
        }

    def adopt_compacted(
        self, staging_folder: Location, compacted_labels: Sequence[str]
    ) -> None:
        """Supersede the given batches, in one rename, with a complete compacted copy of all partitions they touch."""
        if self.spec.indexed:
            self._write_index(
                self.index(compacted_labels).repartitionByRange(*self.spec.indexed),
                staging_folder,
            )
        (staging_folder / _COMPACTED_BATCHES_FILE).write_text(
            json.dumps(list(compacted_labels))
        )
        self._copies.make_folder()
        generation_ids = [
            int(generation.name.removeprefix(_GENERATION_PREFIX))
            for generation in self._generations()
        ]
        staging_folder.move_to(
            self._copies
            / f"{_GENERATION_PREFIX}{max(generation_ids, default=0) + 1:06d}"
        )

    def data_folders(self) -> list[Location]:
        return [*self._compacted_dates().values(), *self._loose_batches()]

    def live_folders(self) -> list[Location]:
        """Return the `data_folders` plus the index folder of the latest compacted generation."""
        return [
            *self.data_folders(),
            *(generation / _INDEX_FOLDER for generation in self._generations()[-1:]),
        ]

    def partition_folders(self) -> list[tuple[str | None, Location]]:
        uncompacted = [
            partition
            for batch in self._loose_batches()
            for partition in self._partitions_in(batch)
        ]
        return [*self._compacted_dates().items(), *uncompacted]

    def overwrite(self, df: DataFrame, dates: Dates = None) -> int:
        raise TypeError(f"{self.spec.name} only grows by batches")

    def _scan(self, dates: Dates) -> DataFrame:
        uncompacted, compacted = self._loose_batches(), self._compacted_dates()
        if dates is not None:
            days = {day and str(day) for day in dates}
            uncompacted = [
                folder
                for batch in uncompacted
                for day, folder in self._partitions_in(batch)
                if day in days
            ]
            compacted = {
                day: folder for day, folder in compacted.items() if day in days
            }
        df = self._read_folders(self.location, uncompacted)
        if compacted:
            df = df.unionByName(
                self._read_folders(self._copies, list(compacted.values())).drop(
                    "generation"
                )
            )
        return df

    def _write_index(self, df: DataFrame, folder: Location) -> None:
        index_df = df.select(*self.spec.indexed).sortWithinPartitions(
            self.spec.indexed[0]
        )
        index_df.write.options(**self._file_options).parquet(
            str(folder / _INDEX_FOLDER)
        )

    def _folder_labels(self) -> list[str]:
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.location.names(_BATCH_PREFIX)
        ]

    def _loose_batches(self) -> list[Location]:
        compacted_labels = self._covered()
        return [
            self.batch_folder(label)
            for label in self._folder_labels()
            if label not in compacted_labels
        ]

    def _generations(self) -> list[Location]:
        return [self._copies / name for name in self._copies.names(_GENERATION_PREFIX)]

    def _compacted_dates(self) -> dict[str | None, Location]:
        """Return the latest compacted partition folder for each date."""
        return dict(
            partition
            for generation in self._generations()
            for partition in self._partitions_in(generation)
        )

    def _covered(self) -> set[str]:
        generations = self._generations()
        return (
            set(json.loads((generations[-1] / _COMPACTED_BATCHES_FILE).read_text()))
            if generations
            else set()
        )


def _batch_label(batch: Location) -> str:
    return batch.name.removeprefix(_BATCH_PREFIX)
