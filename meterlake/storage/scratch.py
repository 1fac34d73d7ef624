"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss.

This is the only module that deletes anything, and it deletes only inside folders that this process created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import is_local
from meterlake.storage.location import Location

_created_folders: set[str] = set()
_scope: ContextVar[Intermediates | None] = ContextVar("scope", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def new_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder, deleted when the enclosing `intermediates` block exits or, without one, by `release`."""
    return _new_folder(spark, purpose, _scope.get())


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates its lineage and lets Spark choose join strategies based on its actual size. The data has the same
    lifetime as a folder created by `new_folder`.
    """
    return _materialize(rows, partition_by, _scope.get())


class Intermediates:
    """A scope that tracks the intermediate tables materialized by one job."""

    def __init__(self, outer: Intermediates | None):
        self.outer = outer
        self.folders: list[Location] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the job's result in the caller's scope, so that it survives this scope's cleanup."""
        return _materialize(rows, (), self.outer)


@contextmanager
def intermediates() -> Iterator[Intermediates]:
    """Delete the scratch tables and folders created in a `with` block or decorated function when it exits."""
    scope = Intermediates(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            discard(folder)


def _new_folder(
    spark: SparkSession, purpose: str, scope: Intermediates | None
) -> Location:
    folder = shared_folder(spark) / f"meterlake-{purpose}-{uuid.uuid4().hex}"
    folder.make_folder()
    _created_folders.add(folder.path)
    if scope:
        scope.folders.append(folder)
    return folder


def _materialize(
    rows: DataFrame, partition_by: tuple[str, ...], scope: Intermediates | None
) -> DataFrame:
    path = (_new_folder(rows.sparkSession, "rows", scope) / "data").path
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def discard(location: Location) -> bool:
    """Delete a path only if it is inside this process's scratch space, and return whether it was."""
    in_scratch = any(
        f"{location.path}/".startswith(f"{folder}/")
        for folder in tuple(_created_folders)
    )
    if not in_scratch or ".." in location.path.split("/"):
        return False
    location._file_system.delete(location._hadoop_path, True)
    _created_folders.discard(location.path)
    return True


def release(spark: SparkSession) -> None:
    """Delete all scratch space created by this process. Call only after all results have been consumed."""
    for folder in tuple(_created_folders):
        discard(Location(spark, folder))
