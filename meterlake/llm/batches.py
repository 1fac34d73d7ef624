"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from meterlake.session import apply_default_conf
from meterlake.storage.scratch import shared_folder

CHUNK_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, including those that start later.

    Also set a small Arrow batch size unless one is configured, since each batch is buffered several times off-heap.
    """
    sc = apply_default_conf(spark).sparkContext
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_location = shared_folder(spark) / f"meterlake-code-{uuid.uuid4().hex}.zip"
    zip_location.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_location.path)
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch, producing zero or more output batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (output for batch in batches for output in func(batch)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one value per text. `func` is called on each chunk from `chunk_by_bytes`."""
    ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_by_bytes(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most `chunk_bytes` plus one text, to bound a task's memory usage."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_by_weight(weights: np.ndarray, chunk_weight: int) -> Iterator[slice]:
    """Return consecutive slices covering all items, each weighing at most `chunk_weight` plus one item."""
    return equal_value_slices(
        (np.cumsum(weights, dtype=np.int64) - weights) // chunk_weight
    )


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds) if start < end)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )
