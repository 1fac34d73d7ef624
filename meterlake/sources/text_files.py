"""Recursively read the CSV and JSON Lines files in a folder into DataFrames of numbered lines."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha2,
    substr,
    url_decode,
    when,
)

from meterlake.functions.dates import utc_date
from meterlake.functions.measures import alias_columns
from meterlake.functions.parsing import parse_date
from meterlake.functions.text import base_name
from meterlake.sources import schemas
from meterlake.storage.location import Location

# File name prefix regex for each source.
FILE_NAMES = {
    schemas.ORGS.name: "customers?_orgs",
    schemas.USERS.name: "(org_)?users",
    schemas.RESOURCES.name: "(cloud_)?resources",
    schemas.BILLING.name: "billing_monthly",
    schemas.TICKETS.name: "support_tickets",
    schemas.TOUCHES.name: "marketing_touches",
    schemas.SURVEYS.name: "nps_surveys",
}


def read_csv_lines(folder: Location, files: Collection[str] | None = None) -> DataFrame:
    """Read the lines of all `.csv` files, or only those at the given relative paths; no other file is opened."""
    lines = _with_file_metadata(
        folder.spark.read.options(**_glob_options("*.csv")).text(folder.path), folder
    )
    return (
        number_lines(_filter_files(lines, files))
        .withColumns(_snapshot_columns())
        .select(*schemas.CSV_LINES)
    )


def list_csv_files(folder: Location) -> DataFrame:
    """List the `source_file`, `source_name` and `ingest_date` of every `.csv` file without reading its contents."""
    files = _list_files(folder, "*.csv").select(
        *alias_columns(
            source_file=_relative_path(folder), ingest_ts=col("modificationTime")
        )
    )
    return files.withColumns(_snapshot_columns()).drop("ingest_ts")


def read_usage_lines(folder: Location) -> DataFrame:
    """Read the lines of all `.jsonl` files, using each file's modification time as its ingestion time."""
    text_df = folder.spark.read.options(**_glob_options("*.jsonl")).text(folder.path)
    return number_lines(_with_file_metadata(text_df, folder)).select(
        *schemas.USAGE_LINES
    )


def stream_usage_files(folder: Location, files_per_batch: int | None) -> DataFrame:
    """Stream lines from `.jsonl` files as they arrive, oldest first. Micro-batches can be passed to `number_lines`."""
    reader = folder.spark.readStream.options(
        **_glob_options("*.jsonl"), **stream_options(files_per_batch)
    )
    return _with_file_metadata(reader.text(folder.path), folder)


def stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file stream options. `maxFileAge` is raised so files arriving with an old modification time are read."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add `line_no`. Large files are read in blocks, so lines are numbered within each block and then offset."""
    block_key = ["source_file", "block_start"]
    file_window = Window.partitionBy("source_file").orderBy("block_start")
    offset = F.sum("count").over(file_window) - col("count")
    block_offsets = (
        lines.groupBy(*block_key).count().select(*block_key, offset.alias("shift"))
    )
    return (
        lines.withColumn("place", monotonically_increasing_id())
        .join(block_offsets, block_key)
        .withColumn(
            "line_no",
            row_number().over(Window.partitionBy(*block_key).orderBy("place"))
            + col("shift"),
        )
        .drop("block_start", "place", "shift")
    )


def checksum_folder(
    folder: Location, files: Collection[str] | None = None
) -> DataFrame:
    """Compute `total_bytes` and `sha256` from the raw bytes of every file, or only the given files.

    Executors read each file in chunks. If Arrow cannot open the file system, this falls back to Spark, which loads
    each file fully into memory and rejects files larger than 2 GB.
    """

    def hash_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)

        def sha256(name: str) -> str:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()

        for batch in batches:
            yield batch.append_column(
                "sha256",
                pa.array(map(sha256, batch["source_file"].to_pylist()), pa.string()),
            )

    files_df = _list_files(folder, "*").select(
        *alias_columns(source_file=_relative_path(folder), total_bytes=col("length")),
        "content",
    )
    files_df = _filter_files(files_df, files)
    uri = re.sub("^s3a:", "s3:", folder.uri())
    try:
        fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowInvalid):
        return files_df.withColumn("sha256", sha2("content", 256)).drop("content")
    return files_df.drop("content").mapInArrow(
        hash_in_chunks, "source_file string, total_bytes bigint, sha256 string"
    )


def _list_files(folder: Location, pattern: str) -> DataFrame:
    return (
        folder.spark.read.format("binaryFile")
        .options(**_glob_options(pattern))
        .load(folder.path)
    )


def _filter_files(df: DataFrame, files: Collection[str] | None) -> DataFrame:
    return df if files is None else df.filter(col("source_file").isin(list(files)))


def _snapshot_columns() -> dict[str, Column]:
    """Derive `source_name` from the file name and `ingest_date` from the first date in the path, else `ingest_ts`."""
    sources = [
        when(base_name("source_file").rlike(f"^{prefix}"), source)
        for source, prefix in FILE_NAMES.items()
    ]
    path_date = parse_date(regexp_extract("source_file", r"\d{4}-\d\d-\d\d", 0))
    return {
        "source_name": coalesce(*sources),
        "ingest_date": coalesce(path_date, utc_date("ingest_ts")),
    }


def _glob_options(pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def _with_file_metadata(text_df: DataFrame, folder: Location) -> DataFrame:
    return text_df.select(
        *alias_columns(
            line_text=col("value"),
            ingest_ts=col("_metadata.file_modification_time"),
            source_file=_relative_path(folder),
            block_start=col("_metadata.file_block_start"),
        )
    )


def _relative_path(folder: Location) -> Column:
    """Return the file path relative to the folder, so that moving the landing area does not change any rows."""
    encoded_path = regexp_replace("_metadata.file_path", r"^[\w+.-]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(folder.absolute_path().rstrip("/")) + 2))
