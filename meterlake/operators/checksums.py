"""Compute checksums of landed files and compare them over time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from meterlake.functions.measures import alias_columns

# Lines are concatenated into blocks of at most this many consecutive line numbers.
_LINES_PER_BLOCK = 64
_FILES_PER_BATCH = 4096


def checksum_files(lines_df: DataFrame) -> DataFrame:
    """Return `line_count`, `total_bytes` and `sha256` per `source_file`, terminating each line with a line feed.

    SHA-256 cannot be parallelised, so a single task must read a file's bytes in order. Sorting lines and concatenating
    them into blocks is distributed across all tasks. The final stage streams the blocks through the hash without
    loading the whole file into memory.
    """
    content = expr(
        """encode(concat(
        array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n'), '\\n'), 'UTF-8')"""
    )
    blocks_df = (
        lines_df.groupBy(
            "source_file", expr(f"line_no DIV {_LINES_PER_BLOCK}").alias("block_no")
        )
        .agg(*alias_columns(line_count=count("*"), content=content))
        .repartition("source_file")
        .sortWithinPartitions("source_file", "block_no")
    )

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_file_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
            for batch in batches:
                file_runs = pc.run_end_encode(batch["source_file"])
                run_ends = file_runs.run_ends.to_pylist()
                for name, start, end in zip(
                    file_runs.values.to_pylist(), [0, *run_ends], run_ends
                ):
                    yield name, batch.slice(start, end - start)

        def iter_checksums() -> Iterator[dict]:
            for name, file_slices in groupby(
                iter_file_slices(), key=lambda item: item[0]
            ):
                hasher = hashlib.sha256()
                line_count = 0
                total_bytes = 0
                for _, file_slice in file_slices:
                    line_count += pc.sum(file_slice["line_count"]).as_py()
                    for block in file_slice["content"]:
                        hasher.update(block.as_buffer())
                        total_bytes += block.as_buffer().size
                yield dict(
                    source_file=name,
                    line_count=line_count,
                    total_bytes=total_bytes,
                    sha256=hasher.hexdigest(),
                )

        for rows in batched(iter_checksums(), _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    return blocks_df.mapInArrow(
        checksum_partition,
        "source_file string, line_count bigint, total_bytes bigint, sha256 string",
    )


def compare_checksums(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the `status` of every file in either manifest: ok, changed, missing or new."""
    expected_hashes_df = expected_df.select(
        "source_file", col("sha256").alias("expected_sha256")
    )
    actual_hashes_df = actual_df.select(
        "source_file", col("sha256").alias("actual_sha256")
    )
    status_expr = """CASE WHEN actual_sha256 IS NULL THEN 'missing' WHEN expected_sha256 IS NULL THEN 'new'
        WHEN expected_sha256 = actual_sha256 THEN 'ok' ELSE 'changed' END AS status"""
    return expected_hashes_df.join(
        actual_hashes_df, "source_file", "full_outer"
    ).selectExpr("source_file", status_expr, "expected_sha256", "actual_sha256")
