"""Exact top-k inner product search using a Voronoi-partitioned kNN join (Lu, Shen, Chen and Ooi, 2012).

Query and data vectors are assigned to their nearest pivots. Per-cell statistics give each query group a distance
bound, and only data within that bound is replicated to the group. Work is partitioned into tiles of one query group and
one data block, both bounded in size regardless of cell skew. Each tile's top k is computed independently, then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from meterlake.llm.batches import map_batches, lengths_to_offsets
from meterlake.llm.voronoi import (
    CellStats,
    SphereTransform,
    as_matrix,
    choose_pivots,
    pairwise_distances,
    find_candidate_cells,
)
from meterlake.storage.scratch import intermediates, materialize

_SAMPLE_PER_PIVOT = 16
_SCORES_PER_CHUNK = 2**21
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class Tiling:
    """Partitioning settings, which do not affect results. The routing table has at most `pivots` squared rows."""

    pivots: int = 256
    queries_per_group: int = 4096
    rows_per_block: int = 16384


DEFAULT_TILING = Tiling()


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize `embedding` to a `vector` of floor(scale * x). Components that do not fit in a long become null."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    vector = transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))
    return embeddings.select("vec_id", vector.alias("vector"))


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 10, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return the top `k` data rows by inner product for each query, excluding rows with the query's ID.

    Both inputs have `vec_id` and an integer `vector`. Returns `query_id`, `rank` (1-based), `vec_id` and the exact
    `score`. Ties are broken by ascending ID. If there are fewer than `k` candidates, all are returned.

    Rows are dropped if the ID, the vector or any component is null, or if the L2 norm is at least 2**31, since scores
    could overflow. Shorter vectors are zero-padded. Duplicate data rows are treated as separate candidates.
    Queries are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    spark = data.sparkSession
    queries, data = _filter_valid_vectors(queries).groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    ), _filter_valid_vectors(data)
    data_dim, max_norm = data.agg(F.max(F.size("vector")), F.max(_length())).first()
    query_dim = queries.agg(F.max(F.size("vector"))).first()[0]
    if data_dim is None or query_dim is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    sphere = SphereTransform(max(data_dim, query_dim), max_norm)
    sample = (
        data.orderBy(xxhash64("vec_id", "vector"))
        .limit(_SAMPLE_PER_PIVOT * tiling.pivots)
        .toArrow()
    )
    pivots = choose_pivots(sphere.data_points(sample["vector"]), tiling.pivots)

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_data, sphere.width, k)

    with intermediates() as scope:
        queries, data = _assign_cells(
            queries, sphere.query_points, pivots
        ), _assign_cells(data, sphere.data_points, pivots)
        query_tiles, data_tiles = (
            df.groupBy("group", "block")
            for df in _tiles(queries, data, pivots, k, tiling)
        )
        candidates = query_tiles.cogroup(data_tiles).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return scope.keep(
            candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


@dataclass(frozen=True)
class _CellPartitioner:
    """Range-partitions rows by cell into equal-sized partitions. A skewed cell spans multiple partitions."""

    offsets: np.ndarray
    size: int

    @classmethod
    def of(
        cls, stats: CellStats, max_rows: int, min_partitions: int = 1
    ) -> _CellPartitioner:
        total_rows = int(stats.sizes.sum())
        return cls(
            lengths_to_offsets(stats.sizes),
            -(-total_rows // max(-(-total_rows // max_rows), min_partitions)),
        )

    def of_row(self) -> Column:
        start = self._offset("cell")
        end = self._offset("cell + 1")
        return expr(f"({start} + pmod(draw, {end} - {start})) div {self.size}")

    def of_cell(self, cell: str) -> Column:
        start = self._offset(cell)
        end = self._offset(f"{cell} + 1")
        return explode(
            expr(f"sequence({start} div {self.size}, ({end} - 1) div {self.size})")
        )

    def _offset(self, cell: str) -> str:
        return f"array({', '.join(f'{offset}L' for offset in self.offsets)})[{cell}]"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(col("vec_id").isNotNull() & (_length() < 2**31))


def _length() -> Column:
    return sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _assign_cells(
    vectors: DataFrame, to_points: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Materialize rows with their nearest pivot, its distance, and a fixed salt (`draw`) that differs for duplicates."""

    def assign_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        distances = pairwise_distances(to_points(batch["vector"]), pivots)
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], **nearest}
        )

    assigned = map_batches(
        vectors,
        assign_batch,
        "vec_id long, vector array<long>, cell long, distance double",
    )
    return materialize(
        assigned.withColumn("draw", xxhash64(monotonically_increasing_id()))
    )


def _tiles(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, tiling: Tiling
) -> list[DataFrame]:
    """Replicate query and data rows to the tiles (`group`, `block`) that need them."""
    spark = data.sparkSession
    query_stats = _summarize_cells(queries, len(pivots))
    data_stats = _summarize_cells(data, len(pivots))
    # Use k + 1 because one of a query's nearest neighbors may be a self-match.
    candidate_cells = find_candidate_cells(
        pivots, query_stats, data_stats, _nearest_to_pivots(data, k + 1), k + 1
    )
    query_partitioner = _CellPartitioner.of(query_stats, tiling.queries_per_group)
    data_partitioner = _CellPartitioner.of(
        data_stats, tiling.rows_per_block, spark.sparkContext.defaultParallelism
    )
    routes = materialize(
        spark.createDataFrame(candidate_cells)
        .withColumn("group", query_partitioner.of_cell("query_cell"))
        .groupBy("group", "cell")
        .agg(F.min("min_distance").alias("min_distance"))
        .withColumn("block", data_partitioner.of_cell("cell"))
    )
    queries = queries.withColumn("group", query_partitioner.of_row()).join(
        routes.select("group", "block").distinct(), "group"
    )
    data = (
        data.withColumn("block", data_partitioner.of_row())
        .join(routes, ["cell", "block"])
        .filter("distance >= min_distance")
    )
    return [df.select("group", "block", "vec_id", "vector") for df in (queries, data)]


def _summarize_cells(rows: DataFrame, num_cells: int) -> CellStats:
    stats = CellStats(np.zeros(num_cells, np.int64), np.zeros(num_cells))
    for cell, size, radius in (
        rows.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        stats.sizes[cell], stats.radii[cell] = size, radius
    return stats


def _nearest_to_pivots(data: DataFrame, rows_per_cell: int) -> pa.Table:
    """Return the rows nearest to each pivot, deduplicated by ID."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    ranked = data.select("vec_id", "cell", "distance", rank.alias("place"))
    nearest = ranked.filter(col("place") <= rows_per_cell).toArrow()
    return nearest.take(np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1])


def _top_k_in_tile(queries: pa.Table, data: pa.Table, dim: int, k: int) -> pa.Table:
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left = as_matrix(queries["vector"], dim)
    right = as_matrix(data["vector"], dim).T
    # float64 matmul is much faster than int64, and is exact as long as every partial sum stays below 2**53.
    if (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    results = [np.empty((3, 0), np.int64)]
    chunk_size = max(_SCORES_PER_CHUNK // max(len(data), 1), 1)
    for start in range(0, len(queries) if len(data) else 0, chunk_size):
        ids = query_ids[start : start + chunk_size]
        scores = (left[start : start + chunk_size] @ right).astype(np.int64)
        is_self_match = ids[:, None] == data_ids
        scores[is_self_match] = np.iinfo(np.int64).min
        rows, columns = np.nonzero(_top_k_mask(scores, k) & ~is_self_match)
        results.append(np.stack([ids[rows], data_ids[columns], scores[rows, columns]]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores in each row, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
