"""Tests for the Voronoi join against brute-force scoring of all pairs."""

from math import inf, nan
from operator import mul

import numpy as np
import pytest

from meterlake.llm import nearest
from meterlake.llm.nearest import Tiling, quantize, top_k_inner_products
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import with_clashing_columns

SMALL_TILES = Tiling(pivots=24, queries_per_group=6, rows_per_block=100)


def make_vectors(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return results


def run_search(spark, queries, data, k, tiling=SMALL_TILES):
    return rows_of(
        top_k_inner_products(
            make_vectors(spark, queries), make_vectors(spark, data), k, tiling
        )
    )


@pytest.mark.parametrize(
    "tiling", [Tiling(), SMALL_TILES], ids=["default", "small tiles"]
)
def test_matches_brute_force_with_ties_duplicates_and_unequal_norms(spark, tiling):
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (600, 3)) * rng.choice([0, 1, 1, 40], (600, 1))
    points[::3] = [9, 9, 9]
    data = list(enumerate(points.tolist()))
    assert_same_rows(
        run_search(spark, data[::20], data, 10, tiling),
        brute_force(data[::20], data, 10),
    )


def test_replicates_clustered_data_only_to_relevant_query_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_tiles = nearest._tiles
    replicated_counts = []

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        replicated_counts.append(tiles[1].count())
        return tiles

    monkeypatch.setattr(nearest, "_tiles", spy_on_tiles)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=1200)] + rng.integers(
        -9, 9, (1200, 8)
    )
    data = list(enumerate(points.tolist()))
    assert_same_rows(
        run_search(spark, data[::20], data, 5), brute_force(data[::20], data, 5)
    )
    num_groups = len(data[::20]) / SMALL_TILES.queries_per_group
    assert replicated_counts[0] < 0.3 * num_groups * len(data)


def test_scores_are_exact_beyond_double_precision(spark):
    data = [(n, [2**30 + 1, n % 3]) for n in range(7)]
    assert_same_rows(run_search(spark, data, data, 3), brute_force(data, data, 3))


def test_excludes_invalid_rows_and_handles_edge_cases(spark):
    valid_rows = [(0, [1, 2]), (1, [3]), (2, []), (3, [5, 5]), (3, [5, 5]), (0, [9, 9])]
    data = valid_rows + [(None, [7, 7]), (4, None), (5, [1, None]), (6, [2**31, 0])]
    assert_same_rows(
        run_search(spark, data, data, 10), brute_force(valid_rows[:4], valid_rows, 10)
    )
    for queries, candidates in (([], data), (data, []), (data[:1], data[:1])):
        assert run_search(spark, queries, candidates, 10) == []


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    components = [0.5, -0.0001, nan, -inf, 1e30, None]
    embeddings_df = spark.createDataFrame(
        [(0, components)], "vec_id long, embedding array<float>"
    )
    assert quantize(embeddings_df).first().vector == [512, -1, None, None, None, None]
