"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from meterlake.storage.scratch import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge components along the given edges, in place. `roots` maps each index to its component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges (`node`, `root`) with `root` as the smaller endpoint.

    Returns one row per connected node, excluding each component's minimum. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which never increase the edge count and converge quickly even on long chains.
    Each step is an aggregation and a join, so Spark can split a high-degree node across tasks.
    """
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return (
        edges_df.join(min_df, "root", "left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges_df.join(min_df, "node")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    return (
        endpoints_df.groupBy("member")
        .agg((F.max("has_root") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
