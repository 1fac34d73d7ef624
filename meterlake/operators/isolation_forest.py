"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalies.

By design, each tree is trained on a small sample. Spark draws the samples and builds the trees in separate tasks. The
forest has a fixed size, about 6 KB per tree, and is serialised to every scoring task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pandas_udf,
    sequence,
    struct,
    xxhash64,
)

from meterlake.functions.hashing import hash_bucket
from meterlake.operators.ranking import top_rows_per_group


def with_anomaly_score(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
) -> DataFrame:
    """Add `anomaly_score` in (0, 1], where higher is more anomalous. Features must not be null.

    All randomness comes from hashes of the unique `key`, so scores do not depend on partitioning or on task retries.
    `df` is scanned three times and should be materialized.
    """
    row_count = df.count()
    if row_count < 2:
        return df.withColumn("anomaly_score", lit(0.5))
    sample_size = min(sample_size, row_count)
    expected_lengths = _expected_path_lengths(sample_size)
    samples_df = _draw_samples(
        df.select(key, *features), key, row_count, trees, sample_size
    )
    forest = _build_trees(samples_df, features, expected_lengths).collect()
    mean_length = _mean_path_length(sorted(forest), features)
    return df.withColumn(
        "anomaly_score", F.pow(2.0, -mean_length / float(expected_lengths[sample_size]))
    )


def _expected_path_lengths(max_size: int) -> np.ndarray:
    """Return an array whose element n is the expected path length to isolate one of n points."""
    sizes = np.arange(1, max_size + 1)
    return np.concatenate([[0.0], 2 * (np.cumsum(1 / sizes) - 1)])


def _draw_samples(
    df: DataFrame, key: str, row_count: int, trees: int, sample_size: int
) -> DataFrame:
    """Sample `sample_size` rows for each `tree`.

    Rows are hashed into buckets a few times the sample size, and each tree samples from one bucket. On large inputs,
    most buckets are unused and never shuffled; on small inputs, trees share buckets.
    """
    num_buckets = max(1, row_count // (4 * sample_size))
    candidates_df = (
        df.withColumn("pile", hash_bucket(num_buckets, key))
        .where(col("pile") < trees)
        .withColumn("tree", explode(sequence("pile", lit(trees - 1), lit(num_buckets))))
    )
    return top_rows_per_group(
        candidates_df, ["tree"], [xxhash64(key, "tree"), key], sample_size
    )


def _build_trees(
    samples_df: DataFrame, features: Sequence[str], expected_lengths: np.ndarray
) -> DataFrame:
    """Return one row per tree in binary heap layout: the root is node 1, and node n has children 2n and 2n + 1.

    A node that is not split keeps an infinite threshold, so its points go left until they reach the maximum depth.
    """
    features = list(features)
    max_depth = math.ceil(math.log2(len(expected_lengths) - 1))

    def fit_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample_pdf["tree"].iloc[0])
        rng = np.random.default_rng(tree_id)
        split_features = np.zeros(2**max_depth, dtype=np.int64)
        thresholds = np.full(2**max_depth, np.inf)
        path_lengths = np.zeros(2**max_depth)
        stack = [
            (1, 0, sample_pdf.sort_values("row_no")[features].to_numpy(dtype=float))
        ]
        while stack:
            node, depth, points = stack.pop()
            candidate_features = (
                np.flatnonzero(np.ptp(points, axis=0)) if len(points) > 1 else []
            )
            if depth == max_depth or not len(candidate_features):
                path_lengths[(node << (max_depth - depth)) - 2**max_depth] = (
                    depth + expected_lengths[len(points)]
                )
                continue
            split_features[node] = rng.choice(candidate_features)
            feature_values = points[:, split_features[node]]
            thresholds[node] = rng.uniform(feature_values.min(), feature_values.max())
            right_mask = feature_values > thresholds[node]
            stack += [
                (2 * node, depth + 1, points[~right_mask]),
                (2 * node + 1, depth + 1, points[right_mask]),
            ]
        return pd.DataFrame(
            {
                "tree": [tree_id],
                "axes": [split_features],
                "cuts": [thresholds],
                "depths": [path_lengths],
            }
        )

    schema = "tree bigint, axes array<bigint>, cuts array<double>, depths array<double>"
    return samples_df.groupBy("tree").applyInPandas(fit_tree, schema)


def _mean_path_length(forest: Sequence[tuple], features: Sequence[str]) -> Column:
    """Return each row's path length, averaged over all trees."""
    trees = [
        (np.array(split_features), np.array(thresholds), np.array(path_lengths))
        for _, split_features, thresholds, path_lengths in forest
    ]
    num_leaves = len(trees[0][0])

    @pandas_udf("double")
    def mean_path_length_udf(batch: pd.DataFrame) -> pd.Series:
        feature_values = batch.to_numpy(dtype=float).ravel(order="C")
        row_offsets = np.arange(len(batch)) * batch.shape[1]
        total_lengths = np.zeros(len(batch))
        for split_features, thresholds, path_lengths in trees:
            nodes = np.ones(len(batch), dtype=np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    feature_values[row_offsets + split_features[nodes]]
                    > thresholds[nodes]
                )
            total_lengths += path_lengths[nodes - num_leaves]
        return pd.Series(total_lengths / len(trees))

    return mean_path_length_udf(struct(*features))
