"""Iteratively remove outliers and recompute the baseline until none remain, for groups of any size.

Each pass needs an exact median and MAD. Computing those over all values would take several Spark jobs per pass.
Instead, all passes run in memory on a bounded, binned summary of each group. The result is exact unless a median, MAD
or outlier cutoff falls inside a bin. Only those bins and their neighbours are then split by a distributed count, and
trimming is rerun. The number of reruns therefore scales with the logarithm of the group size, not the number of passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterlake.operators.outliers import MAD_SCALE
from meterlake.operators.quantiles import Histogram
from meterlake.storage.scratch import intermediates, materialize

_RESULT_COLUMNS = dict(
    total="bigint",
    kept="bigint",
    passes="int",
    median="double",
    mad="double",
    removed_sum="double",
)
_NEIGHBOURS = 16


def trim_outliers(histogram: Histogram, threshold: float) -> DataFrame:
    """Iteratively remove each group's values whose robust z-score exceeds the threshold.

    Returns each group's `total` and `kept` counts, the number of `passes` that removed values, the final `median` and
    `mad`, and the `removed_sum`.
    """
    if threshold < MAD_SCALE:
        raise ValueError(
            f"a threshold below {MAD_SCALE} could remove every value of a group"
        )
    keys = histogram.keys
    bins = histogram.whole_bins()
    schema = StructType(
        [*bins.schema, *StructType.fromDDL("pieces bigint, outcome array<double>")]
    )
    trim_group = _make_trim_function(
        threshold, histogram.values_per_task, histogram.pieces_per_cut
    )
    with intermediates() as scope:
        refined_bins = bins.selectExpr("*", f"{histogram.pieces_per_cut} AS pieces")
        while True:
            refined_bins = materialize(
                histogram.cut(refined_bins.drop("outcome"))
                .groupBy(*keys)
                .applyInArrow(trim_group, schema)
            )
            if not refined_bins.filter("pieces > 0").count():
                break
        result_exprs = [
            f"CAST(outcome[{i}] AS {dtype}) AS {name}"
            for i, (name, dtype) in enumerate(_RESULT_COLUMNS.items())
        ]
        return scope.keep(
            refined_bins.filter("outcome IS NOT NULL").selectExpr(*keys, *result_exprs)
        )


def _make_trim_function(
    threshold: float, bin_budget: int, max_splits: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a per-group function that adds each bin's split count (`pieces`) and, on the first row, the trimming `outcome`."""

    def find_median_indices(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        order = np.argsort(values)
        cum_weights = np.cumsum(weights[order])
        return order[
            np.searchsorted(
                cum_weights,
                [(cum_weights[-1] - 1) // 2, cum_weights[-1] // 2],
                side="right",
            )
        ]

    def trim_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("value")
        low, high, weights, bin_sums = (
            bins[name].to_numpy() for name in ("value", "top", "weight", "amount")
        )
        midpoints = np.where(low == high, low, low / 2 + high / 2)
        is_inlier = np.ones(len(bins), bool)
        is_ambiguous = np.zeros(len(bins), bool)
        passes = 0
        while True:
            median_indices = find_median_indices(midpoints, weights * is_inlier)
            median = (midpoints[median_indices] / 2).sum()
            deviations = np.abs(midpoints - median)
            mad_low, mad_high = deviations[
                find_median_indices(deviations, weights * is_inlier)
            ]
            mad = mad_low / 2 + mad_high / 2
            min_dev = np.abs(np.clip(median, low, high) - median)
            max_dev = np.maximum(median - low, high - median)
            is_ambiguous[median_indices] = True
            is_ambiguous |= is_inlier & (min_dev <= mad_high) & (max_dev >= mad_low)
            if mad == 0:
                break
            all_outliers, is_outlier, any_outliers = (
                MAD_SCALE * np.array([min_dev, deviations, max_dev]) / mad > threshold
            )
            is_ambiguous |= is_inlier & any_outliers & ~all_outliers
            if not (is_inlier & is_outlier).any():
                break
            is_inlier = is_inlier & ~is_outlier
            passes = passes + 1

        nearby_ambiguous = np.convolve(
            is_ambiguous & (low < high), np.ones(2 * _NEIGHBOURS + 1)
        )[_NEIGHBOURS:-_NEIGHBOURS]
        needs_split = (nearby_ambiguous > 0) & (low < high)
        num_splits = needs_split * min(
            max_splits, max(2, bin_budget // max(needs_split.sum(), 1))
        )
        stats = [
            weights.sum(),
            weights[is_inlier].sum(),
            passes,
            median,
            mad,
            math.fsum(bin_sums[~is_inlier]),
        ]
        outcome = pa.array([list(map(float, stats))] + [None] * (len(bins) - 1))
        return bins.append_column("pieces", pa.array(num_splits)).append_column(
            "outcome", outcome
        )

    return trim_group
