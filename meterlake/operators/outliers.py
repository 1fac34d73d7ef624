"""Outlier detection using the robust z-score of Iglewicz and Hoaglin: distance from the median, scaled by the MAD.

The MAD is the median absolute deviation. Unlike the mean and standard deviation, the median and MAD are robust to a
few extreme values, so outliers cannot mask each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, when

from meterlake.functions import ColumnOrName, as_column
from meterlake.operators.joins import join_on
from meterlake.operators.quantiles import Histogram
from meterlake.storage.scratch import materialize

# The upper quartile of the standard normal distribution, which makes the score comparable to a standard z-score.
MAD_SCALE = 0.6745


def robust_z(
    value: ColumnOrName, median: ColumnOrName = "median", mad: ColumnOrName = "mad"
) -> Column:
    """Return the robust z-score of `value`, or 0 where the MAD is 0, since there is no spread to scale by."""
    mad = as_column(mad)
    return when(mad == 0, 0.0).otherwise(
        MAD_SCALE * (as_column(value) - as_column(median)) / mad
    )


def median_and_mad(histogram: Histogram) -> DataFrame:
    """Return the `total` count and exact `median` and `mad` per group, as a materialized DataFrame."""
    keys = histogram.keys
    medians_df = materialize(histogram.quantiles({"median": 0.5}).drop("total"))
    deviations_df = join_on(histogram.rows, medians_df, keys).withColumn(
        "value", expr("abs(value - median)")
    )
    return materialize(
        join_on(
            histogram.derive(deviations_df).quantiles({"mad": 0.5}), medians_df, keys
        )
    )


def with_baseline(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the `median` and `mad` of each row's group. `df` is scanned twice but never shuffled by group."""
    baselines_df = median_and_mad(Histogram.of(df, keys, value_col))
    return join_on(df, baselines_df.drop("total"), keys, "left")


def approx_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate `median` and `mad` per group using mergeable sketches, each with rank error at most 1/`accuracy`."""
    medians_df = materialize(
        df.groupBy(*keys).agg(
            percentile_approx(value_col, 0.5, accuracy).alias("median")
        )
    )
    mad = percentile_approx(F.abs(col(value_col) - col("median")), 0.5, accuracy)
    return materialize(
        join_on(df, medians_df, keys).groupBy(*keys, "median").agg(mad.alias("mad"))
    )
