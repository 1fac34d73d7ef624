"""Distributed fitting of small regression models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, try_divide, when

from meterlake.functions.hashing import hash_bucket
from meterlake.functions.measures import alias_columns
from meterlake.operators.joins import join_on
from meterlake.operators.quantiles import Histogram
from meterlake.session import run_concurrently
from meterlake.storage.scratch import materialize


def least_absolute_slope(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit `y = slope * x` per group by minimising the mean absolute error over rows with x > 0.

    The error is the sum of x * |y / x - slope|, so the exact optimum is the median of y / x weighted by x.
    Returns the keys, `slope`, the number of `points` and their `mean_abs_error`.
    """
    points = df.filter(col(x) > 0)
    ratios = Histogram.of(points, keys, try_divide(y, x), weight=x)
    slopes = materialize(ratios.values_at({"slope": col("total") / 2}).drop("total"))
    abs_error = F.abs(col(y) - col("slope") * col(x))
    measures = alias_columns(points=F.count("*"), mean_abs_error=avg(abs_error))
    return join_on(points, slopes, keys).groupBy(*keys, "slope").agg(*measures)


def with_out_of_fold_probability(
    df: DataFrame, key: str, features: Sequence[str], label: str, folds: int = 5
) -> DataFrame:
    """Add `probability`, the out-of-fold logistic regression estimate that the boolean label is true.

    Rows are assigned to folds by a hash of their key, and each fold is scored by a model trained on the other folds.
    Rows with a null label are scored but excluded from training. Features must not be null.
    """
    folds_df = materialize(df.withColumn("_fold", hash_bucket(folds, key)))
    training_df = folds_df.filter(col(label).isNotNull()).select(
        "_fold",
        *alias_columns(
            label=col(label).cast("double"), features=array_to_vector(array(*features))
        ),
    )
    label_counts = training_df.groupBy("_fold", "label").count().collect()

    def fit_log_odds(fold: int) -> Column:
        negatives, positives = (
            sum(
                count
                for fold_id, outcome, count in label_counts
                if fold_id != fold and outcome == target
            )
            for target in (0, 1)
        )
        if not (negatives and positives):
            return lit(math.log((positives + 1) / (negatives + 1)))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            training_df.filter(col("_fold") != fold)
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients.toArray())
        )
        return sum(terms, lit(model.intercept))

    log_odds_by_fold = run_concurrently(
        df.sparkSession, [partial(fit_log_odds, fold) for fold in range(folds)]
    )
    log_odds = coalesce(
        *[
            when(col("_fold") == fold, expr)
            for fold, expr in enumerate(log_odds_by_fold)
        ]
    )
    return folds_df.withColumn("probability", 1 / (1 + exp(-log_odds))).drop("_fold")
