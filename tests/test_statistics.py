"""Test quantiles, outliers and models against brute-force references. A small task size forces the large-group paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from meterlake.operators.isolation_forest import with_anomaly_score
from meterlake.operators.outliers import median_and_mad, robust_z, with_baseline
from meterlake.operators.quantiles import VALUES_PER_TASK, Histogram
from meterlake.operators.regression import (
    with_out_of_fold_probability,
    least_absolute_slope,
)
from meterlake.operators.trimming import trim_outliers
from tests import brute_force
from tests.comparing import assert_same_rows, rows_of
from tests.measuring import spark_jobs

draw = np.random.default_rng(4)
VALUES_BY_GROUP = {
    "skewed": draw.lognormal(0, 0.6, 2001).round(3).tolist(),
    None: draw.normal(-5, 1, 600).tolist(),
    "clustered": [-1e300, 1e300, *(1000 + draw.uniform(0, 1e-9, 500)).tolist()],
    "mostly free": [0.0] * 300 + draw.uniform(0, 9, 200).tolist(),
    "pair": [1.0, 2.0],
    "single": [7.0],
}
parametrize_values_per_task = pytest.mark.parametrize(
    "values_per_task", [VALUES_PER_TASK, 200], ids=["in one task", "narrowed"]
)


@pytest.fixture(scope="module")
def costs(spark):
    rows = [
        (name, value)
        for name, values in VALUES_BY_GROUP.items()
        for value in [*values, None]
    ]
    return spark.createDataFrame(rows, "name string, cost double")


@parametrize_values_per_task
def test_quantiles_are_exact(costs, values_per_task):
    probabilities = {"lowest": 0.0, "middle": 0.5, "high": 0.99, "highest": 1.0}
    result_df = Histogram.of(
        costs, ["name"], "cost", values_per_task=values_per_task
    ).quantiles(probabilities)
    for name, total, *quantiles in rows_of(result_df):
        assert total == len(VALUES_BY_GROUP[name])
        assert quantiles == pytest.approx(
            np.quantile(VALUES_BY_GROUP[name], list(probabilities.values())),
            rel=1e-14,
            abs=0,
        )
    assert result_df.count() == len(VALUES_BY_GROUP)


@parametrize_values_per_task
def test_median_and_mad_are_exact(costs, values_per_task):
    result_df = median_and_mad(
        Histogram.of(costs, ["name"], "cost", values_per_task=values_per_task)
    )
    expected = {
        name: brute_force.median_and_mad(values)
        for name, values in VALUES_BY_GROUP.items()
    }
    assert {row.name: (row.median, row.mad) for row in result_df.collect()} == expected


@parametrize_values_per_task
def test_trimming_iterates_until_no_outliers_remain(spark, values_per_task):
    groups = {
        "tail": [*np.linspace(0, 1, 300).tolist(), 1.85, *[50.0] * 40],
        None: [3.0, 3.0, 3.0, 90.0],
        "one": [1.0],
    }
    df = spark.createDataFrame(
        [(name, cost) for name in groups for cost in groups[name]],
        "name string, cost double",
    )
    expected = [(name, *brute_force.trimmed(values)) for name, values in groups.items()]
    assert expected[0][3] > 1
    histogram = Histogram.of(df, ["name"], "cost", values_per_task=values_per_task)
    assert_same_rows(rows_of(trim_outliers(histogram, 3.5)), expected)


def test_trimming_long_tail_bounds_job_count_across_many_passes(spark):
    values = np.random.default_rng(9).lognormal(0, 1.5, 60_000)
    df = spark.createDataFrame(
        pa.table({"name": ["tail"] * len(values), "cost": values})
    )
    histogram = Histogram.of(df, ["name"], "cost", values_per_task=20_000)
    with spark_jobs(spark) as jobs:
        trimmed = rows_of(trim_outliers(histogram, 3.5))
    assert_same_rows(trimmed, [("tail", *brute_force.trimmed(values))])
    assert trimmed[0][3] >= 10 and len(jobs) < 40


def test_group_with_zero_mad_has_no_outliers(costs):
    scored_df = with_baseline(costs, ["name"], "cost").filter("name = 'mostly free'")
    assert rows_of(scored_df.agg(count("*"), F.max(F.abs(robust_z("cost"))))) == [
        (501, 0.0)
    ]


def test_fitted_slope_minimizes_absolute_error(spark):
    x = np.random.default_rng(5).uniform(0.1, 20, 400)
    y = 0.3 * x + np.where(np.arange(400) % 25, np.sin(x) / 10, 500)
    rows = [(None, *point) for point in zip(x.tolist(), y.tolist())] + [
        (None, 0.0, 9.0),
        (None, None, 9.0),
    ]
    points_df = spark.createDataFrame(rows, "name string, x double, y double")
    fit = least_absolute_slope(points_df, ["name"], "x", "y").first()
    assert fit.points == 400
    assert fit.slope == pytest.approx(0.3, abs=0.01)
    assert fit.mean_abs_error == pytest.approx(
        min(np.abs(y - slope * x).mean() for slope in y / x)
    )


def test_isolation_forest_detects_outliers_in_either_feature(spark):
    inliers = np.random.default_rng(6).normal(size=(3000, 2)).tolist()
    outliers = [[7.0 + step / 10, 0.0][:: 1 if step % 2 else -1] for step in range(30)]
    rows = [
        (row_id, *point)
        for row_id, point in enumerate(inliers + outliers + [inliers[0]])
    ]
    points_df = spark.createDataFrame(rows, "id int, a double, b double")

    scores = dict(
        rows_of(
            with_anomaly_score(points_df, "id", ["a", "b"]).select(
                "id", "anomaly_score"
            )
        )
    )
    repartitioned_scores = dict(
        rows_of(
            with_anomaly_score(points_df.repartition(3), "id", ["a", "b"]).select(
                "id", "anomaly_score"
            )
        )
    )

    assert scores == repartitioned_scores
    assert scores[0] == scores[3030]
    assert all(0 < score <= 1 for score in scores.values())
    assert (
        brute_force.area_under_curve(
            list(scores.values()), [3000 <= row_id < 3030 for row_id in scores]
        )
        > 0.97
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_isolation_forest_gives_identical_points_neutral_score(spark, size):
    scored_df = with_anomaly_score(
        spark.range(size).withColumn("a", lit(1.0)), "id", ["a"], trees=4
    )
    assert [row.anomaly_score for row in scored_df.collect()] == pytest.approx(
        [0.5] * size
    )


def test_out_of_fold_probability_has_no_label_leakage(spark):
    noise = np.random.default_rng(7).normal(size=(400, 2)).tolist()
    rows = [
        (row_id, signal, signal + error > 0)
        for row_id, (signal, error) in enumerate(noise)
    ] + [(400, 3.0, None)]
    original_df = spark.createDataFrame(rows, "id int, signal double, label boolean")
    flipped_df = original_df.withColumn("label", expr("IF(id = 0, NOT label, label)"))

    scores, flipped_scores = (
        dict(
            rows_of(
                with_out_of_fold_probability(
                    df, "id", ["signal"], "label", folds=2
                ).select("id", "probability")
            )
        )
        for df in (original_df, flipped_df)
    )

    assert flipped_scores[0] == pytest.approx(scores[0], abs=1e-9)
    assert max(abs(scores[row_id] - flipped_scores[row_id]) for row_id in scores) > 1e-4
    assert scores[400] > 0.9
    assert (
        brute_force.area_under_curve(
            [scores[row[0]] for row in rows[:-1]], [row[2] for row in rows[:-1]]
        )
        > 0.8
    )
