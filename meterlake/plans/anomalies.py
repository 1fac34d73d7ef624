"""Detect usage events whose cost is anomalous for their service and metric.

Most of these plans scan the events more than once, so pass them a materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
)

from meterlake.catalog import ANOMALY_MART, DAILY_KEY
from meterlake.functions.measures import alias_columns, percent, rounded_total, total
from meterlake.operators.isolation_forest import with_anomaly_score
from meterlake.operators.joins import join_on
from meterlake.operators.outliers import (
    approx_median_and_mad,
    median_and_mad,
    robust_z,
    with_baseline,
)
from meterlake.operators.quantiles import Histogram
from meterlake.operators.ranking import number_rows, top_rows
from meterlake.operators.regression import least_absolute_slope
from meterlake.operators.trimming import trim_outliers
from meterlake.plans.usage import with_usage_date, daily_key_order
from meterlake.settings import DEFAULTS, Settings
from meterlake.storage.scratch import materialize


def score_costs(
    events: DataFrame, settings: Settings = DEFAULTS, cost_col: str = "cost_usd"
) -> DataFrame:
    """Add `group_median`, `group_mad`, `robust_z` and `is_outlier` to every event."""
    return (
        with_baseline(events, settings.anomaly_groups, cost_col)
        .withColumn("robust_z", robust_z(cost_col))
        .withColumn("is_outlier", F.abs("robust_z") > settings.anomaly_threshold)
        .withColumnsRenamed({"median": "group_median", "mad": "group_mad"})
    )


def anomaly_mart(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate costs and outliers by organisation, day and service. `method` records the detection method."""
    method = (
        f"robust_z_mad|{'+'.join(settings.anomaly_groups)}|{settings.anomaly_threshold}"
    )
    measures = alias_columns(
        daily_cost_usd=rounded_total("cost_usd"),
        events=count("*"),
        anomalous_events=count_if("is_outlier"),
        anomalous_cost_usd=rounded_total(
            expr("CASE WHEN is_outlier THEN cost_usd END")
        ),
        max_abs_robust_z=F.round(F.max(F.abs("robust_z")), 4),
        is_anomaly=bool_or("is_outlier"),
        method=lit(method),
    )
    return (
        with_usage_date(score_costs(events, settings))
        .groupBy(*DAILY_KEY)
        .agg(*measures)
    )


def anomaly_summary(mart: DataFrame) -> DataFrame:
    """Return a single-row summary of anomalous mart rows, events, organisations and cost."""
    totals = mart.agg(
        *alias_columns(
            mart_rows=count("*"),
            anomalous_rows=count_if("is_anomaly"),
            affected_orgs=count_distinct(expr("CASE WHEN is_anomaly THEN org_id END")),
            events=total("events"),
            anomalous_events=total("anomalous_events"),
            total_cost_usd=rounded_total("daily_cost_usd"),
            anomalous_cost_usd=rounded_total("anomalous_cost_usd"),
        )
    )
    return totals.withColumns(
        {
            "anomalous_event_pct": percent("anomalous_events", "events", 3),
            "anomalous_cost_pct": percent("anomalous_cost_usd", "total_cost_usd", 2),
        }
    )


def anomalies_by_service(mart: DataFrame) -> DataFrame:
    """Count the anomalous organisation-days per service."""
    return (
        mart.filter("is_anomaly")
        .groupBy("service")
        .agg(count("*").alias("anomalous_rows"))
    )


def top_anomalies(mart: DataFrame, limit: int = 15) -> DataFrame:
    """Return the anomalous mart rows with the highest absolute robust z-scores."""
    anomalies = (
        mart.filter("is_anomaly")
        .select(*ANOMALY_MART.columns)
        .drop("is_anomaly", "method")
    )
    return top_rows(anomalies, [desc("max_abs_robust_z"), *daily_key_order()], limit)


def approx_baselines(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate each group's median and MAD and count the resulting outliers, using three scans and no large shuffle."""
    group_cols = settings.anomaly_groups
    is_outlier = F.abs(robust_z("cost_usd")) > settings.anomaly_threshold
    return (
        join_on(
            events, approx_median_and_mad(events, group_cols, "cost_usd"), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                events=count("*"),
                approx_median=F.max("median"),
                approx_mad=F.max("mad"),
                outlier_events=count_if(is_outlier),
            )
        )
    )


def trimmed_baselines(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each group's median and MAD after iteratively removing outliers until none remain."""
    trimmed_stats = trim_outliers(
        Histogram.of(events, settings.anomaly_groups, "cost_usd"),
        settings.anomaly_threshold,
    )
    return trimmed_stats.selectExpr(
        *settings.anomaly_groups,
        "total AS events",
        "kept AS kept_events",
        "passes AS rounds",
        "median AS final_median",
        "mad AS final_mad",
        "round(removed_sum, 6) AS removed_cost_usd",
    )


def unit_costs(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate each group's cost per unit of usage by minimising absolute error, which is robust to spikes."""
    return least_absolute_slope(
        events, settings.anomaly_groups, "usage_value", "cost_usd"
    ).selectExpr(
        *settings.anomaly_groups,
        "points AS events",
        "slope AS unit_cost_usd",
        "mean_abs_error",
    )


def forest_scores(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add an isolation forest `anomaly_score` and its input features, `cost_z` and `usage_z`.

    Robust z-scores put all groups on one scale, so a single fixed-size forest handles any number of groups. Missing
    usage is imputed with a z-score of 0. The features are log-scaled because a single extreme value would otherwise
    cause nearly all random splits to fall in the gap between it and the rest of the data.
    """
    group_cols = list(settings.anomaly_groups)
    readings = events.unpivot(
        group_cols, ["cost_usd", "usage_value"], "measure", "reading"
    )
    baselines = (
        median_and_mad(Histogram.of(readings, [*group_cols, "measure"], "reading"))
        .groupBy(*group_cols)
        .pivot("measure", ["cost_usd", "usage_value"])
        .agg(*alias_columns(median=F.max("median"), mad=F.max("mad")))
    )
    z_scores = alias_columns(
        cost_z=robust_z("cost_usd", "cost_usd_median", "cost_usd_mad"),
        usage_z=coalesce(
            robust_z("usage_value", "usage_value_median", "usage_value_mad"), lit(0.0)
        ),
    )
    features = {
        f"{z}_axis": expr(f"sign({z}) * log1p(least(abs({z}), 1e300))")
        for z in ("cost_z", "usage_z")
    }
    features_df = (
        join_on(events, materialize(baselines), group_cols)
        .select(*events.columns, *z_scores)
        .withColumns(features)
    )
    return with_anomaly_score(features_df, "event_id", list(features)).drop(*features)


def compare_detectors(scored_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure the overlap per group between the k MAD outliers and the isolation forest's top k events.

    `scored_df` is the output of `forest_scores`. Each group's k-th highest score is computed exactly, and only the
    events at or above that cutoff are sorted.
    """
    group_cols = list(settings.anomaly_groups)
    is_outlier = F.abs("cost_z") > settings.anomaly_threshold
    events = materialize(
        scored_df.select(
            *group_cols, "event_id", "anomaly_score", is_outlier.alias("is_outlier")
        )
    )
    counts = materialize(
        events.groupBy(*group_cols).agg(
            *alias_columns(events=count("*"), mad_outliers=count_if("is_outlier"))
        )
    )

    outlier_group_events = join_on(
        events, counts.filter("mad_outliers > 0").drop("events"), group_cols
    )
    histogram = Histogram.of(
        outlier_group_events, [*group_cols, "mad_outliers"], "anomaly_score"
    )
    cutoffs = materialize(histogram.values_at({"bar": expr("total - mad_outliers")}))
    candidates = join_on(events, cutoffs, group_cols).filter("anomaly_score >= bar")
    overlap_counts = (
        number_rows(candidates, [desc("anomaly_score"), "event_id"], within=group_cols)
        .filter("row_no <= mad_outliers AND is_outlier")
        .groupBy(*group_cols)
        .count()
    )
    return (
        join_on(counts, overlap_counts, group_cols, "left")
        .withColumn("flagged_by_both", expr("coalesce(count, 0)"))
        .selectExpr(
            *group_cols,
            "events",
            "mad_outliers",
            "flagged_by_both",
            "mad_outliers - flagged_by_both AS forest_only",
            "try_divide(flagged_by_both, 2 * mad_outliers - flagged_by_both) AS jaccard",
        )
    )
