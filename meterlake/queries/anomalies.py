"""Queries for cost anomalies, baselines and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.catalog import ANOMALY_MART
from meterlake.jobs import marts
from meterlake.lake import Lake
from meterlake.plans import anomalies
from meterlake.queries.inputs import silver_events, materialize_costs
from meterlake.sources.landing import Landing


def robust_z(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the robust z-score of each valid event's cost from the exact median and MAD of its service and metric."""
    return anomalies.score_costs(
        materialize_costs(Landing(spark, folder), "event_id")
    ).select(
        "event_id",
        "service",
        "metric",
        "cost_usd",
        "group_median",
        "group_mad",
        "robust_z",
        "is_outlier",
    )


def cost_anomaly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mart of cost outliers per organisation, day and service."""
    lake = Lake.temporary(spark)
    marts.build_anomaly_mart(
        lake, materialize_costs(Landing(spark, folder), "org_id", "event_date")
    )
    return lake.contents(ANOMALY_MART)


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count anomalous mart rows, events and organisations, and total the anomalous cost in USD."""
    return anomalies.anomaly_summary(_build_anomaly_mart(spark, folder))


def anomalies_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count anomalous organisation-days per service."""
    return anomalies.anomalies_by_service(_build_anomaly_mart(spark, folder))


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most extreme anomalies by organisation, day and service."""
    return anomalies.top_anomalies(_build_anomaly_mart(spark, folder))


def approx_cost_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approximate median and MAD of cost per service and metric, and the resulting outliers."""
    return anomalies.approx_baselines(materialize_costs(Landing(spark, folder)))


def iterated_cost_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and MAD of cost per service and metric, iteratively trimming outliers until none remain."""
    return anomalies.trimmed_baselines(silver_events(Landing(spark, folder)))


def unit_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unit cost per service and metric, as a baseline for detecting mispriced events."""
    return anomalies.unit_costs(
        materialize_costs(Landing(spark, folder), "usage_value")
    )


def isolation_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score valid events with an isolation forest on cost and usage, which also finds unusual usage at normal cost."""
    return _forest_scores(spark, folder).select(
        "event_id", "service", "metric", "cost_usd", "usage_value", "anomaly_score"
    )


def detector_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the isolation forest and the MAD rule when both raise the same number of alerts."""
    return anomalies.compare_detectors(_forest_scores(spark, folder))


def _build_anomaly_mart(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_mart(
        materialize_costs(Landing(spark, folder), "org_id", "event_date")
    )


def _forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.forest_scores(
        materialize_costs(Landing(spark, folder), "event_id", "usage_value")
    )
