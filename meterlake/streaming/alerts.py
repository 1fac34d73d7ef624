"""Streaming alerts for cost anomalies, scored against historical baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.catalog import COST_ALERTS, COST_BASELINES, LANDING_EVENTS
from meterlake.jobs.masters import read_dimensions
from meterlake.lake import Lake
from meterlake.operators.joins import join_on, anti_join, union_all
from meterlake.operators.outliers import median_and_mad, robust_z
from meterlake.operators.quantiles import Histogram
from meterlake.plans.events import find_stored_duplicates, valid_events
from meterlake.sources.schemas import EVENT_ARRIVAL
from meterlake.storage.scratch import cached, intermediates
from meterlake.streaming.running import RunningStream

STAGE = "cost_alerts"


@intermediates()
def store_baselines(lake: Lake, history: DataFrame) -> None:
    """Write the median and MAD of cost per service and metric, computed from the valid events in raw `history`."""
    with lake.log.step(STAGE, COST_BASELINES.name) as step:
        events = valid_events(history, read_dimensions(lake), lake.settings)
        baselines = median_and_mad(Histogram.of(events, COST_BASELINES.key, "cost_usd"))
        renamed = baselines.withColumnsRenamed(
            {"median": "baseline_median", "mad": "baseline_mad"}
        )
        step.rows_out = lake[COST_BASELINES].overwrite(renamed)


def start_alerts(
    lake: Lake, history: DataFrame, every: str | None = None
) -> RunningStream:
    """Start alerting on the landing table of typed events. `history` holds the raw events that predate that table.

    Only the first arrival of an event ID can raise an alert. Anomalies are rare, so each batch is scored first and only
    its anomalies are checked for earlier duplicates. This needs no streaming state and never drops late events.
    """
    landing_table = lake[LANDING_EVENTS]
    alerts = lake[COST_ALERTS]
    alerts.create()

    def write_alerts(batch: DataFrame, batch_id: int) -> int:
        with lake.log.step(STAGE, COST_ALERTS.name, batch_id) as step:
            events = valid_events(batch, read_dimensions(lake), lake.settings)
            scored = join_on(
                events, lake.contents(COST_BASELINES), COST_BASELINES.key
            ).withColumn(
                "robust_z", robust_z("cost_usd", "baseline_median", "baseline_mad")
            )
            arrivals = union_all(
                [
                    df.select("event_id", *EVENT_ARRIVAL)
                    for df in (history, landing_table.read())
                ]
            )
            with cached(
                scored.filter(F.abs("robust_z") > lake.settings.anomaly_threshold)
            ) as anomalies:
                duplicates = find_stored_duplicates(arrivals, anomalies).filter(
                    "arrival < own_arrival"
                )
                step.rows_out = alerts.append_batch(
                    anti_join(anomalies, duplicates, ["event_id"]), batch_id
                )
        return step.rows_out

    return RunningStream(
        lake,
        STAGE,
        landing_table.stream(lake.settings.landed_files_per_batch),
        write_alerts,
        every,
    )
