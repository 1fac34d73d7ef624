"""The pipeline from landing files to serving tables, as named stages that run together or individually."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake import catalog
from meterlake.jobs import (
    CheckFailedError,
    audit,
    daily,
    events,
    marts,
    masters,
    reconciliation,
    serving,
    snapshots,
    upkeep,
)
from meterlake.lake import Lake
from meterlake.session import run_concurrently
from meterlake.sources import schemas
from meterlake.sources.landing import Landing
from meterlake.storage.scratch import intermediates
from meterlake.streaming import ingest, refresh

# Tables written by a default run, keyed by the name used in audit reports.
AUDITED_TABLES = {
    "bronze_event_stream": catalog.BRONZE_EVENTS,
    "silver_org_history": catalog.DIM_ORG,
    "silver_users": catalog.DIM_USER,
    "silver_resources": catalog.DIM_RESOURCE,
    "silver_billing": catalog.FACT_BILLING,
    "silver_usage_events": catalog.FACT_USAGE,
    "silver_event_quarantine": catalog.REJECTED_EVENTS,
    "late_quarantine": catalog.LATE_EVENTS,
    "gold_daily_usage": catalog.DAILY_USAGE,
    "cost_anomaly_mart": catalog.ANOMALY_MART,
    "serving_daily": catalog.SERVING_DAILY,
    "serving_14d": catalog.SERVING_TRAILING,
}
DEFAULT_STAGES = (
    "bronze_batch",
    "silver_masters",
    "bronze_stream",
    "silver_gold",
    "reconcile",
    "anomalies",
    "serving",
)
OPTIONAL_STAGES = (
    "backfill",
    "customer_marts",
    "reinject",
    "replay_quarantine",
    "compact",
    "purge",
)


def run(lake: Lake, landing: Landing, stages: Sequence[str] = DEFAULT_STAGES) -> None:
    """Run stages in the given order. The first failure is logged and aborts the run."""
    if unknown := sorted(set(stages) - {*DEFAULT_STAGES, *OPTIONAL_STAGES}):
        raise ValueError(f"unknown stages: {', '.join(unknown)}")
    for index, stage in enumerate(stages):
        with lake.log.step(stage, "*"), intermediates():
            _run_stage(
                lake,
                landing,
                stage,
                publish=lake.settings.serving and "serving" not in stages[index:],
            )


def check_idempotency(lake: Lake, landing: Landing) -> DataFrame:
    """Run the pipeline, rerun it and then backfill. Fail unless every audited table is identical across the runs."""
    runs = {
        "fresh": DEFAULT_STAGES,
        "rerun": DEFAULT_STAGES,
        "backfill": ("backfill", "anomalies", "serving"),
    }
    run_ids = {}
    for label, stages in runs.items():
        lake = lake.next_run()
        run_ids[label] = lake.run_id
        run(lake, landing, stages)
        audit.record_audit(lake, AUDITED_TABLES)
        if label == "rerun" and _count_streamed_rows(lake):
            raise CheckFailedError("the repeated run's streams read input again")
    comparison = audit.compare_audits(lake, run_ids)
    if failed_tables := sorted(
        row.table_name for row in comparison.filter("NOT passed").collect()
    ):
        raise CheckFailedError(
            f"these tables changed between runs or repeat a key: {', '.join(failed_tables)}"
        )
    return comparison


def _run_stage(lake: Lake, landing: Landing, stage: str, publish: bool) -> None:
    """Run one stage. With `publish`, also sync daily mart changes to the serving table, as no later stage will."""
    match stage:
        case "bronze_batch":
            snapshots.ingest_csv_lines(lake, landing.csv_lines())
        case "silver_masters":
            masters.load_masters(lake, partial(snapshots.stored_snapshots, lake))
        case "bronze_stream":
            ingest.ingest_landing(lake, landing)
        case "silver_gold":
            refresh.drain(lake, publish)
        case "reconcile":
            reconciliation.reconcile(lake, landing.usage_lines())
        case "anomalies":
            marts.build_anomaly_mart(lake)
        case "serving" if lake.settings.serving:
            _publish_usage(lake)
        case "backfill":
            events.rebuild(
                lake, lake[catalog.BRONZE_EVENTS].read(), masters.read_dimensions(lake)
            )
        case "customer_marts":
            _build_customer_marts(lake)
        case "reinject":
            reconciliation.reinject_late_events(lake)
        case "replay_quarantine":
            events.replay_quarantine(lake, masters.read_dimensions(lake))
        case "compact":
            upkeep.compact_bronze(lake)
        case "purge":
            upkeep.purge(lake, datetime.now(UTC).date())
    if publish and stage in ("backfill", "replay_quarantine"):
        serving.publish_daily_usage(lake)


def _publish_usage(lake: Lake) -> None:
    publish_jobs = [
        lambda: serving.publish_daily_usage(lake),
        lambda: serving.publish_trailing_cost(lake, lake[catalog.DAILY_USAGE].read()),
    ]
    if lake[catalog.ANOMALY_MART].exists():
        publish_jobs.append(
            lambda: serving.publish_anomalies(lake, lake[catalog.ANOMALY_MART].read())
        )
    run_concurrently(lake.spark, publish_jobs)


def _build_customer_marts(lake: Lake) -> None:
    """Build the support, marketing and NPS fact tables, and the revenue, generative AI and support marts."""

    def update_genai() -> None:
        marts.build_genai_tokens(lake)
        if lake.settings.serving:
            serving.replace(
                lake, catalog.SERVING_GENAI, lake[catalog.GENAI_TOKENS].read()
            )

    update_jobs = [
        partial(daily.update_support, lake),
        partial(daily.update_revenue, lake),
        partial(
            masters.load_marketing,
            lake,
            snapshots.stored_snapshots(lake, schemas.TOUCHES),
        ),
        partial(
            masters.load_nps, lake, snapshots.stored_snapshots(lake, schemas.SURVEYS)
        ),
        update_genai,
    ]
    run_concurrently(lake.spark, update_jobs)


def _count_streamed_rows(lake: Lake) -> int:
    steps = lake.log.this_run().filter(col("stage").isin(ingest.STAGE, refresh.STAGE))
    return steps.agg(F.sum("rows_in")).first()[0] or 0
