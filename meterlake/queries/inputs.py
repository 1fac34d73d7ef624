"""Shared input DataFrames and lake setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.jobs import events as event_jobs
from meterlake.jobs import masters
from meterlake.lake import Lake
from meterlake.plans.events import Dimensions, valid_events
from meterlake.session import run_concurrently
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import ORGS, RESOURCES
from meterlake.storage.scratch import materialize


def load_dimensions(landing: Landing) -> Dimensions:
    """Build the organisation and resource dimensions from all landing snapshots."""
    return Dimensions.from_snapshots(
        landing.snapshots(ORGS), landing.snapshots(RESOURCES)
    )


def silver_events(landing: Landing) -> DataFrame:
    """Return the valid, corrected and enriched events as a lazily evaluated DataFrame."""
    return valid_events(landing.usage_events(), load_dimensions(landing))


def materialize_costs(landing: Landing, *extra_columns: str) -> DataFrame:
    """Materialize the service, metric and cost of valid events for plans that read them more than once."""
    return materialize(
        silver_events(landing).select("service", "metric", "cost_usd", *extra_columns)
    )


def lake_with_dimensions(landing: Landing, settings: Settings = DEFAULTS) -> Lake:
    """Create a temporary lake with the organisation history and resource dimension loaded."""
    lake = Lake.temporary(landing.spark, settings)
    run_concurrently(
        lake.spark,
        [
            lambda: masters.load_orgs(lake, landing.snapshots(ORGS)),
            lambda: masters.load_resources(lake, landing.snapshots(RESOURCES)),
        ],
    )
    return lake


def lake_with_silver(landing: Landing) -> Lake:
    """Create a temporary lake with the Silver events and their quarantine table loaded."""
    lake = Lake.temporary(landing.spark)
    event_jobs.rebuild_silver(lake, landing.usage_events(), load_dimensions(landing))
    return lake
