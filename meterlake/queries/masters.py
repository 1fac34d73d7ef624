"""Queries that load the Silver master data tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake import catalog
from meterlake.jobs import masters
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.operators.snapshots import get_latest_snapshot
from meterlake.sources import schemas
from meterlake.sources.landing import Landing


def silver_masters_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load organisations, users, resources and billing in one run, and return row and flag counts."""
    lake = Lake.temporary(spark)
    masters.load_masters(lake, Landing(spark, folder).snapshots)
    return union_all(
        [masters.compute_table_metrics(lake, spec) for spec in masters.MASTER_TABLES]
    )


def master_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source snapshot, file and line of each organisation version, user, resource and invoice."""
    lake = Lake.temporary(spark)
    masters.load_masters(lake, Landing(spark, folder).snapshots)
    return masters.lineage(lake)


def silver_org_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load earlier snapshots in one batch, merge in the latest, and return the full organisation history."""
    lake = Lake.temporary(spark)
    snapshots = Landing(spark, folder).snapshots(schemas.ORGS)
    masters.load_orgs(
        lake,
        snapshots.filter(
            col("ingest_date") < snapshots.agg(F.max("ingest_date")).scalar()
        ),
    )
    masters.load_orgs(lake, get_latest_snapshot(snapshots))
    return lake.contents(catalog.DIM_ORG)


def silver_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return current users with hashed email addresses, flagging logins that predate account creation."""
    lake = Lake.temporary(spark)
    masters.load_users(lake, Landing(spark, folder).snapshots(schemas.USERS))
    return lake.contents(catalog.DIM_USER)


def silver_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return current resources with their tags and a PII flag."""
    lake = Lake.temporary(spark)
    masters.load_resources(lake, Landing(spark, folder).snapshots(schemas.RESOURCES))
    return lake.contents(catalog.DIM_RESOURCE)


def silver_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return current invoices in USD, flagging credit notes, imputed credits and suspicious exchange rates."""
    lake = Lake.temporary(spark)
    masters.load_billing(lake, Landing(spark, folder).snapshots(schemas.BILLING))
    return lake.contents(catalog.FACT_BILLING)


def silver_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return current support tickets with out-of-range CSAT scores removed."""
    lake = Lake.temporary(spark)
    masters.load_tickets(lake, Landing(spark, folder).snapshots(schemas.TICKETS))
    return lake.contents(catalog.FACT_TICKETS).drop("ticket_month")
