"""Jobs that load the Silver dimensions and snapshot-based fact tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from meterlake import catalog
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.operators.snapshots import get_current_records
from meterlake.plans import masters
from meterlake.plans.events import Dimensions
from meterlake.session import run_concurrently
from meterlake.sources import schemas
from meterlake.storage.table import Dates, TableSpec

STAGE = "silver_masters"
MASTER_TABLES = (
    catalog.DIM_ORG,
    catalog.DIM_USER,
    catalog.DIM_RESOURCE,
    catalog.FACT_BILLING,
)
_COUNTED_PREFIXES = ("flag_", "is_current", "resource_has_pii")


def load_masters(
    lake: Lake, read_snapshots: Callable[[schemas.Source], DataFrame]
) -> None:
    """Refresh the organisation, user, resource and billing tables from their source snapshots."""
    loaders = [
        (load_orgs, schemas.ORGS),
        (load_users, schemas.USERS),
        (load_resources, schemas.RESOURCES),
        (load_billing, schemas.BILLING),
    ]
    run_concurrently(
        lake.spark,
        [partial(loader, lake, read_snapshots(source)) for loader, source in loaders],
    )


def load_orgs(lake: Lake, snapshots: DataFrame) -> None:
    """Merge snapshots into the organisation history table, creating it if it does not exist."""
    table = lake[catalog.DIM_ORG]
    with lake.log.step(STAGE, table.spec.name) as step:
        history = masters.org_history(
            snapshots, table.read() if table.exists() else None, lake.settings
        )
        step.rows_in, step.rows_out = run_concurrently(
            lake.spark,
            [
                get_current_records(snapshots, schemas.ORGS.key).count,
                partial(table.overwrite, history),
            ],
        )
        step.counts = _count_rows_and_flags(lake, table.spec).first().asDict()


def load_users(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the user dimension. Email addresses are never written to it."""
    _replace(lake, catalog.DIM_USER, masters.users(snapshots))


def load_resources(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the resource dimension."""
    _replace(lake, catalog.DIM_RESOURCE, masters.resources(snapshots))


def load_billing(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the billing fact table, partitioned by month."""
    months = lake[catalog.FACT_BILLING].dates_backed_by(
        lake[catalog.BRONZE_SNAPSHOTS[schemas.BILLING.name]]
    )
    _replace(
        lake, catalog.FACT_BILLING, masters.billing(snapshots, lake.settings), months
    )


def load_tickets(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the ticket fact table, partitioned by creation month."""
    _replace(lake, catalog.FACT_TICKETS, masters.tickets(snapshots, lake.settings))


def load_marketing(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the marketing fact table, partitioned by month."""
    _replace(lake, catalog.FACT_MARKETING, masters.marketing_touches(snapshots))


def load_nps(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the NPS fact table, partitioned by month."""
    _replace(lake, catalog.FACT_NPS, masters.nps_responses(snapshots, lake.settings))


def read_dimensions(lake: Lake) -> Dimensions:
    """Read the organisation and resource dimensions used to validate events."""
    return Dimensions(lake[catalog.DIM_ORG].read(), lake[catalog.DIM_RESOURCE].read())


def compute_table_metrics(lake: Lake, spec: TableSpec) -> DataFrame:
    """Return a table's total and per-flag row counts as `table_name`, `measure` and `row_count`."""
    counts = _count_rows_and_flags(lake, spec)
    return counts.select(lit(spec.name).alias("table_name"), "*").unpivot(
        "table_name", None, "measure", "row_count"
    )


def lineage(lake: Lake) -> DataFrame:
    """Return the source export and line of every stored organisation version, user, resource and invoice."""

    def get_table_lineage(spec: TableSpec) -> DataFrame:
        natural_key, key_date, *_ = (*spec.key, "CAST(NULL AS date)")
        key_exprs = (
            f"'{spec.name}' AS table_name",
            f"{natural_key} AS natural_key",
            f"{key_date} AS key_date",
        )
        return lake[spec].read().selectExpr(*key_exprs, *schemas.SNAPSHOT_ARRIVAL)

    return union_all([get_table_lineage(spec) for spec in MASTER_TABLES])


def _replace(lake: Lake, spec: TableSpec, df: DataFrame, dates: Dates = None) -> None:
    """Overwrite a table with a 1:1 transform of the current records. Empty input leaves an existing table as is."""
    with lake.log.step(STAGE, spec.name) as step:
        skip_write = lake[spec].exists() and df.isEmpty()
        step.rows_in = step.rows_out = (
            0 if skip_write else lake[spec].overwrite(df, dates)
        )
        step.counts = _count_rows_and_flags(lake, spec).first().asDict()


def _count_rows_and_flags(lake: Lake, spec: TableSpec) -> DataFrame:
    flag_counts = [
        count_if(name).alias(name)
        for name in spec.columns
        if name.startswith(_COUNTED_PREFIXES)
    ]
    return lake[spec].read().agg(count("*").alias("rows"), *flag_counts)
