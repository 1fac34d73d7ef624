"""Export reports as CSV. Exports never modify their sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from meterlake import catalog
from meterlake.functions.measures import alias_columns
from meterlake.lake import Lake
from meterlake.operators.joins import union_all
from meterlake.plans import (
    anomalies,
    event_profiles,
    quality,
    raw_usage,
    source_profiles,
    usage,
)
from meterlake.session import run_concurrently
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.landing import Landing
from meterlake.sources.schemas import BILLING
from meterlake.storage.csv_export import read_csv, write_csv
from meterlake.storage.location import Location
from meterlake.storage.scratch import intermediates, materialize


@intermediates()
def export_lake_reports(lake: Lake, output_dir: Location) -> DataFrame:
    """Export audit reports, samples and table schemas, and return each written report's row and column counts."""
    events = lake.contents(catalog.FACT_USAGE)
    rejected_events = lake.contents(catalog.REJECTED_EVENTS)
    anomaly_mart = lake.contents(catalog.ANOMALY_MART)
    reports = {
        "flag_counts": lambda: quality.flag_counts(events),
        "corrected_rows": lambda: quality.corrected_rows(events),
        "silver_org_history": lambda: lake.contents(catalog.DIM_ORG),
        "silver_event_quarantine": lambda: quality.reject_list(rejected_events),
        "quarantine_sample": lambda: quality.quarantine_sample(rejected_events),
        "top_cost_days": lambda: usage.top_cost_days(
            lake.contents(catalog.DAILY_USAGE)
        ),
        "top_anomalies": lambda: anomalies.top_anomalies(anomaly_mart),
        "anomaly_summary": lambda: anomalies.anomaly_summary(anomaly_mart),
        "anomalies_by_service": lambda: anomalies.anomalies_by_service(anomaly_mart),
    }
    write_csv(
        table_schemas(lake), output_dir, "schemas", ["zone", "table_name", "position"]
    )
    return _export_reports(reports, output_dir)


@intermediates()
def export_landing_profile(
    landing: Landing, output_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export profiles and a checksum manifest of all landing data, and return their row and column counts."""
    events = landing.usage_events()
    invoices = landing.snapshots(BILLING)
    csv_lines = landing.csv_lines()
    usage_lines = landing.usage_lines()
    reports = {
        "column_profile": lambda: source_profiles.column_profile(csv_lines),
        "raw_outlier_count": lambda: event_profiles.outlier_count(events, settings),
        "file_manifest": lambda: source_profiles.file_manifest(csv_lines, usage_lines),
        "source_inventory": lambda: source_profiles.source_inventory(
            csv_lines, usage_lines
        ),
        "event_quality_profile": lambda: event_profiles.quality_profile(
            events, settings
        ),
        "cost_distribution": lambda: event_profiles.cost_distribution(events),
        "domain_checks": lambda: source_profiles.domain_checks(
            landing.snapshots, settings
        ),
        "json_shape_profile": lambda: event_profiles.json_schema_drift(usage_lines),
        "file_time_span": lambda: event_profiles.file_time_spans(events),
        "version_timeline": lambda: event_profiles.version_timeline(events),
        "value_counts": lambda: event_profiles.category_counts(events),
        "currency_profile": lambda: source_profiles.currency_profile(invoices),
        "multi_currency_orgs": lambda: source_profiles.multi_currency_orgs(invoices),
    }
    return _export_reports(reports, output_dir)


@intermediates()
def export_raw_usage(
    lines: DataFrame, output_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export and return daily usage computed from raw JSON lines. Also export line counts per validation result."""
    raw_events = materialize(raw_usage.read_raw_events(lines, settings))
    daily_df = raw_usage.daily_usage(raw_events)
    usage_csv, _ = run_concurrently(
        output_dir.spark,
        [
            lambda: write_csv(
                daily_df, output_dir, "daily_usage_raw", catalog.DAILY_KEY
            ),
            lambda: write_csv(
                raw_usage.verdict_counts(raw_events), output_dir, "verdict_counts"
            ),
        ],
    )
    return read_csv(usage_csv, daily_df.schema)


def table_schemas(lake: Lake) -> DataFrame:
    """Return one row per column of every stored table."""
    rows = [
        f"('{table.spec.zone}', '{table.spec.name}', {position}, '{name}', '{data_type}')"
        for table in lake.stored_tables()
        for position, (name, data_type) in enumerate(table.types.items(), start=1)
    ]
    return lake.spark.sql(
        f"VALUES {', '.join(rows)} AS schemas(zone, table_name, position, column_name, data_type)"
    )


def _export_reports(
    reports: Mapping[str, Callable[[], DataFrame]], output_dir: Location
) -> DataFrame:
    def export_report(name: str) -> DataFrame:
        df = read_csv(write_csv(reports[name](), output_dir, name))
        return df.agg(
            *alias_columns(
                report=lit(name),
                row_count=count("*"),
                column_count=lit(len(df.columns)),
            )
        )

    return union_all(
        run_concurrently(
            output_dir.spark, [partial(export_report, name) for name in reports]
        )
    )
