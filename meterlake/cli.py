"""Run the lake's jobs, lookups and queries from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import queries
from meterlake.functions.dates import date_range
from meterlake.jobs import (
    CheckFailedError,
    audit,
    daily,
    events,
    manifests,
    masters,
    repair,
    reports,
    serving,
    stages,
)
from meterlake.lake import Lake
from meterlake.session import build_session
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.landing import Landing
from meterlake.storage import scratch
from meterlake.storage.csv_export import write_csv
from meterlake.storage.location import Location
from meterlake.storage.table import MissingTableError
from meterlake.streaming import freshness

_MAX_DISPLAY_ROWS = 50
_OPTIONS = {
    "name": dict(
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="a function in meterlake.queries",
    ),
    "--landing": dict(required=True, help="folder of the landed tables or files"),
    "--lake": dict(required=True, help="root folder of the lake"),
    "--reports": dict(
        required=True, help="folder of the exported reports and the manifest"
    ),
    "--output": dict(
        help="write the whole result as CSV under this folder, instead of showing its first rows"
    ),
    "--stages": dict(
        nargs="+",
        default=stages.DEFAULT_STAGES,
        choices=stages.DEFAULT_STAGES + stages.OPTIONAL_STAGES,
    ),
    "--settings": dict(help="TOML file with settings"),
    "--lateness-days": dict(type=int, help="how late an event may be"),
    "--no-serving": dict(
        dest="serving",
        action="store_const",
        const=False,
        help="leave the serving tables alone",
    ),
    "--every": dict(
        default=freshness.TRIGGER_INTERVAL,
        help="trigger interval (default: %(default)s)",
    ),
    "--org": dict(required=True, help="organisation id"),
    "--from": dict(
        dest="first_day", required=True, type=date.fromisoformat, metavar="DATE"
    ),
    "--to": dict(
        dest="last_day", required=True, type=date.fromisoformat, metavar="DATE"
    ),
    "--as-of": dict(required=True, type=date.fromisoformat, metavar="DATE"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    args = parse_args(argv)
    spark = build_session()
    try:
        execute(spark, args)
    except (CheckFailedError, FileExistsError, MissingTableError) as error:
        raise SystemExit(f"meterlake: {error}") from error
    finally:
        scratch.release(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its options."""
    settings_options = ("--settings", "--lateness-days", "--no-serving")
    commands = {
        "run": (_run, "--landing", "--lake", "--stages", *settings_options),
        "daily": (_run_daily, "--landing", "--lake", *settings_options),
        "follow": (_run_follow, "--landing", "--lake", "--every", *settings_options),
        "rebuild": (_run_rebuild, "--lake", "--from", "--to", *settings_options),
        "usage": (_run_usage, "--lake", "--org", "--from", "--to", "--output"),
        "top-services": (_run_top_services, "--lake", "--org", "--as-of", "--output"),
        "inventory": (_run_inventory, "--lake", "--output"),
        "audit": (_run_audit, "--landing", "--lake", "--output", "--settings"),
        "repair": (_run_repair, "--lake", "--settings"),
        "rejects": (_run_rejects, "--lake", "--output"),
        "lineage": (_run_lineage, "--lake", "--output"),
        "report": (_run_report, "--lake", "--reports"),
        "manifest": (_run_manifest, "--landing", "--reports"),
        "verify": (_run_verify, "--landing", "--reports"),
        "query": (_run_query, "name", "--landing", "--output"),
    }
    parser = ArgumentParser(prog="meterlake", description=__doc__)
    parser.set_defaults(
        name=None, output=None, settings=None, lateness_days=None, serving=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Namespace) -> None:
    """Execute a parsed command and show or export its result, if any."""
    result = args.action(spark, args)
    if result is not None and args.output:
        print(
            write_csv(result, Location(spark, args.output), args.name or args.command)
        )
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    overrides = {
        name: value
        for name in ("lateness_days", "serving")
        if (value := getattr(args, name)) is not None
    }
    return Lake(spark, args.lake, replace(settings, **overrides))


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the default or selected pipeline stages on the landing data and show the run log."""
    lake = _create_lake(spark, args)
    stages.run(lake, Landing(spark, args.landing), args.stages)
    steps = (
        lake.log.this_run()
        .orderBy("started_at")
        .withColumn("seconds", F.round("duration_s", 1))
    )
    return steps.select(
        "stage", "table_name", "rows_in", "rows_out", "rows_quarantine", "seconds"
    )


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files, publish the revenue and support marts, and list the loaded files."""
    for name in daily.run(_create_lake(spark, args), Location(spark, args.landing)):
        print(name)


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new usage files into the daily mart until interrupted. Master data must be loaded first."""
    with freshness.following(
        _create_lake(spark, args), Location(spark, args.landing), args.every
    ) as streams:
        while not any(stream.wait(1) for stream in streams):
            pass


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range in Silver, the daily mart and its serving table using the stored master data."""
    lake = _create_lake(spark, args)
    dates = date_range(args.first_day, args.last_day)
    events.rebuild_from_bronze(lake, masters.read_dimensions(lake), dates)
    if lake.settings.serving:
        serving.publish_daily_usage(lake, dates)


def _run_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up an organisation's daily cost and usage per service."""
    return serving.look_up_usage(
        _create_lake(spark, args), args.org, args.first_day, args.last_day
    )


def _run_top_services(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up an organisation's top services by cost in a published trailing window."""
    return serving.look_up_top_services(_create_lake(spark, args), args.org, args.as_of)


def _run_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report row, duplicate key, partition and file counts for every stored table."""
    lake = _create_lake(spark, args)
    specs = {
        f"{table.spec.zone}/{table.spec.name}": table.spec
        for table in lake.stored_tables()
    }
    return audit.inventory(lake, specs).orderBy("table_name")


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the stored event tables with each other and with the landing data, by date."""
    reconciliation = repair.audit_against_landing(
        _create_lake(spark, args), Landing(spark, args.landing).usage_lines()
    )
    return reconciliation.orderBy("consistent", "event_date")


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and list the dates on which the stored event tables are inconsistent."""
    for day in repair.repair(_create_lake(spark, args)):
        print(day or "undated")


def _run_rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count quarantined rows by table, rule and reason."""
    return audit.quarantine_summary(_create_lake(spark, args)).orderBy(
        "table_name", "rule_id", "reason"
    )


def _run_lineage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace the stored master data back to its source files and lines."""
    return masters.lineage(_create_lake(spark, args))


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the lake's audit reports, samples and schemas."""
    return reports.export_lake_reports(
        _create_lake(spark, args), Location(spark, args.reports)
    )


def _run_manifest(spark: SparkSession, args: Namespace) -> None:
    """Write a checksum manifest of all landed files."""
    print(
        manifests.write_manifest(
            Location(spark, args.landing), Location(spark, args.reports)
        )
    )


def _run_verify(spark: SparkSession, args: Namespace) -> None:
    """List the landed files that differ from the stored manifest, and fail if any has changed or is missing."""
    manifest = Location(spark, args.reports) / manifests.EXPORT_NAME
    mismatches = scratch.materialize(
        manifests.verify(Location(spark, args.landing), manifest).filter(
            "status != 'ok'"
        )
    )
    mismatches.select("source_file", "status").show(_MAX_DISPLAY_ROWS, truncate=False)
    if failed_count := mismatches.filter("status != 'new'").count():
        raise CheckFailedError(
            f"{failed_count} landed files have changed or are missing"
        )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a landing area."""
    return queries.get_queries_by_name()[args.name](spark, args.landing)
