"""Data profiles of source exports and landed files, before any cleaning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lag,
    lit,
    octet_length,
    posexplode,
    split,
    unix_date,
)

from meterlake.functions.hashing import record_hash
from meterlake.functions.measures import alias_columns, is_out_of_range, total
from meterlake.functions.parsing import parse_json
from meterlake.functions.text import normalise_currency_code, is_blank
from meterlake.operators.checksums import checksum_files
from meterlake.operators.comparison import count_duplicate_keys
from meterlake.operators.joins import union_all
from meterlake.operators.profiling import profile_text
from meterlake.operators.snapshots import deduplicate_snapshots, get_latest_snapshot
from meterlake.plans.masters import PERSONAL_DATA_TAG
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources import csv_records, schemas


def column_profile(csv_lines: DataFrame) -> DataFrame:
    """Profile every column of every CSV source as text."""
    cells = csv_records.split_records(csv_lines).select(
        "source_name", posexplode("fields").alias("position", "text")
    )
    profile = profile_text(cells, ["source_name", "position"])
    column_name = csv_records.case_by_source(_column_names)[col("position")]
    return profile.withColumn("position", column_name).withColumnRenamed(
        "position", "column_name"
    )


def source_inventory(csv_lines: DataFrame, usage_lines: DataFrame) -> DataFrame:
    """Count files, bytes, records, columns and duplicate natural keys per source."""

    def build_measures(column_count: Column) -> list[Column]:
        key = expr("CASE WHEN is_record THEN key END")
        return alias_columns(
            file_count=count_distinct("source_file"),
            total_bytes=total(octet_length("line_text") + 1),
            record_count=count_if("is_record"),
            column_count=column_count,
            duplicate_keys=count(key) - count_distinct(key),
        )

    key_in_snapshot = concat(
        col("ingest_date").cast("string"),
        csv_records.case_by_source(csv_records.natural_key),
    )
    csv_inventory = (
        csv_records.split_fields(csv_records.classify_lines(csv_lines))
        .withColumn("key", key_in_snapshot)
        .groupBy("source_name")
        .agg(
            *build_measures(
                csv_records.case_by_source(lambda source: lit(len(source.fields)))
            )
        )
    )
    event_id = parse_json("line_text", "struct<event_id: string>")["event_id"]
    usage_inventory = usage_lines.withColumns(
        {"is_record": ~is_blank("line_text"), "key": event_id}
    ).agg(
        lit("usage_lines").alias("source_name"),
        *build_measures(lit(len(schemas.EVENT_FIELDS))),
    )
    return csv_inventory.unionByName(usage_inventory)


def header_check(csv_lines: DataFrame) -> DataFrame:
    """Compare each CSV header with its declared schema. Fields map by position, so a changed header misaligns data."""
    headers = csv_records.split_fields(
        csv_records.classify_lines(csv_lines).filter("is_header")
    )
    return headers.withColumn(
        "expected", csv_records.case_by_source(_column_names)
    ).selectExpr(
        "source_name",
        "source_file",
        "line_text AS header",
        "NOT is_ragged AS width_matches",
        "filter(expected, (name, position) -> fields[position] IS DISTINCT FROM name) AS unmatched_columns",
    )


def domain_checks(
    read_snapshots: Callable[[schemas.Source], DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count known data quality issues in the latest snapshot of each source."""
    check_results = []
    for source in schemas.SOURCES:
        map_args = [
            arg
            for name, condition in _checks(source, settings).items()
            for arg in (lit(name), count_if(condition))
        ]
        counts = get_latest_snapshot(read_snapshots(source)).agg(
            *alias_columns(hits=create_map(*map_args), checked_rows=count("*"))
        )
        check_results.append(
            counts.select(
                lit(source.name).alias("table_name"),
                explode("hits").alias("check_name", "hits"),
                "checked_rows",
            )
        )
    return union_all(check_results)


def key_audit(
    events: DataFrame, read_snapshots: Callable[[schemas.Source], DataFrame]
) -> DataFrame:
    """Count rows and duplicate natural keys per parsed source. Snapshot keys need only be unique per ingest date."""
    audits = {"usage_events": count_duplicate_keys(events, ["event_id"])}
    audits |= {
        source.name: count_duplicate_keys(
            read_snapshots(source), [*source.key, "ingest_date"]
        )
        for source in schemas.SOURCES
    }
    return union_all(
        [
            audit.select(lit(name).alias("table_name"), "*")
            for name, audit in audits.items()
        ]
    )


def snapshot_changes(
    read_snapshots: Callable[[schemas.Source], DataFrame],
) -> DataFrame:
    """Count the keys in each source snapshot, and those added, changed or removed since the previous snapshot.

    Dimensions follow the latest snapshot, so a truncated export would quarantine valid events; it shows here as a mass
    removal. Each key is compared only with its previous occurrence, and snapshots are aligned after aggregation.
    """
    key_hashes = union_all(
        [
            deduplicate_snapshots(read_snapshots(source), source.key).select(
                "ingest_date",
                *alias_columns(
                    table_name=lit(source.name),
                    key=concat_ws("|", *source.key),
                    hash=record_hash(source.fields),
                ),
            )
            for source in schemas.SOURCES
        ]
    )
    key_window = Window.partitionBy("table_name", "key").orderBy("ingest_date")
    date_window = Window.partitionBy("table_name").orderBy(unix_date("ingest_date"))
    prior_dates_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    in_previous_snapshot = "last_seen = snapshot_before"
    previous_key_count = lag("keys", default=0).over(date_window)
    return (
        key_hashes.withColumn("last_seen", lag("ingest_date").over(key_window))
        .withColumn("differs", lag("hash").over(key_window) != col("hash"))
        .groupBy("table_name", "ingest_date", "last_seen", "differs")
        .count()
        .withColumn("snapshot_before", F.max("ingest_date").over(prior_dates_window))
        .groupBy("table_name", "ingest_date")
        .agg(
            *alias_columns(
                keys=F.sum("count"),
                carried=expr(f"sum(IF({in_previous_snapshot}, count, 0))"),
                changed=expr(f"sum(IF({in_previous_snapshot} AND differs, count, 0))"),
            )
        )
        .withColumns(
            {
                "added": expr("keys - carried"),
                "removed": previous_key_count - col("carried"),
            }
        )
        .select("table_name", "ingest_date", "keys", "added", "changed", "removed")
    )


def currency_profile(invoices: DataFrame) -> DataFrame:
    """Report invoice count, exchange rate range, null credits and negative subtotals per raw currency code."""
    measures = alias_columns(
        invoice_rows=count("*"),
        min_rate=F.min("exchange_rate_to_usd"),
        max_rate=F.max("exchange_rate_to_usd"),
        null_credits=count_if(isnull("credits")),
        negative_subtotals=count_if(col("subtotal") < 0),
    )
    return invoices.groupBy("currency").agg(*measures)


def multi_currency_orgs(invoices: DataFrame) -> DataFrame:
    """Return one row counting all billed organisations and those billed in multiple currencies."""
    currency_count = count_distinct(normalise_currency_code("currency")).alias(
        "currencies"
    )
    orgs = invoices.filter("org_id IS NOT NULL").groupBy("org_id").agg(currency_count)
    return orgs.agg(
        *alias_columns(
            billed_orgs=count("*"), multi_currency_orgs=count_if(col("currencies") > 1)
        )
    )


def file_manifest(csv_lines: DataFrame, usage_lines: DataFrame) -> DataFrame:
    """Return the size and checksum of every landed file."""
    tables = {"csv_lines": csv_lines, "usage_lines": usage_lines}
    return union_all(
        [
            checksum_files(tables[name]).select(lit(name).alias("table_name"), "*")
            for name in tables
        ]
    )


def _column_names(source: schemas.Source) -> Column:
    return split(lit(",".join(source.fields)), ",")


def _checks(source: schemas.Source, settings: Settings) -> dict[str, Column]:
    match source:
        case schemas.ORGS:
            return {
                "nps_null": isnull("nps_score"),
                "nps_out_of_range": is_out_of_range("nps_score", settings.nps_range),
                "plan_incoherent": expr(
                    "(plan_tier <=> 'enterprise') != (is_enterprise IS TRUE)"
                ),
            }
        case schemas.USERS:
            return {
                "login_null": isnull("last_login"),
                "login_before_creation": expr("last_login < created_at"),
            }
        case schemas.RESOURCES:
            return {
                "tags_null": isnull("tags_json"),
                "tags_pii": col("tags_json").contains(PERSONAL_DATA_TAG),
            }
        case schemas.BILLING:
            return {
                "credits_null": isnull("credits"),
                "subtotal_negative": expr("subtotal < 0"),
                "taxes_negative": expr("taxes < 0"),
            }
        case schemas.TICKETS:
            return {
                "csat_null": isnull("csat"),
                "csat_out_of_range": is_out_of_range("csat", settings.csat_range),
                "unresolved": isnull("resolved_at"),
                "resolved_before_creation": expr("resolved_at < created_at"),
                "sla_breached": col("sla_breached"),
                "critical": expr("severity = 'critical'"),
            }
        case schemas.TOUCHES:
            return {
                "converted_without_click": expr("converted AND clicked IS NOT TRUE")
            }
        case schemas.SURVEYS:
            return {
                "nps_null": isnull("nps_score"),
                "comment_null": isnull("survey_comment"),
            }
    raise ValueError(f"no checks are defined for {source.name}")
