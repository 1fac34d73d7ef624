"""Data quality reports: corrections, rejects, lineage and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from meterlake.functions.measures import alias_columns, rounded_total, total
from meterlake.functions.text import base_name, normalise_category
from meterlake.operators.joins import join_on, union_all
from meterlake.operators.ranking import top_rows


def corrected_rows(events: DataFrame) -> DataFrame:
    """Return the Silver events whose unit was derived, or whose usage value is missing or unparseable."""
    return events.filter("flag_unit_derived OR usage_value IS NULL").selectExpr(
        "event_id",
        "schema_version",
        "metric",
        "value_raw",
        "usage_value",
        "unit",
        "flag_unit_derived",
        "flag_value_unparseable",
        "carbon_kg",
        "genai_tokens",
        "org_name",
        "plan_tier",
    )


def flag_counts(events: DataFrame) -> DataFrame:
    """Count corrections and non-null version 2 fields in Silver events, per schema version."""
    measures = alias_columns(
        events=count("*"),
        unit_derived=count_if("flag_unit_derived"),
        value_unparseable=count_if("flag_value_unparseable"),
        value_null=count_if(isnull("usage_value")),
        with_carbon=count("carbon_kg"),
        with_tokens=count("genai_tokens"),
    )
    return events.groupBy("schema_version").agg(*measures)


def reject_list(rejects: DataFrame) -> DataFrame:
    """Select the rejection details and source lineage columns of rejected events."""
    return rejects.selectExpr(
        "rule_id",
        "reason",
        "flag_cost_anomaly",
        "event_id",
        "event_time",
        "event_date",
        "org_id",
        "resource_id",
        "cost_usd_increment",
        "source_file",
        "line_no",
    )


def quarantine_summary(quarantine_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count quarantined rows per table, rule and reason."""
    reject_dfs = [
        df.select(lit(name).alias("table_name"), "rule_id", "reason")
        for name, df in quarantine_tables.items()
    ]
    return (
        union_all(reject_dfs)
        .groupBy("table_name", "rule_id", "reason")
        .agg(count("*").alias("row_count"))
    )


def quarantine_sample(rejects: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rejected events ordered by id, with their source file names."""
    order = [asc_nulls_last("event_id"), "source_file", "line_no", "reason"]
    return top_rows(rejects, order, limit).select(
        "row_no",
        "rule_id",
        "reason",
        "event_id",
        "event_time",
        "org_id",
        "resource_id",
        "cost_usd_increment",
        base_name("source_file").alias("file_name"),
        "line_no",
    )


def file_lineage(validated: DataFrame) -> DataFrame:
    """Report each source file's Silver and quarantined row counts, and its contribution to the Gold mart."""
    mart_key = ["org_id", "event_date", normalise_category("service").alias("service")]
    contributions = validated.groupBy(
        "source_file", isnull("rule_id").alias("is_valid"), *mart_key
    ).agg(*alias_columns(events=count("*"), cost=F.sum("cost_usd_increment")))
    measures = alias_columns(
        landed_rows=F.sum("events"),
        silver_rows=expr("sum(IF(is_valid, events, 0))"),
        quarantined_rows=expr("sum(IF(is_valid, 0, events))"),
        gold_rows=count_if("is_valid"),
        gold_dates=count_distinct(expr("CASE WHEN is_valid THEN event_date END")),
        cost_usd=rounded_total(expr("CASE WHEN is_valid THEN cost END")),
    )
    return contributions.groupBy("source_file").agg(*measures)


def count_orphan_references(
    events: DataFrame,
    org_snapshots: DataFrame,
    resources: DataFrame,
    other_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Count references to unknown organisations or resources, and mismatches between raw events and their resource.

    `other_tables` maps names to additional tables with an `org_id`. Rows are pre-aggregated by key before each join.
    """
    known_orgs = (
        org_snapshots.filter("org_id IS NOT NULL")
        .selectExpr("org_id", "true AS is_known")
        .distinct()
    )
    tables = {"usage_events": events, **other_tables}
    org_references = union_all(
        [df.select(lit(name).alias("owner"), "org_id") for name, df in tables.items()]
    )
    org_checks = _summarize_checks(
        join_on(
            org_references.groupBy("owner", "org_id").count(),
            known_orgs,
            ["org_id"],
            "left",
        ),
        {
            (name, "unknown_org"): (col("owner") == name, isnull("is_known"))
            for name in tables
        },
    )

    compared_columns = {"org": "org_id", "service": "service", "region": "cloud_region"}
    normalised = events.withColumns(
        {name: normalise_category(name) for name in ("service", "cloud_region")}
    )
    resource_lookup = resources.select(
        "resource_id", struct(*compared_columns.values()).alias("resource")
    )
    mismatch_checks = {
        ("usage_events", f"{label}_mismatch"): (
            isnotnull("resource"),
            expr(f"{name} != resource.{name}"),
        )
        for label, name in compared_columns.items()
    }
    resource_checks = _summarize_checks(
        join_on(
            normalised.groupBy("resource_id", *compared_columns.values()).count(),
            resource_lookup,
            ["resource_id"],
            "left",
        ),
        {
            ("usage_events", "unknown_resource"): (lit(True), isnull("resource")),
            **mismatch_checks,
        },
    )
    return org_checks.unionByName(resource_checks)


def _summarize_checks(
    key_counts: DataFrame, checks: Mapping[tuple[str, str], tuple[Column, Column]]
) -> DataFrame:
    """Sum `count` into checked and failed rows per table and check, using each check's (applies, fails) conditions."""
    row_count = col("count")
    check_results = [
        struct(
            *alias_columns(
                table_name=lit(table_name),
                check_name=lit(check_name),
                checked_rows=total(when(applies, row_count)),
                failed_rows=total(when(applies & fails, row_count)),
            )
        )
        for (table_name, check_name), (applies, fails) in checks.items()
    ]
    return key_counts.agg(array(*check_results).alias("findings")).select(
        inline("findings")
    )
