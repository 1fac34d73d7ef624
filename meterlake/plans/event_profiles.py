"""Data profiles of raw usage events, before cleaning and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    percentile_approx,
    pmod,
    schema_of_variant,
    sort_array,
    stddev_samp,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from meterlake.functions.dates import MICROS_PER_DAY
from meterlake.functions.measures import alias_columns
from meterlake.functions.parsing import parse_json, parse_number
from meterlake.operators.joins import join_on
from meterlake.operators.profiling import count_values
from meterlake.operators.quantiles import Histogram
from meterlake.operators.ranking import number_rows
from meterlake.plans.anomalies import score_costs
from meterlake.plans.events import deduplicate_events, expected_unit
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.json_events import is_json_number_sql, json_records
from meterlake.storage.scratch import materialize

WIDE_FILE_DAYS = 50
_COST_COLUMN = "cost_usd_increment"

# 2^14 registers give a standard error of about 0.8 percent in 16 KB per sketch.
_SKETCH_BITS = 14


def quality_profile(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single-row profile of volume, time range, duplicate ids, and invalid values, units and costs.

    Distinct counts run in a separate subquery, so only their six columns are expanded and shuffled.
    """
    cost = col(_COST_COLUMN)
    counts = events.agg(
        *alias_columns(
            row_count=count("*"),
            rows_with_id=count("event_id"),
            first_ts=F.min("event_ts"),
            last_ts=F.max("event_ts"),
            value_null=count_if(isnull("value_raw")),
            value_unparseable=count("value_raw") - count(parse_number("value_raw")),
            unit_null=count_if(isnull("unit")),
            unit_mismatch=count("unit") - count_if(col("unit") == expected_unit()),
            cost_negative=count_if(cost < 0),
            cost_below_floor=count_if(cost < settings.cost_floor),
        )
    )
    distinct_counts = alias_columns(
        files=count_distinct("source_file"),
        ids=count_distinct("event_id"),
        orgs=count_distinct("org_id"),
        resources=count_distinct("resource_id"),
        days=count_distinct("event_date"),
    )
    token_services = (
        events.filter("genai_tokens IS NOT NULL").select("service").distinct()
    )
    return counts.withColumns(
        {
            "seen": events.agg(struct(*distinct_counts)).scalar(),
            "token_services": token_services.agg(
                sort_array(collect_list("service"))
            ).scalar(),
        }
    ).selectExpr(
        "row_count",
        "seen.files AS files",
        "seen.ids AS distinct_ids",
        "rows_with_id - seen.ids AS duplicate_ids",
        "seen.orgs AS orgs",
        "seen.resources AS resources",
        "first_ts",
        "last_ts",
        "seen.days AS event_days",
        "try_divide(row_count, seen.files) AS rows_per_file",
        "try_divide(row_count, seen.days) AS rows_per_day",
        "value_null",
        "value_unparseable",
        "unit_null",
        "unit_mismatch",
        "cost_negative",
        "cost_below_floor",
        "token_services",
    )


def version_timeline(events: DataFrame) -> DataFrame:
    """Return each schema version's time range and non-null counts for the fields added in version 2."""
    measures = alias_columns(
        events=count("*"),
        first_ts=F.min("event_ts"),
        last_ts=F.max("event_ts"),
        with_carbon=count("carbon_kg"),
        with_tokens=count("genai_tokens"),
    )
    return events.groupBy("schema_version").agg(*measures)


def file_time_spans(events: DataFrame) -> DataFrame:
    """Compute each file's event-time span, an indicator of out-of-order data, plus summary statistics across all files."""
    first_ts = F.min("event_ts")
    last_ts = F.max("event_ts")
    is_wide = (
        unix_micros(last_ts) - unix_micros(first_ts) >= WIDE_FILE_DAYS * MICROS_PER_DAY
    )
    file_measures = alias_columns(
        row_count=count("*"),
        first_ts=first_ts,
        last_ts=last_ts,
        span_days=datediff(F.max("event_date"), F.min("event_date")),
        is_wide=coalesce(is_wide, lit(False)),
    )
    file_stats = materialize(events.groupBy("source_file").agg(*file_measures))
    overall_measures = {
        "min_span_days": F.min("span_days"),
        "mean_span_days": avg("span_days"),
        "wide_files": count_if("is_wide"),
    }
    return file_stats.withColumns(
        {
            name: file_stats.agg(measure).scalar()
            for name, measure in overall_measures.items()
        }
    )


def category_counts(events: DataFrame) -> DataFrame:
    """Count occurrences of each raw service, region, metric and schema version value."""
    return count_values(events, ["service", "cloud_region", "metric", "schema_version"])


def cost_distribution(events: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, minimum, maximum and exact percentiles of cost."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    percentiles = Histogram.of(
        events.withColumn("scope", lit("all")), ["scope"], _COST_COLUMN
    ).quantiles(probabilities)
    measures = alias_columns(
        cost_count=count(_COST_COLUMN),
        mean_cost=avg(_COST_COLUMN),
        stddev_cost=stddev_samp(_COST_COLUMN),
        min_cost=F.min(_COST_COLUMN),
        max_cost=F.max(_COST_COLUMN),
    )
    return (
        events.agg(*measures)
        .withColumn("percentiles", percentiles.select(struct(*probabilities)).scalar())
        .select(
            "cost_count",
            "mean_cost",
            "stddev_cost",
            "min_cost",
            "percentiles.*",
            "max_cost",
        )
    )


def outlier_count(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row counting the non-null costs and those that are outliers for their raw service and metric."""
    scored_df = score_costs(
        events.filter(isnotnull(_COST_COLUMN)), settings, _COST_COLUMN
    )
    return scored_df.agg(
        *alias_columns(scored_rows=count("*"), outlier_rows=count_if("is_outlier"))
    )


def service_costs(events: DataFrame) -> DataFrame:
    """Compute total, maximum and approximate p50 and p99 cost per raw service value, ranked by descending total cost."""
    measures = alias_columns(
        events=count("*"),
        total_cost=F.round(F.sum(_COST_COLUMN), 6),
        percentiles=percentile_approx(_COST_COLUMN, [0.5, 0.99], 10_000),
        max_cost=F.max(_COST_COLUMN),
    )
    service_stats = events.groupBy("service").agg(*measures)
    return number_rows(
        service_stats, [desc_nulls_last("total_cost"), asc_nulls_last("service")]
    ).selectExpr(
        "CAST(row_no AS int) AS row_no",
        "service",
        "events",
        "total_cost",
        "percentiles[0] AS p50",
        "percentiles[1] AS p99",
        "max_cost",
    )


def daily_distincts(events: DataFrame) -> DataFrame:
    """Estimate distinct ids, organisations and resources per day, plus a grand total row with a null date.

    The grand total merges the daily HLL sketches, so the events are scanned once. Ids are hashed first because the
    sketch ignores empty strings.
    """
    id_cols = {
        "approx_ids": "event_id",
        "approx_orgs": "org_id",
        "approx_resources": "resource_id",
    }
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS).alias(
            name
        )
        for name, column in id_cols.items()
    ]
    daily_df = events.groupBy("event_date").agg(
        count("*").alias("row_count"), *sketches
    )
    daily_df = materialize(daily_df).filter("event_date IS NOT NULL")
    total_df = daily_df.agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *[hll_union_agg(name).alias(name) for name in id_cols],
    )
    combined_df = daily_df.unionByName(total_df, allowMissingColumns=True)
    # Union each sketch with itself, because an unmerged sketch's estimate depends on insertion order.
    return combined_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in id_cols}
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Count events by the lag, in whole days, between event time and first ingestion.

    `cumulative_share` is the fraction of events that a lateness threshold of that many days would cover. Its window
    runs over only one row per day of lag.
    """
    lag_micros = expr("unix_micros(ingest_ts) - unix_micros(event_ts)")
    lag_days = (
        (lag_micros - pmod(lag_micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    ).cast("int")
    events_by_lag = deduplicate_events(events.filter("event_ts IS NOT NULL")).groupBy(
        lag_days.alias("lag_days")
    )
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("events").over(cumulative_window) / F.sum("events").over(
        total_window
    )
    return events_by_lag.agg(count("*").alias("events")).withColumn(
        "cumulative_share", cumulative_share
    )


def conflicting_duplicates(events: DataFrame) -> DataFrame:
    """Find event ids whose duplicates conflict on timestamp or cost, with the range of each and the first record's cost.

    Deduplication silently keeps the first record, so these are the events to check when a charge is disputed.
    """
    conflict_conditions = [
        f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in ("event_ts", _COST_COLUMN)
    ]
    measures = alias_columns(
        copies=count("*"),
        earliest_ts=F.min("event_ts"),
        latest_ts=F.max("event_ts"),
        min_cost_usd=F.min(_COST_COLUMN),
        max_cost_usd=F.max(_COST_COLUMN),
        disagree=expr(" OR ".join(conflict_conditions)),
    )
    stats_by_id = (
        events.filter("event_id IS NOT NULL").groupBy("event_id").agg(*measures)
    )
    conflicts = materialize(stats_by_id.filter("disagree").drop("disagree"))
    deduplicated_df = deduplicate_events(join_on(events, conflicts, ["event_id"]))
    return deduplicated_df.select(
        *conflicts.columns, col(_COST_COLUMN).alias("first_cost_usd")
    )


def affected_dates(events: DataFrame) -> DataFrame:
    """Return the event dates affected by each ingestion batch and the number of rows read to rebuild each date."""
    batch_counts = events.groupBy("ingest_ts", "event_date").agg(
        count("event_date").alias("new_rows")
    )
    return (
        batch_counts.filter("new_rows > 0")
        .withColumn(
            "rows_to_rebuild",
            F.sum("new_rows").over(
                Window.partitionBy("event_date").orderBy("ingest_ts")
            ),
        )
        .withColumn("is_new_date", expr("rows_to_rebuild = new_rows"))
    )


def json_schema_drift(lines: DataFrame) -> DataFrame:
    """Profile schema drift by counting JSON lines by validity, key set and the JSON type of `value`."""
    records = json_records(lines, {"value": "string"}).withColumn(
        "kind",
        schema_of_variant(parse_json("line_text", "struct<value: variant>")["value"]),
    )
    value_type = expr(
        f"""CASE WHEN record.value IS NULL THEN 'null' WHEN {is_json_number_sql("kind")} THEN 'number'
        WHEN kind = 'STRING' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean'
        WHEN startswith(record.value, '[') THEN 'array' ELSE 'object' END"""
    )
    key_set = array_join(sort_array(array_distinct(json_object_keys("line_text"))), ",")
    schema_profile = when(isnull("record"), expr("map('line', 'invalid')")).otherwise(
        create_map(
            lit("line"),
            lit("object"),
            lit("key_set"),
            key_set,
            lit("value_type"),
            value_type,
        )
    )
    return (
        records.select(explode(schema_profile).alias("aspect", "shape"))
        .groupBy("aspect", "shape")
        .agg(count("*").alias("line_count"))
    )
