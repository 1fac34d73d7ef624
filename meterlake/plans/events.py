"""Build the Silver usage fact from raw events: deduplicate, validate, normalise and enrich."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    struct,
    unix_date,
)

from meterlake.catalog import FACT_USAGE, RAW_EVENT, REJECTED_EVENTS
from meterlake.functions.parsing import parse_number
from meterlake.functions.text import normalise_category
from meterlake.operators.dedup import flag_first, keep_first
from meterlake.operators.joins import (
    broadcast_within_memory,
    join_on,
    prune_to_batch_keys,
)
from meterlake.operators.lookups import join_lookups_by_period
from meterlake.operators.rules import Rule, accepted, apply_rules, filter_rejected
from meterlake.plans import masters
from meterlake.session import run_concurrently
from meterlake.settings import DEFAULTS, Settings
from meterlake.sources.schemas import EVENT_ARRIVAL, METRIC_UNITS
from meterlake.storage.scratch import materialize

COST_RULE = "Q02"
MASTER_DATA_RULE = "Q05"
DUPLICATE_REASON = "duplicate_event_id"
_ORG_COLUMNS = ("org_id", "org_name", "industry", "plan_tier", "hq_region")
_RESOURCE_COLUMNS = ("resource_id", "resource_state", "resource_has_pii")


@dataclass(frozen=True)
class Dimensions:
    """The master data used to validate events: the organisation history and the current resources."""

    orgs: DataFrame
    resources: DataFrame
    both_broadcast: bool = False
    stored: bool = True
    measured: bool = False

    @classmethod
    def from_snapshots(
        cls, orgs: DataFrame, resources: DataFrame, settings: Settings = DEFAULTS
    ) -> Dimensions:
        return cls(
            masters.org_history(orgs, settings=settings),
            masters.resources(resources),
            stored=False,
        )

    def for_lookups(self) -> Dimensions:
        """Prune the dimensions for event joins, measure their size eagerly and broadcast those that fit in memory."""
        if self.measured:
            return self
        orgs = self.orgs.filter("is_current").select(*_ORG_COLUMNS, "is_current")
        resources = self.resources.select(*_RESOURCE_COLUMNS)
        if not self.stored:
            orgs, resources = run_concurrently(
                orgs.sparkSession,
                [partial(materialize, df) for df in (orgs, resources)],
            )
        hinted_orgs, hinted_resources = broadcast_within_memory([orgs, resources])
        both_broadcast = hinted_orgs is not orgs and hinted_resources is not resources
        return Dimensions(hinted_orgs, hinted_resources, both_broadcast, measured=True)


def expected_unit() -> Column:
    """Return the expected unit for an event's metric, or null for an unknown metric."""
    cases = " ".join(
        f"WHEN '{metric}' THEN '{unit}'" for metric, unit in METRIC_UNITS.items()
    )
    return expr(f"CASE metric {cases} END")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first event per non-null id. Cheaper than `flag_first_arrivals` when duplicates are not needed."""
    deduplicated = keep_first(
        events.filter("event_id IS NOT NULL"), ["event_id"], EVENT_ARRIVAL
    )
    return deduplicated.withColumn("is_first", lit(True))


def flag_first_arrivals(
    events: DataFrame, other_events: DataFrame | None = None
) -> DataFrame:
    """Add an `is_first` column that is true for the first arrival of each event id.

    An id can be resent in another batch or under another date. When `events` is a subset of the data, pass
    `other_events` to detect duplicates outside it. Only their id and arrival order columns are read.
    """
    return flag_first(events, ["event_id"], EVENT_ARRIVAL, other_events)


def find_stored_duplicates(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return stored events matching a candidate id, with their `arrival` and the first candidate's `own_arrival`."""
    arrival = struct(*EVENT_ARRIVAL)
    first_arrivals = deduplicate_events(candidates).select(
        "event_id", arrival.alias("own_arrival")
    )
    return join_on(
        prune_to_batch_keys(stored, candidates, "event_id").withColumn(
            "arrival", arrival
        ),
        first_arrivals,
        ["event_id"],
    )


def validate_events(
    flagged_events: DataFrame, dimensions: Dimensions, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich events flagged with `is_first` with organisation and resource attributes, and apply the quality rules.

    Deduplication precedes the quality checks, so an invalid first arrival is not replaced by a later valid duplicate.
    This keeps the Silver result for an id stable as more duplicates arrive.
    """
    orgs, resources = _dimension_lookups(dimensions)
    enriched = join_on(
        join_on(flagged_events, resources, ["resource_id"], "left"),
        orgs,
        ["org_id"],
        "left",
    )
    return _with_validation_result(enriched, settings)


def validate_for_storage(
    events: DataFrame,
    other_events: DataFrame | None,
    dimensions: Dimensions,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag and validate raw events, partitioning them so each task holds few dates regardless of dimension size.

    Events are repartitioned in a single shuffle, before the joins widen the rows.
    """
    flagged_events = flag_first_arrivals(events.selectExpr(*RAW_EVENT), other_events)
    if dimensions.both_broadcast:
        return validate_events(
            flagged_events.hint("rebalance", "event_date"), dimensions, settings
        )
    orgs, resources = _dimension_lookups(dimensions)
    lookups = {"org_id": orgs, "resource_id": resources}
    week = floor(unix_date("event_date") / 7)
    return _with_validation_result(
        join_lookups_by_period(
            flagged_events, lookups, week, EVENT_ARRIVAL, census=events
        ),
        settings,
    )


def usage_facts(validated: DataFrame) -> DataFrame:
    """Return the accepted events, normalised to the usage fact schema."""
    return _normalize_events(accepted(validated)).selectExpr(*FACT_USAGE.columns)


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected events with their raw values, so they can be revalidated later."""
    return filter_rejected(validated).selectExpr(*REJECTED_EVENTS.columns)


def facts_and_rejects(validated: DataFrame) -> DataFrame:
    """Compute the rows of `usage_facts` and `rejects` in a single pass, tagged with their target table's `zone`."""
    raw_columns = ("service", "cloud_region", "metric", "unit", "schema_version")
    return _normalize_events(
        validated.withColumn("sent", struct(*raw_columns))
    ).withColumns(
        {
            "zone": expr(
                f"IF(rule_id IS NULL, '{FACT_USAGE.zone}', '{REJECTED_EVENTS.zone}')"
            ),
            **{
                name: expr(f"IF(rule_id IS NULL, {name}, sent.{name})")
                for name in raw_columns
            },
        }
    )


def valid_events(
    events: DataFrame, dimensions: Dimensions, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the Silver usage fact from raw events, discarding rejects."""
    return usage_facts(
        validate_events(deduplicate_events(events), dimensions, settings)
    )


def revalidate_quarantined(
    quarantined: DataFrame, dimensions: Dimensions, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalidate events rejected only for missing master data, keeping the stored reason in `first_reason`."""
    orphans = quarantined.filter(col("rule_id") == MASTER_DATA_RULE)
    return validate_events(
        orphans.selectExpr(*RAW_EVENT, "reason AS first_reason", "true AS is_first"),
        dimensions,
        settings,
    )


def _dimension_lookups(dimensions: Dimensions) -> tuple[DataFrame, DataFrame]:
    orgs = dimensions.orgs.filter("is_current").selectExpr(
        *_ORG_COLUMNS, "true AS org_known"
    )
    return orgs, dimensions.resources.selectExpr(
        *_RESOURCE_COLUMNS, "true AS resource_known"
    )


def _with_validation_result(enriched: DataFrame, settings: Settings) -> DataFrame:
    rules = [
        Rule("Q01", "null_event_id", isnull("event_id")),
        Rule("Q01", DUPLICATE_REASON, expr("NOT is_first")),
        Rule("Q00", "invalid_time", isnull("event_ts")),
        Rule(
            COST_RULE,
            "cost_below_floor",
            col("cost_usd_increment") < settings.cost_floor,
        ),
        Rule(COST_RULE, "missing_cost", isnull("cost_usd_increment")),
        Rule(MASTER_DATA_RULE, "unknown_org", isnull("org_known")),
        Rule(MASTER_DATA_RULE, "unknown_resource", isnull("resource_known")),
    ]
    validated = apply_rules(enriched, rules).drop(
        "is_first", "org_known", "resource_known"
    )
    return validated.withColumn("flag_cost_anomaly", col("rule_id") == COST_RULE)


def _normalize_events(events: DataFrame) -> DataFrame:
    """Conform both event versions to one schema without dropping rows, flagging derived units and suspect values."""
    cleaned = events.withColumns(
        {
            "service": normalise_category("service"),
            "cloud_region": normalise_category("cloud_region"),
            "metric": normalise_category("metric"),
            "usage_value": parse_number("value_raw"),
            "schema_version": expr("coalesce(schema_version, 1)"),
            "cost_usd": col("cost_usd_increment"),
        }
    )
    return cleaned.withColumns(
        {
            **{
                name: expr(f"IF(metric = '{name}', coalesce(usage_value, 0D), 0D)")
                for name in METRIC_UNITS
            },
            "unit": coalesce("unit", expected_unit()),
            "flag_unit_derived": expr("unit IS NULL AND metric IS NOT NULL"),
            "flag_value_unparseable": expr(
                "value_raw IS NOT NULL AND usage_value IS NULL"
            ),
            "flag_cost_negative": expr("cost_usd < 0"),
        }
    )
