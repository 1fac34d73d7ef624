"""Parse usage events from JSON lines. All functions support streaming DataFrames and never fail on malformed lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from meterlake.functions.dates import utc_date
from meterlake.functions.parsing import finite_or_null, parse_json, parse_timestamp
from meterlake.functions.text import is_blank
from meterlake.sources.schemas import EVENT_FIELDS, EVENT_JSON_KEYS, ddl


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_ts` and its UTC `event_date`; both are null where `event_time` is not a valid timestamp."""
    return events.withColumn("event_ts", parse_timestamp("event_time")).withColumn(
        "event_date", utc_date("event_ts")
    )


def is_keyed() -> Column:
    """Return whether an event has the non-null ID and timestamp required for stream processing."""
    return expr("event_id IS NOT NULL AND event_ts IS NOT NULL")


def json_records(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse non-blank lines into a `record` struct of `field_types`, which is null unless the line is a JSON object."""
    record = parse_json("line_text", f"struct<{ddl(field_types)}>")
    # Wrap the parse in a generator so the optimizer does not inline it into every downstream filter on its fields.
    return lines.filter(~is_blank("line_text")).withColumn(
        "record", explode(array(record))
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into an event, preserving the input columns.

    `is_corrupt` flags lines that are not JSON objects or have an invalid value in a numeric field. Only the
    unparseable fields are set to null. Numeric fields are read as variants to preserve their original JSON type.
    """
    json_keys = {name: EVENT_JSON_KEYS.get(name, name) for name in EVENT_FIELDS}
    numeric = {
        name: data_type
        for name, data_type in EVENT_FIELDS.items()
        if data_type != "string"
    }
    records = json_records(
        lines,
        {
            key: "variant" if name in numeric else "string"
            for name, key in json_keys.items()
        },
    )
    type_exprs = [
        f"schema_of_variant(record.{name}) AS {name}_kind" for name in numeric
    ]

    fields = {name: expr(f"record.`{key}`") for name, key in json_keys.items()}
    corrupt_conditions = ["record IS NULL"]
    for name, data_type in numeric.items():
        type_matches = (
            f"{name}_kind = 'BIGINT'"
            if data_type == "int"
            else is_json_number_sql(f"{name}_kind")
        )
        fields[name] = expr(
            f"CASE WHEN {type_matches} THEN try_cast(record.{name} AS {data_type}) END"
        )
        corrupt_conditions.append(
            f"({name} IS NULL AND coalesce({name}_kind, 'VOID') != 'VOID')"
        )
    events = (
        records.selectExpr("*", *type_exprs)
        .withColumns(fields)
        .selectExpr(
            *lines.columns,
            *EVENT_FIELDS,
            f"{' OR '.join(corrupt_conditions)} AS is_corrupt",
        )
        .withColumns(
            {
                name: finite_or_null(name)
                for name, data_type in numeric.items()
                if data_type == "double"
            }
        )
    )
    return with_event_time(events)


def is_json_number_sql(type_column: str) -> str:
    """Return a SQL predicate that checks whether a `schema_of_variant` result column describes a JSON number."""
    return f"({type_column} LIKE 'DECIMAL%' OR {type_column} IN ('BIGINT', 'DOUBLE'))"
