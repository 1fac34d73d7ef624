"""Validate landed snapshots before they are loaded into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from meterlake.functions.hashing import record_hash
from meterlake.operators.dedup import flag_first_salted
from meterlake.operators.rules import Rule, apply_rules
from meterlake.operators.snapshots import POSITION_COLUMNS
from meterlake.sources import csv_records
from meterlake.sources.schemas import Source


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of all CSV sources into records, each with its `natural_key` and validation result."""
    records = csv_records.split_records(lines).withColumns(
        {
            "natural_key": csv_records.case_by_source(csv_records.natural_key),
            "is_malformed": csv_records.case_by_source(csv_records.is_malformed),
        }
    )
    return _validate_records(records)


def select_source_records(validated_df: DataFrame, source: Source) -> DataFrame:
    """Filter the validated CSV records to one source and add its typed columns and `record_hash`."""
    source_df = validated_df.filter(col("source_name") == source.name)
    return _with_record_hash(
        source_df.withColumns(csv_records.typed_fields(source)), source
    )


def validate_typed_rows(df: DataFrame, source: Source) -> DataFrame:
    """Validate already typed snapshots with the same rules as CSV. Each row is serialised to JSON in place of a raw line."""
    natural_key = expr(
        " || '|' || ".join(f"CAST({name} AS string)" for name in source.key)
    )
    records = df.withColumns(
        {
            "source_name": lit(source.name),
            "natural_key": natural_key,
            "is_malformed": lit(False),
            "line_text": to_json(struct(*source.fields)),
        }
    )
    return _with_record_hash(_validate_records(records), source)


def _validate_records(records: DataFrame) -> DataFrame:
    """Apply the Bronze rules. A key's later records in a snapshot are duplicates, even if its first is malformed."""
    rules = [
        Rule("B00", "malformed", col("is_malformed")),
        Rule("B01", "null_key", col("natural_key").isNull()),
        Rule("B02", "duplicate_key", ~col("is_first")),
    ]
    return apply_rules(
        flag_first_salted(
            records, ["natural_key", "source_name", "ingest_date"], POSITION_COLUMNS
        ),
        rules,
    )


def _with_record_hash(validated_df: DataFrame, source: Source) -> DataFrame:
    return validated_df.withColumn(
        "record_hash", when(col("rule_id").isNull(), record_hash(source.fields))
    )
