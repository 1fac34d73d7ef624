"""Parse CSV lines into snapshot records. All sources are parsed in one pass, with fields mapped by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    from_csv,
    inline,
    regexp_replace,
    substring_index,
    when,
)

from meterlake.functions.parsing import parse_as
from meterlake.functions.text import is_blank
from meterlake.operators.joins import join_on
from meterlake.sources.schemas import SOURCES, Source
from meterlake.storage.scratch import materialize

# Embedded quotes are escaped by doubling, so a backslash is a literal character.
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "ragged",
}
_FIELD_PATTERN = '(?>"(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'


def case_by_source(
    build_expr: Callable[[Source], Column], sources: Sequence[Source] = SOURCES
) -> Column:
    """Build a CASE expression on `source_name` with one branch per source."""
    source_name = col("source_name")
    first, *rest = sources
    case_expr = when(source_name == first.name, build_expr(first))
    for source in rest:
        case_expr = case_expr.when(source_name == source.name, build_expr(source))
    return case_expr


def classify_lines(lines: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Filter to `sources`, flagging each file's first line as `is_header` and other non-blank lines as `is_record`."""
    headers = materialize(
        lines.groupBy("source_file").agg(F.min("line_no").alias("header_no"))
    )
    source_lines = lines.filter(
        col("source_name").isin([source.name for source in sources])
    )
    is_header = col("line_no") == col("header_no")
    return (
        join_on(source_lines, headers, ["source_file"])
        .withColumns(
            {"is_header": is_header, "is_record": ~is_header & ~is_blank("line_text")}
        )
        .drop("header_no")
    )


def split_fields(lines: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Add `fields`, with one string per source column, and `is_ragged`, which flags a field count mismatch."""

    def parse_line(source: Source) -> Column:
        names = [f"field_{position}" for position in range(len(source.fields))]
        schema = ", ".join(f"{name} string" for name in [*names, "ragged"])
        # Spark's parser fails on lines with very many fields, so collapse all extra fields into one empty field.
        truncated = regexp_replace(
            "line_text", rf"(?s)\A((?:{_FIELD_PATTERN},){{{len(names)}}}).*+", "$1"
        )
        # The regex is slow, so skip it for lines with too few commas to match (the common case).
        may_have_extra_fields = substring_index("line_text", ",", len(names)) != col(
            "line_text"
        )
        text = when(may_have_extra_fields, truncated).otherwise(col("line_text"))
        return when(
            col("source_name") == source.name, from_csv(text, schema, _CSV_OPTIONS)
        )

    def to_struct(source: Source) -> Column:
        fields = ", ".join(
            f"{source.name}.field_{position}" for position in range(len(source.fields))
        )
        return expr(
            f"struct(array({fields}) AS fields, {source.name}.ragged IS NOT NULL AS is_ragged)"
        )

    parsed = {source.name: parse_line(source) for source in sources}
    # The generator stops Spark from duplicating the parse expression in every downstream filter on a field.
    return (
        lines.withColumns(parsed)
        .select("*", inline(array(case_by_source(to_struct, sources))))
        .drop(*parsed)
    )


def split_records(lines: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Drop headers and blank lines, and split the remaining records into string fields."""
    return split_fields(
        classify_lines(lines, sources)
        .filter("is_record")
        .drop("is_header", "is_record"),
        sources,
    )


def typed_field(source: Source, name: str) -> Column:
    """Parse a field of a split record as its declared type, returning null if it is empty, missing or invalid."""
    return parse_as(_field_text(source, name), source.fields[name])


def typed_fields(source: Source) -> dict[str, Column]:
    """Return all typed columns of a split record, keyed by name."""
    return {name: typed_field(source, name) for name in source.fields}


def is_malformed(source: Source) -> Column:
    """Flag split records that have the wrong field count or a field that fails to parse as its declared type."""
    parse_failures = [
        _field_text(source, name).isNotNull() & typed_field(source, name).isNull()
        for name, data_type in source.fields.items()
        if data_type != "string"
    ]
    return reduce(or_, parse_failures, col("is_ragged"))


def natural_key(source: Source) -> Column:
    """Return the natural key of a split record as a pipe-delimited string, or null if any part is null."""
    parts = [typed_field(source, name).cast("string") for name in source.key]
    return when(
        reduce(and_, [part.isNotNull() for part in parts]), concat_ws("|", *parts)
    )


def typed_records(lines: DataFrame, source: Source) -> DataFrame:
    """Parse a source's records with its schema. Malformed records are kept, with the raw line in `corrupt_record`."""
    return split_records(lines, [source]).select(
        *[field.alias(name) for name, field in typed_fields(source).items()],
        when(is_malformed(source), col("line_text")).alias("corrupt_record"),
        "ingest_date",
        "source_file",
        "line_no",
    )


def _field_text(source: Source, name: str) -> Column:
    return expr(f"fields[{list(source.fields).index(name)}]")
