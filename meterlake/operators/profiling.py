"""Data profiling for columns with unknown contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    when,
)

from meterlake.functions.measures import alias_columns, percent, total
from meterlake.functions.parsing import parse_date, parse_number
from meterlake.operators.joins import join_on
from meterlake.operators.ranking import top_rows_per_group
from meterlake.storage.scratch import materialize


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each of `columns`, in a single scan."""
    strings_df = df.select(*[col(name).cast("string").alias(name) for name in columns])
    return (
        strings_df.unpivot([], list(columns), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )


def profile_text(
    df: DataFrame, keys: Sequence[str], num_examples: int = 4
) -> DataFrame:
    """Profile the `text` column per group: narrowest inferred type, null and distinct counts, examples and range.

    Rows are pre-aggregated by distinct text, so each value is parsed once and no column is skewed onto a single task.
    """
    value_counts_df = materialize(
        df.groupBy(*keys, "text").agg(count("*").alias("cells"))
    )
    summary_df = (
        value_counts_df.withColumns(
            {"number": parse_number("text"), "day": parse_date("text")}
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                all_cells=F.sum("cells"),
                null_count=total(expr("CASE WHEN text IS NULL THEN cells END")),
                distinct_values=count("text"),
                inferred_type=expr("""CASE WHEN count(text) = 0 THEN 'string'
                    WHEN count(number) = count(text) THEN 'numeric'
                    WHEN bool_and(text IN ('True', 'False')) THEN 'boolean'
                    WHEN count(day) = count(text) THEN 'date' ELSE 'string' END"""),
                min_number=F.min("number"),
                max_number=F.max("number"),
                mean_number=expr(
                    "sum(number * cells) / sum(cells) FILTER (WHERE number IS NOT NULL)"
                ),
                min_date=F.min("day"),
                max_date=F.max("day"),
            )
        )
    )
    examples_df = (
        top_rows_per_group(
            value_counts_df.filter("text IS NOT NULL"), keys, ["text"], num_examples
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list("text")).alias("examples"))
    )

    def null_unless_type(inferred_type: str, *columns: str) -> list[Column]:
        return [
            when(col("inferred_type") == inferred_type, col(name)).alias(name)
            for name in columns
        ]

    return join_on(summary_df, examples_df, keys, "left").select(
        *keys,
        "inferred_type",
        "null_count",
        percent("null_count", "all_cells", 2).alias("null_pct"),
        "distinct_values",
        coalesce("examples", array()).alias("examples"),
        *null_unless_type("numeric", "min_number", "max_number", "mean_number"),
        *null_unless_type("date", "min_date", "max_date"),
    )
