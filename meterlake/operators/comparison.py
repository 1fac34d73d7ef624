"""Table reconciliation and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from meterlake.functions.measures import alias_columns, total


def compare_tables(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    names: tuple[str, str] = ("left", "right"),
    per: Sequence[str] = (),
) -> DataFrame:
    """Compare two tables with unique keys and return one summary row. Keys containing a null never match.

    The row has `<name>_keys` and `only_in_<name>` for each side, and `max_diff_<measure>`: the largest absolute
    difference over matched rows, rounded to 6 decimals. Pass a subset of the keys in `per` to get one row per group.
    """
    left_name, right_name = names
    joined_df = left_df.select(*keys, struct(*measures).alias(left_name)).join(
        right_df.select(*keys, struct(*measures).alias(right_name)),
        list(keys),
        "full_outer",
    )
    return joined_df.groupBy(*per).agg(
        count(left_name).alias(f"{left_name}_keys"),
        count(right_name).alias(f"{right_name}_keys"),
        count_if(col(right_name).isNull()).alias(f"only_in_{left_name}"),
        count_if(col(left_name).isNull()).alias(f"only_in_{right_name}"),
        *[
            F.round(
                F.max(F.abs(col(left_name)[measure] - col(right_name)[measure])), 6
            ).alias(f"max_diff_{measure}")
            for measure in measures
        ],
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with `row_count` and `duplicate_keys` (rows minus distinct keys, or null if `keys` is empty)."""
    if not keys:
        return df.agg(
            *alias_columns(
                row_count=count("*"), duplicate_keys=lit(None).cast("bigint")
            )
        )
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            *alias_columns(
                row_count=total("count"), duplicate_keys=total(col("count") - 1)
            )
        )
    )
