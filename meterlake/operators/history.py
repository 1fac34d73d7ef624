"""Type 2 slowly changing dimensions: one row per version, from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count_if,
    expr,
    format_string,
    lag,
    lead,
    lit,
    struct,
    to_json,
)

from meterlake.functions.dates import format_date
from meterlake.operators.joins import join_on


def merge_history(
    history_df: DataFrame | None, snapshots_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge any number of snapshots, of any dates, into an SCD Type 2 history in one pass.

    `snapshots_df` has one row per key and `ingest_date`, with a `record_hash` of the tracked attributes. A changed hash
    opens a new version and closes the previous one; a key missing from a snapshot is not closed. A snapshot dated on a
    version's `valid_from` restates that version. `last_seen` is the date of the last snapshot that confirmed a version.

    Unchanged snapshots are not stored in the history. A late-arriving snapshot that contradicts a version before its
    `last_seen` must therefore be merged together with all later snapshots; otherwise evaluating the result fails.

    A key has at most one row per day, which bounds the size of the window partitions.
    """
    records_df = snapshots_df.withColumnRenamed("ingest_date", "valid_from").withColumn(
        "last_seen", col("valid_from")
    )
    if history_df is not None:
        records_df = _exclude_restated_versions(
            history_df.select(*records_df.columns), records_df, keys
        ).unionByName(records_df)

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    versions_df = (
        records_df.withColumn(
            "_opens",
            ~col("record_hash").eqNullSafe(lag("record_hash").over(key_window)),
        )
        .withColumn("_version", count_if("_opens").over(key_window))
        .withColumn(
            "last_seen", F.max("last_seen").over(Window.partitionBy(*keys, "_version"))
        )
        .filter("_opens")
        .drop("_opens", "_version")
        .withColumn("valid_to", lead("valid_from").over(key_window))
        .withColumn("is_current", col("valid_to").isNull())
    )
    if history_df is None:
        return versions_df
    template = "the snapshot of %s contradicts what later ones said of %s; merge it together with those up to %s"
    error_message = format_string(
        template,
        format_date("valid_to"),
        to_json(struct(*keys)),
        format_date("last_seen"),
    )
    return versions_df.filter(
        assert_true(expr("is_current OR last_seen < valid_to"), error_message).isNull()
    )


def _exclude_restated_versions(
    history_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop stored versions with an update on their `valid_from`, and reset `last_seen` if that date has an update."""
    update_keys_df = updates_df.select(
        *keys, "valid_from", "last_seen", lit(True).alias("_restated")
    )
    retained_df = join_on(
        history_df,
        update_keys_df.select(*keys, "valid_from"),
        [*keys, "valid_from"],
        "left_anti",
    )
    retained_df = join_on(
        retained_df, update_keys_df.drop("valid_from"), [*keys, "last_seen"], "left"
    )
    return retained_df.withColumn(
        "last_seen", expr("IF(_restated, valid_from, last_seen)")
    ).drop("_restated")


def join_version_as_of(
    facts_df: DataFrame, history_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Left join each fact to the version valid on `date_col`. Version columns are null before the first version."""
    key_aliases = {name: f"_version_{name}" for name in keys}
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    conditions.append(
        expr(
            f"valid_from <= `{date_col}` AND (valid_to IS NULL OR `{date_col}` < valid_to)"
        )
    )
    return facts_df.join(
        history_df.withColumnsRenamed(key_aliases), conditions, "left"
    ).drop(*key_aliases.values())
