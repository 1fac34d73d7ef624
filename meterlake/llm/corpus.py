"""Shared helpers for corpus operators: text coercion, document keys and filtering by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from meterlake.storage.scratch import materialize

MAX_BROADCAST_KEYS = 250_000


def coerce_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), coerce_text().alias("text")
    )


def document_key(docs_df: DataFrame) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    text_hash = xxhash64(coerce_text(docs_df["text"]))
    return struct(
        docs_df["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only the document `key` and `text`."""
    return docs_df.select(
        document_key(docs_df).alias("key"), coerce_text().alias("text")
    )


def prepare_lookup_keys(keys: DataFrame) -> DataFrame:
    """Materialize fixed-width join keys for filtering a corpus.

    Up to MAX_BROADCAST_KEYS keys are broadcast to avoid shuffling the texts. Larger sets use a shuffle join.
    """
    lookup_df = materialize(keys)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_KEYS else lookup_df
    )


def having_keys(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose `document_key` is in the `key` column of `keys` (semi join)."""
    lookup_df = prepare_lookup_keys(keys.select("key"))
    return docs_df.join(
        lookup_df, document_key(docs_df) == lookup_df["key"], "left_semi"
    )


def without_keys(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose `document_key` is not in the `key` column of `keys` (anti join)."""
    lookup_df = prepare_lookup_keys(keys.select("key"))
    return docs_df.join(
        lookup_df, document_key(docs_df) == lookup_df["key"], "left_anti"
    )


def assign_fold(folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of `doc_id` cast to string. A null id yields a null fold."""
    return crc32(col("doc_id").cast("string")) % folds
