"""Read raw input from the landing area, which jobs treat as immutable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.parsing import finite_or_null
from meterlake.session import apply_default_conf
from meterlake.sources import schemas, text_files
from meterlake.sources.csv_records import typed_records
from meterlake.sources.json_events import parse_events, with_event_time
from meterlake.storage.location import Location


class Landing:
    """Reads each feed from the table `<folder>/<feed>.parquet`, falling back to the text files in the folder.

    NaN and infinite values are returned as null.
    """

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = apply_default_conf(spark)
        self.folder = Location(spark, folder)

    def has_table(self, feed: str) -> bool:
        """Return whether a feed was delivered as a Parquet table rather than as text files."""
        return self._table(feed).exists()

    def usage_lines(self) -> DataFrame:
        """Return usage events as raw JSON text, one row per line."""
        if self.has_table("usage_lines"):
            return self._read("usage_lines", schemas.USAGE_LINES)
        return text_files.read_usage_lines(self.folder)

    def csv_lines(self) -> DataFrame:
        """Return snapshots as raw CSV text, one row per line."""
        if self.has_table("csv_lines"):
            return self._read("csv_lines", schemas.CSV_LINES)
        return text_files.read_csv_lines(self.folder)

    def usage_events(self) -> DataFrame:
        """Return typed but uncleaned usage events, with `event_ts` and `event_date` where the timestamp is valid."""
        if self.has_table("usage_events"):
            return with_event_time(
                self._read("usage_events", schemas.EVENT_FIELDS | schemas.EVENT_ARRIVAL)
            )
        return parse_events(self.usage_lines()).drop("line_text", "is_corrupt")

    def snapshots(self, source: schemas.Source) -> DataFrame:
        """Return all typed but uncleaned snapshots of a source, excluding malformed CSV records."""
        if self.has_table(source.name):
            return self._read(source.name, source.fields | schemas.SNAPSHOT_ARRIVAL)
        return (
            typed_records(self.csv_lines(), source)
            .filter("corrupt_record IS NULL")
            .drop("corrupt_record")
        )

    def _table(self, feed: str) -> Location:
        return self.folder / f"{feed}.parquet"

    def _read(self, feed: str, types: Mapping[str, str]) -> DataFrame:
        df = self.spark.read.schema(schemas.ddl(types)).parquet(self._table(feed).path)
        return df.withColumns(
            {
                column: finite_or_null(column)
                for column in types
                if types[column] == "double"
            }
        )
