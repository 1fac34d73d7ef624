"""Serving tables optimized for lookups and upserted by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.dates import format_date
from meterlake.operators.joins import anti_join
from meterlake.storage.scratch import cached
from meterlake.storage.table import Table, TableSpec


@dataclass(frozen=True)
class ServingTableSpec(TableSpec):
    """Spec for a table whose key starts with the lookup column, followed by the date column used for range queries."""

    def __post_init__(self) -> None:
        lookup_column, date_column, *other_keys = self.key
        object.__setattr__(self, "partition", date_column)
        object.__setattr__(self, "sorted_by", (lookup_column, *other_keys))


class ServingTable(Table):
    """A table partitioned by day and sorted by key within files.

    Lookups prune partitions by date range, and Parquet statistics limit the scan to a few pages of each. Updates
    rewrite only the affected partitions and are idempotent.
    """

    def lookup(
        self, lookup_value: str | None, start_date: date | str, end_date: date | str
    ) -> DataFrame:
        """Return the rows matching `lookup_value` between two dates, inclusive."""
        days = [
            day
            for day in self.stored_dates()
            if day and str(start_date) <= day <= str(end_date)
        ]
        return self.read(days).filter(col(self.spec.key[0]).eqNullSafe(lookup_value))

    def upsert(self, df: DataFrame) -> int:
        """Insert rows with new keys and replace rows with existing keys. Return the number of input rows."""
        return self.replace_groups(df, self.spec.key)

    def replace_groups(self, df: DataFrame, group_key: Sequence[str]) -> int:
        """Replace all rows of each group present in `df`. `group_key` must be a prefix of the table key."""
        if len(group_key) < 2 or tuple(group_key) != self.spec.key[: len(group_key)]:
            raise ValueError(
                f"a group of {self.spec.name} must start with {self.spec.key[:2]} and follow its key"
            )
        if not self.exists():
            return self.overwrite(df)
        with cached(self._stamped(df)) as updates_df:
            rows_per_day = dict(
                updates_df.groupBy(format_date(self._partition)).count().collect()
            )
            if rows_per_day:
                self._replace(
                    anti_join(
                        self.read(rows_per_day), updates_df, group_key
                    ).unionByName(updates_df),
                    set(),
                )
        return sum(rows_per_day.values())
