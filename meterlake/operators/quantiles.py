"""Exact quantiles for groups of any size.

Spark's `percentile` buffers all distinct values of a group in one task's memory. This module first aggregates rows into
a histogram of distinct values and measures its size. If a group exceeds the per-task limit, its range is split into
bins, and only the bins containing a target rank are split again, until each holds a single value. Each iteration costs
one scan and a pre-aggregated count, and narrows the range by a factor of several thousand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    expr,
    floor,
    lag,
    lit,
    percentile,
    when,
)

from meterlake.functions import ColumnOrName, as_column
from meterlake.functions.measures import alias_columns
from meterlake.operators.joins import join_on
from meterlake.storage.scratch import materialize

VALUES_PER_TASK = 500_000
_BINS = 8192


@dataclass(frozen=True)
class Histogram:
    """Per-group histogram with key columns, `value` and a positive `weight`. Each group has at most `widest` rows."""

    rows: DataFrame
    keys: tuple[str, ...]
    widest: int
    values_per_task: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value: ColumnOrName,
        weight: ColumnOrName | None = None,
        values_per_task: int = VALUES_PER_TASK,
    ) -> Histogram:
        """Build an optionally weighted histogram of each group's non-null values. Null is a valid group key."""
        histogram_df = materialize(
            df.select(
                *keys,
                *alias_columns(
                    value=as_column(value),
                    weight=lit(1) if weight is None else as_column(weight),
                ),
            )
            .filter("value IS NOT NULL")
            .groupBy(*keys, "value")
            .agg(F.sum("weight").alias("weight"))
        )
        max_group_size = (
            histogram_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return cls(histogram_df, tuple(keys), max_group_size or 0, values_per_task)

    @property
    def fits_a_task(self) -> bool:
        """Whether every group is small enough to be sorted in one task."""
        return self.widest <= self.values_per_task

    @property
    def pieces_per_cut(self) -> int:
        return min(_BINS, self.values_per_task)

    def derive(self, df: DataFrame) -> Histogram:
        """Return a copy backed by `df`, which must come from transforming this histogram's values or filtering its rows."""
        return replace(self, rows=df.select(*self.keys, "value", "weight"))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's `total` count and the named quantiles, using linear interpolation."""
        df = self.rows
        if not self.fits_a_task:
            positions = [
                (col("total") - 1) * probability
                for probability in probabilities.values()
            ]
            df = self._narrowed([*map(floor, positions), *map(ceil, positions)])
        percentiles = percentile("value", list(probabilities.values()), col("weight"))
        quantiles = [percentiles[i].alias(name) for i, name in enumerate(probabilities)]
        return df.groupBy(*self.keys).agg(F.sum("weight").alias("total"), *quantiles)

    def values_at(self, ranks: Mapping[str, Column]) -> DataFrame:
        """Return each group's `total` weight and, for each rank, the smallest value whose cumulative weight exceeds it.

        A rank is an expression over `total` and the group keys. When the weights are counts, rank 0 is the minimum.
        """
        df = self.rows if self.fits_a_task else self._narrowed(list(ranks.values()))
        cumulative_weight = col("running")
        value = col("value")
        rank_values = [
            F.min(when(cumulative_weight > rank, value)).alias(name)
            for name, rank in ranks.items()
        ]
        return (
            self._accumulated(df)
            .groupBy(*self.keys)
            .agg(F.max("total").alias("total"), *rank_values)
        )

    def whole_bins(self) -> DataFrame:
        """Return one bin per group: `size` distinct values from `value` to `top`, their `weight` and weighted sum `amount`."""
        return self.rows.groupBy(*self.keys).agg(*_bin_summary())

    def cut(self, bins: DataFrame) -> DataFrame:
        """Split each bin into about `pieces` sub-bins, or one per value if it has fewer. `pieces = 0` leaves it unchanged."""
        bins_to_split = bins.filter("pieces > 0").selectExpr(
            *self.keys, "value AS low", "top AS high", "size", "pieces"
        )
        # The maximum always gets its own bin, so every split makes progress. Halving avoids overflow in the differences.
        sub_bin_id = expr(
            """CASE WHEN size <= pieces THEN value WHEN value = high THEN -1
            ELSE floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * pieces) END"""
        )
        sub_bins = (
            join_on(self.rows, bins_to_split, self.keys)
            .filter("value BETWEEN low AND high")
            .groupBy(*self.keys, "low", sub_bin_id.alias("piece"))
            .agg(*_bin_summary())
        )
        return (
            bins.filter("pieces = 0")
            .drop("pieces")
            .unionByName(sub_bins.drop("low", "piece"))
        )

    def _accumulated(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy("value")
        weight_sum = F.sum("weight")
        return df.withColumns(
            {
                "running": weight_sum.over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "total": weight_sum.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )

    def _narrowed(self, ranks: Sequence[Column]) -> DataFrame:
        """Compress the histogram to one row per bin, preserving the exact values at the given ranks."""
        window = Window.partitionBy(*self.keys).orderBy("value")
        preceding_weight = lag("running", default=0).over(window)
        contains_rank = exists(
            array(*ranks),
            lambda rank: (col("before") <= rank) & (rank < col("running")),
        )
        num_splits = (
            when(contains_rank & expr("value < top"), self.pieces_per_cut)
            .otherwise(0)
            .alias("pieces")
        )

        bins = self.whole_bins()
        while True:
            bins = materialize(
                self._accumulated(bins)
                .withColumn("before", preceding_weight)
                .select(*bins.columns, num_splits)
            )
            if bins.filter("pieces > 0").isEmpty():
                return bins.select(*self.keys, "value", "weight")
            bins = self.cut(bins)


def _bin_summary() -> list[Column]:
    weighted_sum = F.sum(col("value") * col("weight"))
    return alias_columns(
        value=F.min("value"),
        top=F.max("value"),
        weight=F.sum("weight"),
        size=count("*"),
        amount=weighted_sum,
    )
