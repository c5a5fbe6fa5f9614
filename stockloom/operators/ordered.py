"""Compute running aggregates over ordered groups that are too large for one task.

A window partitioned by feed would send all of a marketplace's rows through a single task. Instead,
rows are range-partitioned on the group and order columns into *slices* of roughly equal size, so a
large group spans many slices. The window runs within each slice, and the contribution of the
group's other slices comes from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, as_column
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding each row, or following it if ``backward``.

    ``fold`` is the window aggregate. ``summarize`` computes the same aggregate for a whole slice
    from the value and the sort key. ``finish`` merges the partial result from the row's own slice
    with the one from the other slices; either is null if it covers no rows.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    finish: Callable[[Column, Column], Column]
    backward: bool = False

    def over(
        self, value: Column, group_keys: Sequence[str], order: Sequence[Column]
    ) -> Column:
        """Aggregate ``value`` over the group's preceding rows in scan order."""
        order = [column.desc() for column in order] if self.backward else order
        window = Window.partitionBy(*group_keys).orderBy(*order)
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def count_before(condition: Column, start: int = 0) -> RunningAggregate:
    """Return ``start`` plus the number of preceding rows that satisfy the condition."""

    def merge_counts(in_slice: Column, cross_slice: Column) -> Column:
        return (
            F.coalesce(in_slice, F.lit(0)) + F.coalesce(cross_slice, F.lit(0)) + start
        )

    return RunningAggregate(
        condition.cast("long"), F.sum, lambda value, _: F.sum(value), merge_counts
    )


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return count_before(F.lit(True), start=1)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value over the preceding rows."""
    return RunningAggregate(
        as_column(value), F.max, lambda value, _: F.max(value), F.greatest
    )


def last_non_null_before(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return _nearest_non_null(as_column(value), F.max_by, backward=False)


def first_non_null_after(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return _nearest_non_null(as_column(value), F.min_by, backward=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=lambda value: F.last(value, ignorenulls=True),
        summarize=lambda value, order: agg_func(
            value, F.when(value.isNotNull(), order)
        ),
        finish=F.coalesce,
        backward=backward,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range-partitioned into slices, reusable across multiple scans."""

    sliced: DataFrame
    groups: Sequence[str]
    order: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Range-partition ``df``. The order is ascending with nulls first and must have no ties."""
        columns = [as_column(column) for column in order]
        sliced = df.repartitionByRange(*group_keys, *columns)
        # Range bounds are sampled, so materialize to keep them stable across readers and retries.
        return cls(
            materialize(sliced.withColumn(_SLICE, F.spark_partition_id())),
            group_keys,
            columns,
        )

    def scan(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add one column for each running aggregate."""
        slice_keys = [*self.groups, _SLICE]
        # One slice per task. Hash partitioning would put several slices of a large group together.
        num_partitions = shuffle_partitions(self.sliced.sparkSession)
        in_slice = self.sliced.repartitionById(num_partitions, _SLICE).withColumns(
            {
                name: agg.over(agg.value, slice_keys, self.order)
                for name, agg in columns.items()
            }
        )
        # Only a slice's first and last group can span other slices, so the broadcast has at most
        # two rows per shuffle partition, regardless of data size.
        cross_slice = F.broadcast(self._from_other_slices(columns))
        joined = in_slice.join(
            cross_slice, F.struct(*slice_keys) == F.col("_piece"), "left"
        )
        merged = joined.withColumns(
            {
                name: agg.finish(F.col(name), F.col("_far")[name])
                for name, agg in columns.items()
            }
        )
        return replace(self, sliced=merged.drop("_piece", "_far"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for subsequent scans."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def _from_other_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        order = F.struct(*self.order)
        summaries = self.sliced.groupBy(*self.groups, _SLICE).agg(
            *(
                agg.summarize(agg.value, order).alias(name)
                for name, agg in columns.items()
            )
        )
        cross_slice_columns = (
            agg.over(F.col(name), self.groups, [F.col(_SLICE)]).alias(name)
            for name, agg in columns.items()
        )
        group_slices = summaries.select(
            F.struct(*self.groups, _SLICE).alias("_piece"),
            F.struct(*cross_slice_columns).alias("_far"),
            F.count("*").over(Window.partitionBy(*self.groups)).alias("_pieces"),
        )
        return group_slices.where(F.col("_pieces") > 1).drop("_pieces")


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over ordered groups in a single scan."""
    return OrderedGroups.of(df, group_keys, order).scan(**columns).rows()
