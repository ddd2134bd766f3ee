"""Skew-aware row numbers and running aggregates for groups of any size, including an entire table.

Normal groups use a single window. Skewed groups are split into slices that run in separate tasks, and each
slice's result is combined with a carry-in aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
)

from rosterflow.functions.text import ColumnOrName, as_column
from rosterflow.operators.ordering import Descending, Order, sort_columns
from rosterflow.operators.skew import SkewPartitioner

# Maximum limit for a top-k query, in which a single task merges the results of all other tasks.
MAX_TOP_K = 1_000
# Each selection pass builds a histogram of at most 2**12 + 1 buckets.
_HISTOGRAM_BITS = 12


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` from a group's first row to the frame bound ``end``.

    ``combine`` merges the carry-in from other slices with the aggregate within the current slice.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    end: int
    combine: Callable[[Column, Column], Column]

    def over(self, rows: WindowSpec) -> Column:
        """Apply the aggregate over the window of a single slice or group."""
        return self.aggregate(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, self.end)
        )

    def carried(self, slice_total: str, window: WindowSpec) -> Column:
        """Compute a slice's carry-in from the per-slice totals of its group."""
        end = self.end if self.end == Window.unboundedFollowing else -1
        return self.aggregate(col(slice_total)).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(
        F.sum, as_column(value), Window.currentRow, lambda a, b: coalesce(a + b, a, b)
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> RunningAggregate:
    """Return the row count of the entire group."""
    return RunningAggregate(F.sum, lit(1), Window.unboundedFollowing, coalesce)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum up to and including the current row.

    To get the latest value, pass a struct whose first field is the sort column.
    """
    return RunningAggregate(F.max, as_column(value), Window.currentRow, greatest)


def group_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the entire group."""
    return RunningAggregate(
        F.max, as_column(value), Window.unboundedFollowing, coalesce
    )


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over all preceding rows, or null if there are none."""
    return RunningAggregate(F.max, as_column(value), -1, greatest)


class OrderedGroups:
    """Grouping keys and a sort order. Skew is detected once, on ``like``, and reused for similar DataFrames."""

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Order):
        self._keys = list(keys)
        self._order = order
        self._slicer = SkewPartitioner(like, keys, order)

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column for each running aggregate."""
        if not self._slicer.is_needed:
            group_window = Window.partitionBy(*self._keys).orderBy(
                *sort_columns(self._order)
            )
            return rows.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            )

        sliced = self._slicer.with_slice(rows, "_slice")
        carries = self._carries(sliced, aggregates)
        join_condition = [
            col(key).eqNullSafe(col(f"_of_{key}")) for key in (*self._keys, "_slice")
        ]
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(
            *sort_columns(self._order)
        )
        results = {
            name: agg.combine(col(f"_carry_{name}"), agg.over(slice_window))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: there is one carry-in row per slice, and the number of slices is bounded.
        joined = sliced.join(broadcast(carries), join_condition, "left")
        return joined.withColumns(results).drop("_slice", *carries.columns)

    def joined(self, rows: DataFrame, text: str, separator: str) -> DataFrame:
        """Return each group's row count as ``items`` and its ``text`` values, concatenated in order, as ``joined``.

        Slices are sorted and concatenated independently, then merged. The result is still a single value,
        which Spark limits to 2 GB.
        """
        agg_exprs = count("*").alias("items"), _ordered_listagg(
            text, separator, self._order
        ).alias("joined")
        if not self._slicer.is_needed:
            return rows.groupBy(*self._keys).agg(*agg_exprs)
        partial_aggs = (
            self._slicer.with_slice(rows, "_slice")
            .groupBy(*self._keys, "_slice")
            .agg(*agg_exprs)
        )
        merged_text = array_join(
            sort_array(collect_list(struct("_slice", "joined")))["joined"], separator
        )
        return partial_aggs.groupBy(*self._keys).agg(
            F.sum("items").alias("items"), merged_text.alias("joined")
        )

    def _carries(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_totals = (
            sliced.groupBy(*self._keys, "_slice")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .filter(col("_slice").isNotNull())
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        return slice_totals.select(
            *(col(key).alias(f"_of_{key}") for key in (*self._keys, "_slice")),
            *(
                agg.carried(name, window).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ),
        )


def _ordered_listagg(text: str, separator: str, order: Order) -> Column:
    """Build an ordered ``listagg``, which is only available in SQL. The separator is hex-encoded to avoid escaping."""
    order_by = ", ".join(
        f"`{name}` {'DESC' if isinstance(name, Descending) else 'ASC'} NULLS LAST"
        for name in order
    )
    return expr(
        f"listagg(`{text}`, CAST(X'{separator.encode().hex()}' AS STRING)) WITHIN GROUP (ORDER BY {order_by})"
    )


def with_running(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate. If ``keys`` is empty, the entire table is treated as one group."""
    return OrderedGroups(rows, keys, order).with_running(rows, **aggregates)


def top_n_rows(rows: DataFrame, order: Order, limit: int, place: str) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in the column ``place``. Supports limits of any size."""
    if limit > MAX_TOP_K:
        return with_running(rows, [], order, **{place: running_row_number()}).filter(
            col(place) <= limit
        )
    top_rows = rows.orderBy(*sort_columns(order)).limit(limit)
    return top_rows.withColumn(
        place, running_row_number().over(Window.orderBy(*sort_columns(order)))
    )


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """Return the n-th smallest value (1-based) of a bigint column whose values must be unique.

    Successive histograms narrow the search range, which avoids a full shuffle or sort.
    """
    if n > MAX_TOP_K:
        low, high = rows.agg(F.min(column), F.max(column)).first()
    while n > MAX_TOP_K:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        histogram = rows.groupBy(shiftright(column, shift)).agg(
            F.min(column), F.max(column), count("*")
        )
        for _, low, high, bucket_size in sorted(histogram.collect()):
            if n <= bucket_size:
                break
            n -= bucket_size
        rows = rows.filter(col(column).between(low, high))
    return rows.select(column).orderBy(column).take(n)[-1][0]
