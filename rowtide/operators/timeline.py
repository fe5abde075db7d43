"""Ordered window functions that stay parallel when one key holds a third of the rows.

A plain window sorts each key in a single task. A :class:`Timeline` cuts the rows of hot keys into
slices of consecutive positions and runs the window per slice. One summary row per slice then
carries counts, maxima and neighbours across the cuts, so the result is exactly that of the plain
window. The rows are still shuffled only once, and without hot keys the plan is the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.sql import quote_identifier, struct_of
from rowtide.operators.skew import profile_skew

MAX_BROADCAST_SLICES = 200_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function, split into the parts that compute it slice by slice."""

    within: Callable[[WindowSpec], Column]
    """The answer from the rows of the row's own slice."""
    summary: Callable[[Column], Column]
    """An aggregate of a whole slice, given the rows' position."""
    across: Callable[[Column, WindowSpec], Column]
    """What the summaries of a key's slices contribute to one of them."""
    combine: Callable[[Column, Column], Column]
    """The answer from ``within`` and ``across``; the latter is null for a key that is not cut."""


def last_before(value: Column) -> WindowFunction:
    """The latest ``value`` that is not null among the key's earlier rows."""
    return WindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def previous_row(*columns: str) -> WindowFunction:
    """A struct of the columns of the key's previous row; null on its first."""
    return last_before(struct_of(columns))


def next_row(*columns: str) -> WindowFunction:
    """A struct of the columns of the key's next row; null on its last."""
    value = struct_of(columns)
    return WindowFunction(
        within=lambda window: lead(value).over(window),
        summary=lambda position: min_by(value, position),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def max_before(value: Column) -> WindowFunction:
    """The highest ``value`` among the key's earlier rows."""
    return WindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda position: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def running_sum(value: Column) -> WindowFunction:
    """The sum of ``value``, nulls counting 0, over the key's rows up to and including this one."""
    addend = coalesce(value, lit(0))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    return WindowFunction(
        within=lambda window: F.sum(addend).over(window.rowsBetween(*so_far)),
        summary=lambda position: F.sum(addend),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda within, across: within + coalesce(across, lit(0)),
    )


def key_sum(value: Column) -> WindowFunction:
    """The sum of ``value`` over all of the key's rows."""
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*whole)),
        summary=lambda position: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(window.rowsBetween(*whole)),
        combine=lambda within, across: coalesce(across, within),
    )


def row_number() -> WindowFunction:
    """The row's place among its key's rows, from 1, as a 64-bit number."""
    return running_sum(lit(1))


class SkewAwareWindow:
    """The rows of each key, in ascending order of integer columns, nulls first.

    Creating one scans the key and order columns of ``rows`` to find hot keys. It can then annotate
    ``rows`` or anything derived from them that still has those columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._profile = profile_skew(rows, keys, order)

    def annotate(
        self, rows: DataFrame, copies: bool = False, **measures: WindowFunction
    ) -> DataFrame:
        """Add one column per measure. No two different rows of a key may tie in the order.

        With ``copies``, repeated rows count once. They are dropped after the window's own shuffle,
        unless one position has so many that they must be thinned out before it.
        """
        if copies and self._profile.has_hot_position:
            rows, copies = rows.distinct(), False

        def gathered(some: DataFrame, groups: Sequence[str]) -> DataFrame:
            return some.repartition(*groups).distinct() if copies else some

        if not self._profile.hot_hashes:
            return self._within(gathered(rows, self._keys), self._keys, measures)
        slice_number, _ = _slice_index_sql(self._profile.cuts)
        sliced = rows.withColumn(
            "_slice", expr(f"if({self._profile.is_hot}, {slice_number}, 0)")
        )
        slices = [*self._keys, "_slice"]
        local = self._within(gathered(sliced, slices), slices, measures)
        hot_rows = sliced.where(self._profile.is_hot)
        if copies:
            # Unlike ``distinct``, this leaves the columns that no measure needs unread.
            hot_rows = hot_rows.repartition(*slices).dropDuplicates(
                [*slices, *self._order]
            )
        carried = self._across(hot_rows, measures)
        answers = {
            name: measure.combine(col(name), col("_across")[name])
            for name, measure in measures.items()
        }
        return (
            local.join(
                carried, struct_of([*self._keys, "_slice"]) == col("_slice_id"), "left"
            )
            .withColumns(answers)
            .drop("_slice", "_slice_id", "_across")
        )

    def _within(
        self,
        rows: DataFrame,
        groups: Sequence[str],
        measures: Mapping[str, WindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*groups).orderBy(*self._order)
        return rows.withColumns(
            {name: each.within(window) for name, each in measures.items()}
        )

    def _across(
        self, hot_rows: DataFrame, measures: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """One row per slice of a hot key, with what the key's other slices contribute."""
        position = struct_of(self._order)
        summaries = hot_rows.groupBy(*self._keys, "_slice").agg(
            *(
                measure.summary(position).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        across = (
            each.across(col(name), window).alias(name)
            for name, each in measures.items()
        )
        carried = summaries.select(
            struct_of([*self._keys, "_slice"]).alias("_slice_id"),
            struct(*across).alias("_across"),
        )
        _, slices_per_key = _slice_index_sql(self._profile.cuts)
        at_most = len(self._profile.hot_hashes) * slices_per_key
        return broadcast(carried) if at_most <= MAX_BROADCAST_SLICES else carried


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_index_sql(cuts_by_column: Mapping[str, list[int]]) -> tuple[str, int]:
    """SQL for a number that never falls as the columns rise, and how many values it can take.

    A binary search places the first column among its cuts. A value common enough to be a cut may
    be very common, so its rows are divided further by the remaining columns.
    """
    number, count = "0L", 1
    for column, values in reversed(cuts_by_column.items()):
        if not values:
            continue
        cuts = f"array({', '.join(f'{value}L' for value in values)})"
        steps = ", ".join(
            str(2**bit) for bit in reversed(range(len(values).bit_length()))
        )
        number = f"""aggregate(
            array({steps}), 0,
            (passed, step) -> if(get({cuts}, passed + step - 1) < {quote_identifier(column)},
                                 passed + step, passed),
            passed -> passed * {count + 1}L
                      + if(get({cuts}, passed) = {quote_identifier(column)}, 1 + {number}, 0))"""
        count = len(values) * (count + 1) + 1
    return number, count
