"""Skew-tolerant window calculations that stay exact and parallel for any group size.

A window processes each group in a single task. That is the cheapest plan for regular groups, but a
hot key, such as the null device id, may hold a large share of all rows. ``detect_skewed_groups``
counts rows per group, and ``apply_over_groups`` runs the same calculation on two paths: plain
windows for regular groups, and for skewed ones, windows over small slices whose results are carried
forward from each slice to the next.

Values and aggregates are SQL expressions. Output column names must not already exist in the input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, monotonically_increasing_id

from tillwatch.operators.rows import (
    broadcast_if_small,
    join_null_safe,
    named_sql,
    with_sql,
)
from tillwatch.session import MAX_GROUP_ROWS, checkpoint

SLICE = "_slice"
POSITION = "_position"

# Keep slices small so there are enough of them to distribute evenly across tasks.
SLICE_ROWS = 2048

# Above this many skewed groups, all groups use the sliced path.
MAX_LISTED_GROUPS = 1000

# Output name -> (aggregate function, argument). The function must support re-aggregating its results.
AggregateSpecs = Mapping[str, tuple[str, str]]


class OrderedGroups(Protocol):
    """Window and aggregate operations over the ordered groups of a DataFrame."""

    def previous(self, df: DataFrame, name: str, value: str) -> DataFrame:
        """Add the last non-null ``value`` from the group's preceding rows."""

    def running_sum(self, df: DataFrame, name: str, value: str) -> DataFrame:
        """Add the running sum of ``value``, including the current row. ``value`` must not be null."""

    def totals(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        """Add each named aggregate, computed over the row's entire group."""

    def condensed(self, df: DataFrame, by: str, agg_specs: AggregateSpecs) -> DataFrame:
        """Select the keys, ``by`` and aggregate inputs, pre-aggregating per ``by`` only if a group may be skewed."""


@dataclass(frozen=True)
class SingleTaskGroups(OrderedGroups):
    """Groups that each fit in one task, ordered ascending with nulls last."""

    keys: Sequence[str]
    order: Sequence[str]

    def previous(self, df: DataFrame, name: str, value: str) -> DataFrame:
        return with_sql(
            df, {name: f"last({value}, true) {self._rows_through('1 PRECEDING')}"}
        )

    def running_sum(self, df: DataFrame, name: str, value: str) -> DataFrame:
        return with_sql(df, {name: f"sum({value}) {self._rows_through('CURRENT ROW')}"})

    def totals(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        window_sql = f"OVER (PARTITION BY {', '.join(self.keys)})"
        return with_sql(
            df, {name: f"{expr} {window_sql}" for name, expr in aggregates.items()}
        )

    def condensed(self, df: DataFrame, by: str, agg_specs: AggregateSpecs) -> DataFrame:
        return df.select(
            *self.keys,
            by,
            *named_sql({name: value for name, (_, value) in agg_specs.items()}),
        )

    def _rows_through(self, end: str) -> str:
        order = ", ".join(f"{name} NULLS LAST" for name in self.order)
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order} {frame})"


@dataclass(frozen=True)
class SlicedGroups(OrderedGroups):
    """Groups of any size, split into slices of consecutive rows.

    ``SLICE`` orders the slices within a group, and ``POSITION`` orders the rows within a slice.
    The input is read more than once, so slice assignments must come from a checkpoint.
    A task only processes whole slices of a group, or a bounded number of slice summaries.
    """

    keys: Sequence[str]

    def previous(self, df: DataFrame, name: str, value: str) -> DataFrame:
        carried = self._across_slices(
            df,
            f"max_by({value}, IF(({value}) IS NULL, NULL, {POSITION}))",
            lambda summaries, groups: groups.previous(summaries, "_before", "_summary"),
        )
        partials = self._within_slices.previous(df, name, value)
        return self._combine(partials, carried, name, f"coalesce({name}, _carried)")

    def running_sum(self, df: DataFrame, name: str, value: str) -> DataFrame:
        def sum_preceding_slices(
            summaries: DataFrame, groups: OrderedGroups
        ) -> DataFrame:
            cumulative = groups.running_sum(summaries, "_through", "_summary")
            return with_sql(cumulative, {"_before": "_through - _summary"})

        carried = self._across_slices(df, f"sum({value})", sum_preceding_slices)
        partials = self._within_slices.running_sum(df, name, value)
        error_sql = (
            "raise_error('the slices of a group changed while it was being summed')"
        )
        return self._combine(
            partials, carried, name, f"{name} + coalesce(_carried, {error_sql})"
        )

    def totals(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(*named_sql(aggregates))
        return join_null_safe(df, broadcast_if_small(totals), self.keys, "left")

    def condensed(self, df: DataFrame, by: str, agg_specs: AggregateSpecs) -> DataFrame:
        agg_exprs = {
            name: f"{function}({value})"
            for name, (function, value) in agg_specs.items()
        }
        return df.groupBy(*self.keys, by).agg(*named_sql(agg_exprs))

    @property
    def _within_slices(self) -> SingleTaskGroups:
        return SingleTaskGroups([*self.keys, SLICE], [POSITION])

    def _across_slices(
        self, df: DataFrame, summary: str, carry_forward: GroupStep
    ) -> DataFrame:
        """Compute each slice's carry-in value; ``carry_forward`` derives ``_before`` from ``_summary``."""
        summaries = df.groupBy(*self.keys, SLICE).agg(F.expr(f"{summary} AS _summary"))
        carried = apply_over_summaries(summaries, self.keys, carry_forward)
        return carried.selectExpr(*self.keys, SLICE, "_before AS _carried")

    def _combine(
        self, partials: DataFrame, carried: DataFrame, name: str, value: str
    ) -> DataFrame:
        joined = join_null_safe(
            partials, broadcast_if_small(carried), [*self.keys, SLICE], "left"
        )
        return with_sql(joined, {name: value}).drop("_carried")


GroupStep = Callable[[DataFrame, OrderedGroups], DataFrame]


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Column | None:
    """Return a predicate matching rows in groups too large for one task, or None if there are none.

    Rows are counted by key hash. A collision can only send a small group down the skewed path,
    which gives the same result.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = df.groupBy(F.expr(key_hash)).count()
    skewed = group_sizes.filter(
        f"count > {MAX_GROUP_ROWS.get(df.sparkSession) if max_rows is None else max_rows}"
    )
    hot_keys = skewed.take(MAX_LISTED_GROUPS + 1)
    if not hot_keys:
        return None
    if len(hot_keys) > MAX_LISTED_GROUPS:
        return lit(True)
    return F.expr(f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})")


def route(
    df: DataFrame,
    is_skewed: Column | None,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform regular and skewed groups separately, then union the results."""
    if is_skewed is None:
        return transform_regular(df)
    return transform_regular(df.filter(~is_skewed)).unionByName(
        transform_skewed(df.filter(is_skewed))
    )


def apply_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: GroupStep,
    is_skewed: Column | None,
) -> DataFrame:
    """Apply ``transform`` to the groups of ``df``, each sorted by ``order``, ascending with nulls last.

    ``is_skewed`` is the predicate returned by ``detect_skewed_groups``.
    """

    def apply_sliced(rows: DataFrame) -> DataFrame:
        slices = sort_into_slices(rows, [*keys, *order])
        return transform(slices, SlicedGroups(keys)).drop(SLICE, POSITION)

    return route(
        df,
        is_skewed,
        lambda rows: transform(rows, SingleTaskGroups(keys, order)),
        apply_sliced,
    )


def apply_over_summaries(
    summaries: DataFrame, keys: Sequence[str], transform: GroupStep
) -> DataFrame:
    """Apply ``transform`` in slice order to a DataFrame with one row per group and ``SLICE``.

    If the summaries are themselves skewed, they are sliced recursively.
    """
    summaries = checkpoint(summaries)
    if detect_skewed_groups(summaries, keys) is None:
        return transform(summaries, SingleTaskGroups(keys, [SLICE]))
    resliced = with_sql(
        summaries, {POSITION: SLICE, SLICE: f"{SLICE} DIV {SLICE_ROWS}"}
    )
    return with_sql(transform(resliced, SlicedGroups(keys)), {SLICE: POSITION}).drop(
        POSITION
    )


def sort_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Run a distributed sort and assign consecutive rows to slices.

    Range partition boundaries vary between evaluations, so a checkpoint keeps positions stable.
    """
    sorted_df = df.orderBy(*map(asc_nulls_last, order))
    numbered = checkpoint(sorted_df.withColumn(POSITION, monotonically_increasing_id()))
    slice_size = min(SLICE_ROWS, MAX_GROUP_ROWS.get(df.sparkSession))
    return with_sql(numbered, {SLICE: f"{POSITION} DIV {slice_size}"})
