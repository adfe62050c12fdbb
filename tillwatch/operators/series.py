"""Build cleaned series from raw readings: levels and changes, with stalls and outliers masked.

A series is one container of one device, ordered by date and then station, nulls last.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_from_unix_date,
    lit,
    when,
    xxhash64,
)

from tillwatch.fleet import (
    BURN_RATE_DAYS,
    CONTAINERS,
    READING_KEY,
    SERIES_KEY,
    Container,
    names,
)
from tillwatch.operators import segments
from tillwatch.operators.groups import (
    POSITION,
    SLICE,
    AggregateSpecs,
    OrderedGroups,
    GroupStep,
    SlicedGroups,
    SingleTaskGroups,
    sort_into_slices,
    detect_skewed_groups,
)
from tillwatch.operators.history import (
    filter_dated_readings,
    fill_missing_notes,
    first_readings,
)
from tillwatch.operators.levels import LEVEL_COLUMNS
from tillwatch.operators.rows import named_sql
from tillwatch.operators.segments import OutlierRule
from tillwatch.session import MAX_GROUP_ROWS, configure_scan_splits, estimate_task_count

CHANGE_COLUMNS = ("previous_date", "level_diff", "level_diff_clean", "pct_diff_clean")
STANDARD_OUTLIER_RULE = OutlierRule()


class LevelSeries:
    """Level series built from a reading history with a single shuffle of the wide rows by device.

    ``history`` has the reading key and the container columns. If it also has a ``row_id``, it may
    contain duplicate keys, and the row with the lowest ``row_id`` is kept. ``carried`` columns are
    passed through from each reading to its levels. ``by_range`` range-partitions by device id, so
    that sorting by device needs no shuffle.
    """

    def __init__(
        self,
        history: DataFrame,
        containers: Sequence[Container] = CONTAINERS,
        outlier_rule: OutlierRule = STANDARD_OUTLIER_RULE,
        burn_rate_days: int = BURN_RATE_DAYS,
        carried: Sequence[str] = (),
        by_range: bool = False,
    ):
        self.containers = tuple(containers)
        self.outlier_rule = outlier_rule
        self.burn_rate_days = burn_rate_days
        self.carried = tuple(carried)
        self.by_range = by_range
        row_id = "row_id" if "row_id" in history.columns else "0L AS row_id"
        self.history = history.selectExpr(
            row_id, *READING_KEY, *names(containers), *carried
        )

    @cached_property
    def _overview(self) -> Row:
        """The latest date, maximum rows per device and total row count, from one scan of two columns."""
        by_device = self.history.groupBy(xxhash64("device"))
        stats = by_device.agg(
            F.max("reading_date").alias("day"), count("*").alias("size")
        )
        max_date = "unix_date(max(day)) AS newest"
        return stats.selectExpr(
            max_date,
            "coalesce(max(size), 0) AS largest",
            "coalesce(sum(size), 0) AS total",
        ).first()

    @property
    def max_levels(self) -> int:
        """An upper bound on the number of levels: one per reading and container."""
        return self._overview.total * len(self.containers)

    @cached_property
    def crowded(self) -> Column | None:
        """A predicate matching skewed devices (too many rows for one task), or None if there are none."""
        if self._overview.largest <= MAX_GROUP_ROWS.get(self.history.sparkSession):
            return None
        return detect_skewed_groups(self.history, ["device"])

    @property
    def latest_date(self) -> Column:
        """The latest reading date across the fleet, regardless of that reading's values."""
        return date_from_unix_date(lit(self._overview.newest).cast("int"))

    @cached_property
    def _machines(self) -> list[DataFrame]:
        """The collected readings of non-skewed devices, followed by the slices of any skewed devices."""
        is_unskewed = lit(True) if self.crowded is None else ~self.crowded
        dfs = [self._by_machine(is_unskewed).withColumn(SLICE, lit(0))]
        if self.crowded is not None:
            skewed_readings = first_readings(self.history.filter(self.crowded))
            slices = sort_into_slices(
                skewed_readings, ["device", "reading_date", "station"]
            )
            dfs.append(slices.repartition(SLICE))
        return [
            segments.collect_readings_by_slice(
                fill_missing_notes(df), self.containers, self.carried
            )
            for df in dfs
        ]

    def _by_machine(self, is_unskewed: Column) -> DataFrame:
        """Return the readings of non-skewed devices, partitioned by device."""
        configure_scan_splits(self.history.sparkSession, self._overview.total)
        readings = self.history.filter(is_unskewed)
        num_partitions = estimate_task_count(self.history.sparkSession, self.max_levels)
        if self.by_range:
            return readings.repartitionByRange(num_partitions, asc_nulls_last("device"))
        return readings.repartition(num_partitions, "device")

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Cache the shuffled, collected readings for all queries planned and run in this context.

        Unlike a checkpoint, a cache preserves the partitioning information for the planner. Blocks
        on a lost executor are recomputed.
        """
        try:
            for df in self._machines:
                df.persist().write.format("noop").mode("overwrite").save()
            yield
        finally:
            for df in self._machines:
                df.unpersist()

    def changes(self) -> DataFrame:
        """Return one row per valid level with its change from the previous one, regardless of date gaps."""
        return self.apply(lambda df, _: df.select(*LEVEL_COLUMNS, *CHANGE_COLUMNS))

    def apply(self, step: GroupStep) -> DataFrame:
        """Apply ``step`` to the changes and their series groups, reusing the existing partitioning.

        Its input also has ``previous_level``, ``is_vault``, ``capacity``, ``exhausted_at`` and ``LAST_DATE``.
        """

        def apply_step(segments_df: DataFrame, groups: OrderedGroups) -> DataFrame:
            changes = segments.explode_segments(
                segments_df, self.outlier_rule, self.carried
            )
            return step(changes, groups).drop(SLICE, POSITION, segments.LAST_DATE)

        unsliced_df, *sliced_dfs = (
            segments.build_segments(df, self.containers) for df in self._machines
        )
        results = [
            apply_step(
                segments.as_unsliced_series(unsliced_df),
                SingleTaskGroups(SERIES_KEY, [POSITION]),
            )
        ]
        results += [
            apply_step(segments.link_segments(df), SlicedGroups(SERIES_KEY))
            for df in sliced_dfs
        ]
        return reduce(DataFrame.unionByName, results)


class PartitionedSeries(LevelSeries):
    """Level series built from readings already partitioned by device, which avoids the shuffle.

    Devices with additional readings in ``unpartitioned`` are treated as skewed.
    """

    def __init__(
        self,
        partitioned: DataFrame,
        unpartitioned: DataFrame | None,
        containers: Sequence[Container],
        burn_rate_days: int,
    ):
        history = (
            partitioned
            if unpartitioned is None
            else partitioned.unionByName(unpartitioned)
        )
        super().__init__(history, containers, burn_rate_days=burn_rate_days)
        self._partitioned = partitioned
        self._apart = unpartitioned

    @cached_property
    def crowded(self) -> Column | None:
        has_unpartitioned = (
            None
            if self._apart is None
            else detect_skewed_groups(self._apart, ["device"], max_rows=0)
        )
        conditions = [
            condition
            for condition in (super().crowded, has_unpartitioned)
            if condition is not None
        ]
        return reduce(operator.or_, conditions) if conditions else None

    def _by_machine(self, is_unskewed: Column) -> DataFrame:
        return self._partitioned.filter(is_unskewed)


def mask_low_outliers(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = SERIES_KEY,
    rule: OutlierRule = STANDARD_OUTLIER_RULE,
) -> DataFrame:
    """Apply the outlier rule to an arbitrary column, setting each group's low outliers to null."""
    stat_exprs = {"_mean": f"avg({column})", "_deviation": f"stddev_samp({column})"}
    value, mean, stddev = map(col, [column, *stat_exprs])
    is_outlier = (stddev > rule.min_deviation) & (
        value < mean - rule.deviations * stddev
    )
    masked = when(is_outlier, None).otherwise(value)
    return (
        SlicedGroups(keys)
        .totals(df, stat_exprs)
        .withColumn(column, masked)
        .drop(*stat_exprs)
    )


def date_window_expr(function_call: str, frame: str = "") -> str:
    """Return SQL for a window function partitioned by series and ordered by date."""
    return f"{function_call} OVER (PARTITION BY device, container ORDER BY reading_date {frame})"


def aggregate_daily_levels(
    changes: DataFrame,
    groups: OrderedGroups,
    agg_specs: AggregateSpecs,
    window_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute the minimum ``level``, the ``next_read`` date and ``window_exprs`` per series and date.

    Each window (see ``date_window_expr``) uses the same function as its entry in ``agg_specs``, so the
    result is the same whether or not a date's rows were pre-aggregated. Only skewed series are
    pre-aggregated, which bounds their windows by the number of dates. The last row per date is kept.
    """
    df = groups.condensed(
        filter_dated_readings(changes),
        "reading_date",
        {"level": ("min", "level"), **agg_specs},
    )
    exprs = {
        "level": date_window_expr("min(level)", "RANGE CURRENT ROW"),
        "next_read": date_window_expr("lead(reading_date)"),
        **window_exprs,
    }
    return df.select(*SERIES_KEY, "reading_date", *named_sql(exprs)).filter(
        "NOT next_read <=> reading_date"
    )


def latest_snapshot(df: DataFrame, anchor: Column) -> DataFrame:
    """Filter to ``anchor``, the fleet's latest date. Devices with no reading that day are omitted."""
    return df.filter(col("reading_date") == anchor)


def filter_consumption(changes: DataFrame) -> DataFrame:
    """Keep consumption changes (not refills) with a non-null device and date, and add ``used``."""
    return changes.filter(
        "device IS NOT NULL AND reading_date IS NOT NULL AND level_diff_clean <= 0"
    ).withColumn("used", F.abs("level_diff_clean"))


def daily_use(changes: DataFrame) -> DataFrame:
    """Return consumption measured over exactly one day, with at most one row per series and date."""
    return filter_consumption(changes).filter(
        "datediff(reading_date, previous_date) = 1"
    )


def sort_series(df: DataFrame) -> DataFrame:
    """Sort long-format rows by device, container and date, nulls last."""
    return df.orderBy(*map(asc_nulls_last, ["device", "container", "reading_date"]))
