"""Segments: contiguous parts of a series, each packed into one row to generate cleaned changes.

A segment row contains its adjacent levels and its statistics. The changes table, which has twelve
times as many rows as the history, therefore never needs to be shuffled, sorted or buffered in a
window. A non-skewed series is a single segment. A skewed series has one segment per slice, and
these exchange only their last level and four sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from tillwatch.fleet import (
    OUTLIER_DEVIATIONS,
    OUTLIER_MIN_DEVIATION,
    SERIES_KEY,
    Container,
    names,
)
from tillwatch.operators.groups import (
    POSITION,
    SLICE,
    OrderedGroups,
    apply_over_summaries,
)
from tillwatch.operators.levels import (
    is_stalled,
    pct_remaining,
    remaining_capacity,
    unpivot_containers,
    within_capacity,
)
from tillwatch.operators.rows import broadcast_if_small, join_null_safe

# Per-series statistics for the outlier rule. ``change_spread`` is the sum of squared deviations of
# the unstalled changes from their mean, which is numerically stable, unlike a raw sum of squares.
MOMENT_COLUMNS = ("changes", "unstalled_changes", "change_sum", "change_spread")

# Non-container columns of a reading that are passed through to its level rows.
READING_DETAIL_COLUMNS = ("reading_date", "station")

# The latest date with a valid level in the row's segment.
LAST_DATE = "_last_date"


@dataclass(frozen=True)
class OutlierRule:
    """Treat changes over ``deviations`` sample standard deviations below the series mean as outliers.

    The statistics cover the full history, including refills. A series whose standard deviation is
    at most ``min_deviation`` is considered stable and has no outliers.
    """

    min_deviation: float = OUTLIER_MIN_DEVIATION
    deviations: float = OUTLIER_DEVIATIONS

    def floor(self, count_col: str, unit: str) -> str:
        """Return SQL for the lower outlier threshold, or null. ``min_deviation`` is in ``unit``."""
        # Stalls included in ``count_col`` are pooled as a second group of changes, all zero.
        stall_weight = f"({count_col} - unstalled_changes) / {count_col} / greatest(unstalled_changes, 1)"
        sum_sq_dev = f"(change_spread + {stall_weight} * change_sum * change_sum)"
        stddev = f"nanvl(sqrt({sum_sq_dev} / ({count_col} - 1)), 0)"
        return f"""CASE WHEN {count_col} < 2 THEN NULL
                        WHEN {stddev} > {self.min_deviation}D * {unit}
                        THEN change_sum / {count_col} - {self.deviations}D * {stddev} END"""


def collect_readings_by_slice(
    readings: DataFrame,
    containers: Sequence[Container],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Collect the first reading of each key into ordered arrays, one row per device and ``SLICE``.

    ``passthrough_cols`` lists additional columns to keep. The caller must bound the slice size.
    """
    sort_fields = ", ".join(
        f"{name} IS NULL, {name}" for name in (*READING_DETAIL_COLUMNS, "row_id")
    )
    is_duplicate = "r.reading_date <=> rs[at - 1].reading_date AND r.station <=> rs[at - 1].station"
    keys = ["device", SLICE]
    value_cols = [*passthrough_cols, *names(containers)]
    # Build the struct first; inside the aggregate it would be interpreted field by field.
    return (
        readings.selectExpr(
            *keys, f"struct({sort_fields}, {', '.join(value_cols)}) AS r"
        )
        .groupBy(*keys)
        .agg(collect_list("r").alias("rs"))
        .selectExpr(*keys, "sort_array(rs) AS rs")
        .selectExpr(
            *keys, f"filter(rs, (r, at) -> at = 0 OR NOT ({is_duplicate})) AS rs"
        )
        .selectExpr(
            *keys, *(f"rs.{name}" for name in (*READING_DETAIL_COLUMNS, *value_cols))
        )
    )


def build_segments(
    collected_readings: DataFrame, containers: Sequence[Container]
) -> DataFrame:
    """Build one segment per container for each row of ``collect_readings_by_slice``.

    ``level_raw`` covers all readings. ``levels`` holds the valid levels and ``places`` the index
    of each one's source reading.
    """
    id_cols = [
        name for name in collected_readings.columns if name not in names(containers)
    ]
    remaining_levels = f"transform(level_raw, raw -> {remaining_capacity('raw')})"
    # The date array is never null. If ``places`` were nullable, Spark would infer a filter on it and
    # push that below these projections, re-evaluating all their higher-order functions.
    reading_count = "size(reading_date)"
    all_indices = f"sequence(0, {reading_count} - 1)"
    valid_indices = f"filter({all_indices}, at -> {within_capacity('oriented[at]')})"
    # Both IF conditions are only optimisations that skip no-op array traversals.
    return (
        unpivot_containers(collected_readings, containers, id_cols)
        .selectExpr("*", f"IF(is_vault, {remaining_levels}, level_raw) AS oriented")
        .selectExpr(
            "*", f"filter(oriented, level -> {within_capacity('level')}) AS levels"
        )
        .selectExpr(
            "*",
            f"IF(size(levels) = {reading_count}, {all_indices}, {valid_indices}) AS places",
        )
    )


def _with_moments(segments: DataFrame) -> DataFrame:
    change = f"IF({is_stalled('later', 'earlier')}, NULL, later - earlier)"
    changes = f"zip_with(levels, slice(levels, 2, size(levels)), (earlier, later) -> {change})"
    # Precompute the mean, because the lambda is interpreted for every element.
    add_sq_dev = (
        "(sum, change) -> sum + (change - change_mean) * (change - change_mean)"
    )
    return (
        segments.selectExpr("*", f"array_compact({changes}) AS unstalled")
        .selectExpr(
            "*",
            "greatest(size(levels) - 1, 0) AS changes",
            "size(unstalled) AS unstalled_changes",
            "try_element_at(levels, -1) - get(levels, 0) AS change_sum",
        )
        .selectExpr("*", "change_sum / greatest(unstalled_changes, 1) AS change_mean")
        .selectExpr("*", f"aggregate(unstalled, 0D, {add_sq_dev}) AS change_spread")
    )


def as_unsliced_series(segments: DataFrame) -> DataFrame:
    """Add moments and a null ``before`` to segments that each cover an entire series."""
    null_before = "CAST(NULL AS struct<level: double, day: date>) AS before"
    return _with_moments(segments).selectExpr("*", null_before)


def _merge_segment_moments(ends: DataFrame, series: OrderedGroups) -> DataFrame:
    """Merge per-segment moments with those of the changes across segment boundaries."""
    boundary_diff = "(first_level - before.level)"
    stalled = is_stalled("first_level", "before.level")
    is_unstalled = f"({boundary_diff} IS NOT NULL AND NOT {stalled})"
    sum_exprs = {
        "changes": f"sum(own.changes + int({boundary_diff} IS NOT NULL))",
        "unstalled_changes": f"sum(own.unstalled_changes + int({is_unstalled}))",
        "change_sum": f"sum(own.change_sum + coalesce({boundary_diff}, 0))",
    }
    mean = "try_divide({0}change_sum, {0}unstalled_changes)".format
    between_sq_dev = (
        f"coalesce(own.unstalled_changes * pow({mean('own.')} - {mean('')}, 2), 0)"
    )
    sum_sq_dev = f"sum(own.change_spread + {between_sq_dev} + IF({is_unstalled}, pow({boundary_diff} - {mean('')}, 2), 0))"
    totals_df = series.totals(series.previous(ends, "before", "last_point"), sum_exprs)
    return series.totals(totals_df, {"change_spread": sum_sq_dev})


def link_segments(segments: DataFrame) -> DataFrame:
    """Add the preceding level (``before``) and series-wide moments to segments of sliced series."""
    join_keys = [*SERIES_KEY, SLICE]
    last_point = "struct(element_at(levels, -1) AS level, reading_date[element_at(places, -1)] AS day)"
    summaries = _with_moments(segments).selectExpr(
        *join_keys,
        "is_vault",
        "exhausted_at",
        f"struct({', '.join(MOMENT_COLUMNS)}) AS own",
        "get(levels, 0) AS first_level",
        f"IF(size(levels) > 0, {last_point}, NULL) AS last_point",
    )
    links = apply_over_summaries(summaries, SERIES_KEY, _merge_segment_moments).select(
        *join_keys, "before", *MOMENT_COLUMNS
    )
    return join_null_safe(segments, broadcast_if_small(links), join_keys, "left")


def with_outlier_thresholds(series: DataFrame, rule: OutlierRule) -> DataFrame:
    """Add lower outlier thresholds to rows with their series' ``MOMENT_COLUMNS`` and a capacity.

    Stalls are masked only in the unit change; the percentage change keeps them as zero-usage days.
    The two therefore have different statistics and separate thresholds.
    """
    return series.selectExpr(
        "*",
        f"{rule.floor('unstalled_changes', unit='1')} AS units_floor",
        f"{rule.floor('changes', unit='capacity / 100')} AS pct_floor",
    )


def cleaned_change_exprs() -> list[str]:
    """Return SQL for the change from ``previous_level`` to ``level`` and its two masked variants."""
    diff = "level - previous_level"
    pct_diff = f"{pct_remaining('level')} - {pct_remaining('previous_level')}"
    stalled = is_stalled("level", "previous_level")
    return [
        f"{diff} AS level_diff",
        f"IF({stalled} OR {diff} < units_floor, NULL, {diff}) AS level_diff_clean",
        f"IF({diff} < pct_floor, NULL, {pct_diff}) AS pct_diff_clean",
    ]


def explode_segments(
    segments: DataFrame, rule: OutlierRule, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode segments to one row per level, with its change, ``POSITION`` and ``LAST_DATE``.

    Expects the output of ``as_unsliced_series`` or ``link_segments``.
    """
    base_cols = [
        *SERIES_KEY,
        "is_vault",
        "capacity",
        "exhausted_at",
        SLICE,
        POSITION,
        LAST_DATE,
    ]
    # The array is traversed only if the last level has a null date.
    latest_date = "coalesce(reading_date[try_element_at(places, -1)], array_max(transform(places, at -> reading_date[at])))"
    # A non-outer explode would make Spark check that the array is non-empty, computing it twice.
    return (
        with_outlier_thresholds(segments, rule)
        .selectExpr("*", f"{latest_date} AS {LAST_DATE}")
        .selectExpr("*", f"posexplode_outer(levels) AS ({POSITION}, level)")
        .filter("level IS NOT NULL")
        .selectExpr(
            "*",
            f"IF({POSITION} = 0, before.level, levels[{POSITION} - 1]) AS previous_level",
            f"IF({POSITION} = 0, before.day, reading_date[places[{POSITION} - 1]]) previous_date",
        )
        .selectExpr(
            *base_cols,
            *(
                f"{name}[places[{POSITION}]] AS {name}"
                for name in (*READING_DETAIL_COLUMNS, "level_raw", *passthrough_cols)
            ),
            "level",
            f"{pct_remaining('level')} AS pct_remaining",
            "previous_level",
            "previous_date",
            *cleaned_change_exprs(),
        )
    )
