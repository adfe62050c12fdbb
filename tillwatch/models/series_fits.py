"""Per-series models: exponential smoothing, outlier clipping and robust trend estimation."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from tillwatch.fleet import (
    OUTLIER_DEVIATIONS,
    OUTLIER_MIN_DEVIATION,
    SERIES_KEY,
    TOLERANCE,
)
from tillwatch.models import kernels
from tillwatch.operators.groups import detect_skewed_groups, route
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.operators.series import LevelSeries, daily_use
from tillwatch.session import checkpoint

# Pickle the kernels by value, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(kernels)

SMOOTHING_WEIGHTS = [tenths / 10 for tenths in range(1, 10)]
MAX_SLOPES_IN_MEMORY = 2_000_000


def _apply_kernel(
    kernel: Callable[..., pa.Array], points: Column, schema: str, **kernel_kwargs
) -> Column:
    """Run a kernel as an Arrow UDF on ``points``, one array per series, and alias the result as ``fit``."""

    def apply(series: pa.Array) -> pa.Array:
        return kernel(series, **kernel_kwargs)

    return arrow_udf(apply, schema)(points).alias("fit")


def smoothed_burn_rates(changes: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing to each series' daily usage, selecting the lowest-error weight.

    A series has at most one value per date, so the date range bounds the size of the collected list.
    """
    fit = _apply_kernel(
        kernels.best_smoothing,
        sort_array(collect_list(struct("reading_date", "used"))),
        "alpha double, smoothed_rate double, squared_error double",
        weights=SMOOTHING_WEIGHTS,
        tolerance=TOLERANCE,
    )
    fitted = (
        daily_use(changes).groupBy(*SERIES_KEY).agg(count("*").alias("samples"), fit)
    )
    return fitted.select(*SERIES_KEY, "samples", "fit.*")


def fit_robust_trend(weekly: DataFrame) -> DataFrame:
    """Fit a Theil-Sen slope to each weekly series. A series grows by at most 53 points a year."""
    points = expr("sort_array(collect_list((week_index AS x, weekly_pct_diff AS y)))")
    fit = _apply_kernel(
        kernels.median_slope,
        points,
        "median_slope double",
        in_memory=MAX_SLOPES_IN_MEMORY,
    )
    return (
        weekly.filter("device IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(count("*").cast("int").alias("weeks_used"), fit)
        .select(*SERIES_KEY, "weeks_used", "fit.*")
    )


def clip_outliers_iteratively(series: LevelSeries) -> DataFrame:
    """Iteratively sigma-clip each series' level drops until no outliers remain."""
    drops = (
        series.changes()
        .filter("device IS NOT NULL AND level_diff < 0")
        .selectExpr(*SERIES_KEY, "-level_diff AS size", "1L AS copies")
    )
    if series.crowded is None:
        return _clip_in_task(drops)
    # Pre-aggregate by drop size, so that most skewed series fit in a single task.
    drops = checkpoint(
        drops.groupBy(*SERIES_KEY, "size").agg(F.sum("copies").alias("copies"))
    )
    return route(
        drops,
        detect_skewed_groups(drops, SERIES_KEY),
        _clip_in_task,
        _clip_across_tasks,
    )


def _clip_in_task(drops: DataFrame) -> DataFrame:
    fit = _apply_kernel(
        kernels.clip_until_stable,
        collect_list(struct("size", "copies")),
        "drops bigint, kept bigint, rounds int, mean_drop double, max_drop double",
        min_deviation=OUTLIER_MIN_DEVIATION,
        deviations=OUTLIER_DEVIATIONS,
        tolerance=TOLERANCE,
    )
    return drops.groupBy(*SERIES_KEY).agg(fit).select(*SERIES_KEY, "fit.*")


def _clip_across_tasks(drops: DataFrame) -> DataFrame:
    """Sigma-clip series too large for one task, lowering a per-series upper bound on each iteration."""
    key_cols = list(SERIES_KEY)
    state = drops.groupBy(*key_cols).agg(F.sum("copies").alias("drops"))
    state = broadcast_if_small(
        state.selectExpr("*", "0 AS rounds", "double('inf') AS ceiling")
    )
    agg_exprs = {
        "kept": "sum(copies)",
        "mean_drop": "sum(copies * size) / sum(copies)",
        "max_drop": "max(size)",
    }
    stddev_sql = "sqrt(try_divide(sum(copies * pow(size - mean_drop, 2)), kept - 1)) AS deviation"
    threshold_sql = f"mean_drop + {OUTLIER_DEVIATIONS} * deviation + {TOLERANCE}"
    has_outliers_sql = f"(deviation - {OUTLIER_MIN_DEVIATION} > {TOLERANCE} AND max_drop > {threshold_sql}) IS TRUE"

    def filter_inliers(series_state: DataFrame) -> DataFrame:
        return drops.join(series_state, key_cols).filter("size <= ceiling")

    while True:
        by_series = filter_inliers(state).groupBy(
            *key_cols, "drops", "rounds", "ceiling"
        )
        stats = broadcast_if_small(by_series.agg(*named_sql(agg_exprs)))
        state = broadcast_if_small(
            filter_inliers(stats)
            .groupBy(*stats.columns)
            .agg(expr(stddev_sql))
            .withColumn("shrinks", expr(has_outliers_sql))
            .withColumn("rounds", expr("rounds + int(shrinks)"))
            .withColumn("ceiling", expr(f"IF(shrinks, {threshold_sql}, ceiling)"))
        )
        if state.filter("shrinks").isEmpty():
            return state.select(
                *key_cols, "drops", "kept", "rounds", "mean_drop", "max_drop"
            )
