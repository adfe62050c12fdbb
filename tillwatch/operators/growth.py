"""Weekly usage and growth metrics.

All windows run over weekly aggregates, so their size per machine is bounded by the number of weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, regr_slope, try_divide, when

from tillwatch.fleet import (
    CONTAINERS,
    POOLS,
    REPORT_WEEKS,
    SERIES_KEY,
    TREND_WEEKS,
    Container,
    Pool,
)
from tillwatch.functions.containers import pct_of_capacity
from tillwatch.functions.dates import week_index
from tillwatch.functions.text import recode_values
from tillwatch.operators.schedule import attach_device_info


def _weeks_before_last(keys: Sequence[str]) -> Column:
    return F.max("week_index").over(Window.partitionBy(*keys)) - col("week_index")


def drop_latest_period(
    weekly: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Drop each group's latest week, which is usually incomplete."""
    return (
        weekly.withColumn("_age", _weeks_before_last(keys))
        .filter("_age > 0")
        .drop("_age")
    )


def last_n_periods(weekly: DataFrame, keys: Sequence[str], num_weeks: int) -> DataFrame:
    """Keep the ``num_weeks`` weeks ending at each group's latest, by week range rather than row count."""
    return (
        weekly.withColumn("_age", _weeks_before_last(keys))
        .filter(f"_age < {num_weeks}")
        .drop("_age")
    )


def compute_weekly_usage(
    changes: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Sum weekly level decreases and add percent of capacity used, excluding each series' latest week."""
    weekly = (
        changes.filter("reading_date IS NOT NULL")
        .groupBy(*SERIES_KEY, week_index("reading_date").alias("week_index"))
        .agg(
            expr(
                "sum(IF(level_diff_clean <= 0, level_diff_clean, NULL)) AS weekly_diff"
            )
        )
    )
    return enrich_weekly_usage(drop_latest_period(weekly), containers)


def enrich_weekly_usage(
    weekly: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Add year, week number and percent of capacity used, dropping rows with a null ``weekly_diff``."""
    return weekly.filter("weekly_diff IS NOT NULL").select(
        *SERIES_KEY,
        "week_index",
        expr("int((week_index - 1) DIV 53) AS year"),
        expr("pmod(week_index - 1, 53) + 1 AS week_num"),
        "weekly_diff",
        pct_of_capacity(F.abs("weekly_diff"), containers).alias("weekly_pct_diff"),
    )


def with_period_growth(
    weekly: DataFrame, partition_by: Sequence[str] = ("device",)
) -> DataFrame:
    """Add ``wow_growth_pct`` relative to the previous row, and that row's week as ``previous_week_index``.

    The published report orders a machine's containers by name, so a container's first week is
    compared with the previous container's last week. Partition by ``SERIES_KEY`` to compute growth
    within each container.
    """
    order_cols = [
        name for name in ("container", "week_index") if name not in partition_by
    ]
    window = Window.partitionBy(*partition_by).orderBy(*order_cols)
    previous_pct = lag("weekly_pct_diff").over(window)
    return weekly.withColumns(
        {
            "previous_week_index": lag("week_index").over(window),
            "wow_growth_pct": try_divide(
                100 * (col("weekly_pct_diff") - previous_pct), previous_pct
            ),
        }
    )


def compute_trend_slope(weekly: DataFrame, num_weeks: int = TREND_WEEKS) -> DataFrame:
    """Compute the least-squares slope of each series' latest weeks, in percentage points per week."""
    return (
        last_n_periods(weekly, SERIES_KEY, num_weeks)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("week_index").alias("last_week_index"),
            count("*").cast("int").alias("weeks_used"),
            regr_slope("weekly_pct_diff", "week_index").alias("growth_6wks"),
        )
    )


def attach_trend(weekly: DataFrame, num_weeks: int = TREND_WEEKS) -> DataFrame:
    """Add the same slope as ``compute_trend_slope`` to every weekly row of a series, without a join."""
    week_offset = when(col("_age") < num_weeks, -col("_age"))
    slope = regr_slope("weekly_pct_diff", week_offset).over(
        Window.partitionBy(*SERIES_KEY)
    )
    with_age = weekly.withColumn("_age", _weeks_before_last(SERIES_KEY))
    return with_age.withColumn("growth_6wks", slope).drop("_age")


def growth_report(
    weekly: DataFrame, schedule: DataFrame, num_weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Return each machine's latest weeks of usage with growth, trend, station and service day."""
    recent = last_n_periods(
        with_period_growth(attach_trend(weekly)), ["device"], num_weeks
    )
    return attach_device_info(recent, schedule).select(
        "station",
        "device",
        "service_day",
        "container",
        "year",
        "week_num",
        "weekly_diff",
        "weekly_pct_diff",
        "wow_growth_pct",
        "growth_6wks",
    )


def compute_pooled_usage(weekly: DataFrame, pools: Sequence[Pool] = POOLS) -> DataFrame:
    """Aggregate weekly usage per machine and stock slot pool, with the percent of pool capacity used."""
    slot_to_pool = {slot.name: pool.name for pool in pools for slot in pool.slots}
    return (
        weekly.filter(col("container").isin(list(slot_to_pool)))
        .groupBy(
            "device",
            recode_values("container", slot_to_pool).alias("pool"),
            "week_index",
        )
        .agg(
            count("*").cast("int").alias("slots"),
            F.sum("weekly_diff").alias("weekly_diff"),
        )
        .withColumn(
            "weekly_pct_diff", pct_of_capacity(F.abs("weekly_diff"), pools, "pool")
        )
    )
