"""Per-series jobs on the stored history: levels, burn rates, weekly usage and events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.filesystem import literal_path
from tillwatch.fleet import CONTAINERS, SERIES_KEY, STOCK_CONTAINERS, Container
from tillwatch.models import series_fits
from tillwatch.operators import burn, events, growth, levels
from tillwatch.operators.differences import (
    LONG_READING_COLUMNS,
    compute_level_differences,
)
from tillwatch.operators.history import first_readings
from tillwatch.operators.rows import conform_columns
from tillwatch.operators.series import LevelSeries
from tillwatch.sources.inputs import Source, open_inputs, read_table, get_settings

# By default, a user-supplied table is treated as an event log with these columns and capacities.
EVENT_COLUMNS = {
    "user_id": "device",
    "event_type": "container",
    "ts": "read_at",
    "event_id": "reading_id",
    "value": "level",
}
EVENT_CAPACITIES = {
    "click": 1000,
    "view": 1400,
    "error": 1200,
    "purchase": 350,
    "signup": 325,
}


def stored_series(
    spark: SparkSession, source: Source, containers: Sequence[Container] = CONTAINERS
) -> LevelSeries:
    """Load the level series from the stored history without merging any feeds."""
    inputs = open_inputs(spark, source)
    return inputs.series(
        inputs.settings.among(containers), inputs.settings.burn_rate_days
    )


def container_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot readings by container, with vaults as remaining capacity and invalid values removed."""
    readings = first_readings(read_table(spark, source, "level_history"))
    return levels.container_levels(readings, get_settings(source).containers)


def level_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each level's change since the previous reading, masking stalls and glitches."""
    return stored_series(spark, source).changes()


def own_table_differences(
    spark: SparkSession,
    source: Source,
    table: str = "events",
    rename: Mapping[str, str] = EVENT_COLUMNS,
    capacities: Mapping[str, float] = EVENT_CAPACITIES,
) -> DataFrame:
    """Compute level changes in units and percent for a user-supplied long-format table.

    Reads ``<table>.parquet`` from the input folder instead of the wide history. ``rename`` maps its
    columns to ``device``, ``container``, ``read_at``, ``reading_id`` and ``level``.
    """
    df = spark.read.parquet(
        literal_path(f"{open_inputs(spark, source).folder}/{table}.parquet")
    )
    return compute_level_differences(
        conform_columns(df, rename, LONG_READING_COLUMNS, f"table {table}"), capacities
    )


def masked_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stalls and glitches excluded from burn rates, for auditing the cleaning rules."""
    return events.find_masked_changes(
        level_changes(spark, source), get_settings(source).containers
    )


def burn_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each container's burn rate over the last three weeks."""
    series = stored_series(spark, source)
    return burn.burn_rates(series.changes(), series.latest_date, series.burn_rate_days)


def rolling_burn_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each container's rolling three-week burn rate as of every reading date."""
    return burn.compute_rolling_burn_rates(stored_series(spark, source))


def smoothed_burn_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an exponentially smoothed burn rate per container to track recent changes."""
    return stored_series(spark, source).apply(
        lambda changes, _: series_fits.smoothed_burn_rates(changes)
    )


def converged_outlier_clipping(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each container's typical level decrease by removing outliers until convergence."""
    return series_fits.clip_outliers_iteratively(stored_series(spark, source))


def days_until_exhausted(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate days from each container's latest reading to exhaustion, including non-reporting devices."""
    return burn.days_until_exhausted(stored_series(spark, source))


def refill_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find every refill and vault collection, with its amount and the days since the previous one."""
    return events.find_refill_events(stored_series(spark, source))


def exhausted_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find the periods in which a container stayed empty or a vault stayed full."""
    return events.find_exhausted_periods(stored_series(spark, source))


def weekly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each container's usage per seven-day week, in units and as a percentage of capacity."""
    return growth.compute_weekly_usage(
        level_changes(spark, source), get_settings(source).containers
    )


def weekly_growth_by_series(spark: SparkSession, source: Source) -> DataFrame:
    """Compute week-over-week usage growth within each device and container series."""
    return growth.with_period_growth(weekly_usage(spark, source), SERIES_KEY).select(
        *SERIES_KEY,
        "week_index",
        "weekly_pct_diff",
        "previous_week_index",
        "wow_growth_pct",
    )


def usage_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the linear trend slope of each container's last six weeks of usage."""
    return growth.compute_trend_slope(weekly_usage(spark, source))


def usage_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each container's burn rates and six-week trend from the history alone.

    With ``FileInputs``, only ``level_history.csv`` is required, as a single file or a folder of files.
    """
    series = stored_series(spark, source)
    changes = series.changes()
    rates = burn.burn_rates(changes, series.latest_date, series.burn_rate_days)
    trends = growth.compute_trend_slope(
        growth.compute_weekly_usage(changes, series.containers)
    )
    combined = rates.unionByName(trends, allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name) for name in combined.columns if name not in SERIES_KEY
    )
    return combined.groupBy(*SERIES_KEY).agg(*agg_exprs)


def robust_usage_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a long-term weekly usage trend that is robust to partial weeks, holidays and outages."""
    return series_fits.fit_robust_trend(weekly_usage(spark, source))


def pooled_stock_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each device's weekly usage of cards and of tickets, pooled across its slots."""
    changes = stored_series(spark, source, STOCK_CONTAINERS).changes()
    return growth.compute_pooled_usage(growth.compute_weekly_usage(changes))
