"""Current and rolling container burn rates, and estimated days until exhaustion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, when

from tillwatch.fleet import BURN_RATE_DAYS, SERIES_KEY
from tillwatch.operators.groups import OrderedGroups, SlicedGroups
from tillwatch.operators.history import filter_dated_readings
from tillwatch.operators.rows import named_sql
from tillwatch.operators.segments import LAST_DATE
from tillwatch.operators.series import (
    LevelSeries,
    date_window_expr,
    aggregate_daily_levels,
)

SLICED_SERIES = SlicedGroups(SERIES_KEY)

# The changes are never positive here, so avg(abs(x)) equals abs(avg(x)).
RATE_STATISTICS = {
    "daily_mean_pct": "avg(recent_pct)",
    "daily_sd_pct": "stddev_samp(recent_pct)",
    "daily_mean_level": "avg(recent_units)",
    "daily_sd_level": "stddev_samp(recent_units)",
}


def is_recent(anchor: Column, days: int = BURN_RATE_DAYS) -> Column:
    """Return whether ``reading_date`` is on or after ``anchor`` minus ``days``."""
    return col("reading_date") >= date_sub(anchor, days)


def _with_recent_use(changes: DataFrame, anchor: Column, days: int) -> DataFrame:
    """Add usage in percent and units for recent rows whose percentage change is not a refill."""
    is_recent_usage = is_recent(anchor, days) & expr("pct_diff_clean <= 0")
    return changes.withColumns(
        {
            "recent_pct": when(is_recent_usage, F.abs("pct_diff_clean")),
            "recent_units": when(is_recent_usage, F.abs("level_diff_clean")),
        }
    )


def burn_rates(
    changes: DataFrame, anchor: Column, days: int = BURN_RATE_DAYS
) -> DataFrame:
    """Compute the mean and sample stddev of each series' recent daily usage, in percent and units.

    ``changes`` must be derived from the full history, since the outlier masks depend on all of it.
    """
    recent_usage = _with_recent_use(changes, anchor, days).filter(
        "recent_pct IS NOT NULL"
    )
    return recent_usage.groupBy(*SERIES_KEY).agg(*named_sql(RATE_STATISTICS))


def attach_burn_rates(
    changes: DataFrame,
    series: OrderedGroups,
    anchor: Column,
    days: int = BURN_RATE_DAYS,
) -> DataFrame:
    """Add each series' current burn rates to all of its rows, without a join or a shuffle."""
    return series.totals(_with_recent_use(changes, anchor, days), RATE_STATISTICS)


def with_rolling_rates(
    changes: DataFrame,
    days: int = BURN_RATE_DAYS,
    series: OrderedGroups = SLICED_SERIES,
) -> DataFrame:
    """Compute the minimum ``level``, ``exhausted`` flag and rolling burn rate per series and date.

    The same pass adds the dates of the next reading (``next_read``) and the ``next_exhausted`` one.
    """
    usage_sql = "IF(pct_diff_clean <= 0, level_diff_clean, NULL)"
    daily_aggs = {
        "exhausted": ("bool_or", "level <= exhausted_at"),
        "use": ("sum", usage_sql),
        "samples": ("sum", f"bigint({usage_sql} IS NOT NULL)"),
    }
    window_exprs = {
        "exhausted": date_window_expr("bool_or(exhausted)", "RANGE CURRENT ROW"),
        "next_exhausted": date_window_expr(
            "lead(IF(exhausted, reading_date, NULL)) IGNORE NULLS"
        ),
        "samples": date_window_expr("sum(samples)", f"RANGE {days} PRECEDING"),
        "use": date_window_expr("sum(use)", f"RANGE {days} PRECEDING"),
    }
    rolling_totals = aggregate_daily_levels(changes, series, daily_aggs, window_exprs)
    return rolling_totals.selectExpr(
        "*", "try_divide(abs(use), samples) AS daily_mean_level"
    ).drop("use")


def compute_rolling_burn_rates(series: LevelSeries) -> DataFrame:
    """Compute each series' burn rate as of every date with a level reading."""
    rates = series.apply(
        lambda changes, groups: with_rolling_rates(
            changes, series.burn_rate_days, groups
        )
    )
    return rates.select(*SERIES_KEY, "reading_date", "samples", "daily_mean_level")


def days_until_exhausted(series: LevelSeries) -> DataFrame:
    """Return each series' latest level, usable amount and estimated days remaining."""
    latest_first = "(-unix_date(reading_date), station IS NULL, station)"
    reading_sql = "struct(station, reading_date, level, greatest(level - exhausted_at, 0) AS usable)"
    series_aggs = {
        "latest": f"min_by({reading_sql}, {latest_first})",
        "daily_mean_level": RATE_STATISTICS["daily_mean_level"],
    }
    anchor = series.latest_date
    days = series.burn_rate_days

    def summarise(changes: DataFrame, _: OrderedGroups) -> DataFrame:
        # The outlier masks are already computed, so drop older changes to avoid sorting them.
        recent_changes = filter_dated_readings(changes).filter(
            is_recent(anchor, days) | expr(f"reading_date = {LAST_DATE}")
        )
        return (
            _with_recent_use(recent_changes, anchor, days)
            .groupBy(*SERIES_KEY)
            .agg(*named_sql(series_aggs))
        )

    return (
        series.apply(summarise)
        .select(*SERIES_KEY, "latest.*", "daily_mean_level")
        .selectExpr(
            "*", "IF(usable = 0, 0D, try_divide(usable, daily_mean_level)) AS days_left"
        )
    )
