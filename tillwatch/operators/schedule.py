"""Operations on the service calendar and device schedules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from tillwatch.fleet import CADENCES, CUTOFF_HOUR
from tillwatch.functions.dates import parse_us_date


def unpivot_calendar(
    calendar: DataFrame, cadences: Sequence[str] = CADENCES
) -> DataFrame:
    """Unpivot non-empty cells to ``visit_date`` (null if unparseable), cadence and service day."""
    parsed_calendar = calendar.withColumn(
        "visit_date", parse_us_date("calendar_date", year_digits=2)
    )
    unpivoted_df = parsed_calendar.unpivot(
        "visit_date", list(cadences), "cadence", "service_day"
    )
    return unpivoted_df.filter("service_day != ''")


def visits(calendar: DataFrame) -> DataFrame:
    """Return the distinct (``service_day``, ``visit_date``) pairs."""
    return (
        unpivot_calendar(calendar)
        .select("service_day", "visit_date")
        .dropna()
        .distinct()
    )


def next_service_dates(
    calendar: DataFrame, run_time: datetime, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Return each service day's first visit after today, or after tomorrow if past the cutoff hour."""
    cutoff_date = run_time.date() + timedelta(days=run_time.hour > cutoff_hour)
    return (
        unpivot_calendar(calendar)
        .filter(col("visit_date") > cutoff_date)
        .groupBy("service_day")
        .agg(F.min("visit_date").alias("next_service_date"))
    )


def visit_gaps(calendar: DataFrame) -> DataFrame:
    """Compute ``mean_gap_days`` between visits for each service day with at least two visits."""
    mean_gap_expr = "try_divide(datediff(max(visit_date), min(visit_date)), count(*) - 1) AS mean_gap_days"
    return visits(calendar).groupBy("service_day").agg(expr(mean_gap_expr)).dropna()


def machine_labels(schedule: DataFrame) -> DataFrame:
    """Return the distinct (``device``, ``service_day``) pairs across all stations."""
    return schedule.select("device", "service_day").dropna().distinct()


def attach_schedule(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join the schedule on station and device, adding ``service_day`` as the first column."""
    return df.join(schedule, ["station", "device"], "left").select(
        "service_day", *df.columns
    )


def attach_service_days(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Like ``attach_schedule``, but add ``service_days``, an array of (service day, row count).

    This defers the fan-out until ``explode_service_days``, which needs no join.
    """
    counts = schedule.groupBy("station", "device", "service_day").count()
    service_days = collect_list(struct("service_day", "count")).alias("service_days")
    return df.join(
        counts.groupBy("station", "device").agg(service_days),
        ["station", "device"],
        "left",
    )


def explode_service_days(df: DataFrame) -> DataFrame:
    """Explode ``service_days`` to one row per schedule row, or one with a null ``service_day``."""
    exploded_df = df.selectExpr(
        "*", "inline_outer(service_days) AS (service_day, _rows)"
    )
    replicated_df = exploded_df.selectExpr(
        "*", "explode_outer(array_repeat(0, int(_rows))) AS _copy"
    )
    return replicated_df.drop("service_days", "_rows", "_copy")


def attach_device_info(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``station`` and ``service_day`` from every schedule row for the device."""
    return df.join(schedule, "device", "left")


def attach_next_service(df: DataFrame, next_dates: DataFrame) -> DataFrame:
    """Add each service day's ``next_service_date`` from ``next_service_dates``."""
    return df.join(next_dates, "service_day", "left")
