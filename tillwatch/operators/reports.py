"""Status reports and the dashboard extract published by the daily run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, last_day, lit

from tillwatch.fleet import CONTAINERS, READING_KEY, Container, DeviceClass, names
from tillwatch.functions.dates import period_labels
from tillwatch.operators.burn import RATE_STATISTICS, attach_burn_rates
from tillwatch.operators.issues import RECEIPT_ISSUE, WORK_ORDER_ISSUE
from tillwatch.operators.levels import LEVEL_COLUMNS
from tillwatch.operators.rows import broadcast_if_small, named_sql, with_sql
from tillwatch.operators.schedule import attach_schedule, explode_service_days
from tillwatch.operators.series import LevelSeries, sort_series


def filter_month(readings: DataFrame, report_date: date) -> DataFrame:
    """Filter readings to the calendar month of ``report_date``, using a range for scan pruning."""
    return readings.filter(
        col("reading_date").between(
            report_date.replace(day=1), last_day(lit(report_date))
        )
    )


def filter_day(readings: DataFrame, report_date: date) -> DataFrame:
    """Filter readings to ``report_date``."""
    return readings.filter(col("reading_date") == report_date)


def filter_class(readings: DataFrame, device_class: DeviceClass) -> DataFrame:
    """Filter readings to one device class, selecting the key and that class's container columns."""
    class_readings = readings.filter(col("device").startswith(device_class.prefix))
    return class_readings.select(*READING_KEY, *names(device_class.containers))


def attach_receipt_errors(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the receipt error as ``rr``, joining on device and reading date."""
    errors = issues.filter(col("container") == RECEIPT_ISSUE)
    error_lookup = errors.selectExpr(
        "device", "issue_date AS reading_date", "issue AS rr"
    )
    return report.join(error_lookup, ["device", "reading_date"], "left").select(
        *report.columns, "rr"
    )


def attach_work_orders(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the text of the device's open work orders as ``wo``, regardless of their dates."""
    work_orders = issues.filter(col("container") == WORK_ORDER_ISSUE)
    work_order_lookup = work_orders.selectExpr("device", "issue AS wo")
    return report.join(work_order_lookup, "device", "left").select(
        *report.columns, "wo"
    )


def flag_cells(
    report: DataFrame, forecast: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Add ``<container>_needs_service``, true if the device's container appears in the forecast."""
    flag_exprs = {
        f"{c.name}_needs_service": f"bool_or(container = '{c.name}')"
        for c in containers
    }
    device_flags = broadcast_if_small(
        forecast.groupBy("device").agg(*named_sql(flag_exprs))
    )
    flagged_df = report.join(device_flags, "device", "left")
    filled_df = with_sql(flagged_df, {flag: f"{flag} IS TRUE" for flag in flag_exprs})
    return filled_df.select(*report.columns, *flag_exprs)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by station and device, nulls last."""
    return report.orderBy(asc_nulls_last("station"), asc_nulls_last("device"))


def monthly_report(
    readings: DataFrame, schedule: DataFrame, report_date: date
) -> DataFrame:
    """Return the month's raw readings with their service days and month labels."""
    labels = period_labels(report_date)
    return attach_schedule(filter_month(readings, report_date), schedule).select(
        lit(labels.month).alias("report_month"),
        lit(labels.month_name).alias("month_name"),
        "*",
    )


def daily_report(
    readings: DataFrame,
    schedule: DataFrame,
    issues: DataFrame,
    forecast: DataFrame,
    report_date: date,
    device_class: DeviceClass,
) -> DataFrame:
    """Return one day's raw readings for a device class, with their issues and service flags."""
    report = attach_schedule(
        filter_class(filter_day(readings, report_date), device_class), schedule
    )
    report = attach_work_orders(attach_receipt_errors(report, issues), issues)
    class_forecast = forecast.filter(col("device").startswith(device_class.prefix))
    return sort_report(flag_cells(report, class_forecast, device_class.containers))


def append_issues(levels: DataFrame, issues: DataFrame) -> DataFrame:
    """Union levels and issues by name, filling columns missing from either side with nulls."""
    renamed_issues = issues.withColumnRenamed("issue_date", "reading_date")
    return levels.unionByName(renamed_issues, allowMissingColumns=True)


def dashboard_extract(
    series: LevelSeries, schedule: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return all cleaned levels with their burn rates, in series order, followed by the issues.

    The output has twelve times as many rows as the history, so it is never shuffled: ``series``
    must carry ``service_days`` from ``attach_service_days``, and should be range-partitioned.
    """
    with_rates = partial(
        attach_burn_rates, anchor=series.latest_date, days=series.burn_rate_days
    )
    columns = [*LEVEL_COLUMNS, "level_diff_clean", "pct_diff_clean", *RATE_STATISTICS]
    levels = sort_series(series.apply(with_rates).select(*columns, "service_days"))
    return append_issues(
        explode_service_days(levels), attach_schedule(issues, schedule)
    ).select(*columns, "issue", "description", "date_service", "service_day")
