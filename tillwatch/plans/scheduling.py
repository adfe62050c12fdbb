"""Jobs that read, audit and optimize the service schedule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fleet import CUTOFF_HOUR
from tillwatch.models.callouts import Crews, plan_stops, compute_stop_values
from tillwatch.models.day_balance import rebalance_days
from tillwatch.models.schedule_design import design_schedule
from tillwatch.operators import audits, machines, schedule, service_review, supply
from tillwatch.plans import DEFAULT_RUN_TIME
from tillwatch.plans.series import burn_rates, days_until_exhausted, stored_series
from tillwatch.sources.inputs import Source, read_table, get_settings


def _read_schedule_and_calendar(spark: SparkSession, source: Source) -> list[DataFrame]:
    return [
        read_table(spark, source, name)
        for name in ("device_schedule", "service_calendar")
    ]


def next_service_dates(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the next visit per service-day label, for runs one hour before and after the cutoff."""
    calendar = read_table(spark, source, "service_calendar")

    def get_next_visits(run_hour: int) -> DataFrame:
        visits = schedule.next_service_dates(calendar, run_time.replace(hour=run_hour))
        return visits.selectExpr(f"{run_hour} AS run_hour", "*")

    return get_next_visits(CUTOFF_HOUR - 1).unionByName(
        get_next_visits(CUTOFF_HOUR + 1)
    )


def schedule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find schedule errors that prevent a device from being flagged or duplicate its report rows."""
    history = read_table(spark, source, "level_history")
    return audits.audit_schedule(history, *_read_schedule_and_calendar(spark, source))


def cadence_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Find containers whose expected usage between visits exceeds their usable capacity."""
    tables = [burn_rates(spark, source), *_read_schedule_and_calendar(spark, source)]
    return service_review.cadence_shortfall(*tables, get_settings(source).containers)


def forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the service rule on every historical day, counting hits, misses and false alarms."""
    series = stored_series(spark, source)
    return service_review.backtest(series, *_read_schedule_and_calendar(spark, source))


def reserve_calibration(
    spark: SparkSession,
    source: Source,
    target_percents: Sequence[int] = (50, 80, 90, 95, 99),
) -> DataFrame:
    """Compute the reserve needed for each target recall on past stockouts, and its false alarms."""
    series = stored_series(spark, source)
    cases = service_review.build_backtest_cases(
        series, *_read_schedule_and_calendar(spark, source)
    )
    return service_review.calibrate_reserves(cases, target_percents, series.containers)


def supply_plan(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 28,
) -> DataFrame:
    """Forecast the coins, cards and tickets to order and the cash to collect per upcoming visit date."""
    date_range = run_time.date(), run_time.date() + timedelta(days=days - 1)
    tables = [
        days_until_exhausted(spark, source),
        *_read_schedule_and_calendar(spark, source),
    ]
    return supply.plan_supplies(*tables, date_range, get_settings(source).containers)


def callout_plan(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    crews: Crews = Crews(),
) -> DataFrame:
    """Plan this week's off-schedule station visits to minimize the time containers are empty or full."""
    device_schedule, calendar = _read_schedule_and_calendar(spark, source)
    tables = (
        days_until_exhausted(spark, source),
        device_schedule,
        schedule.next_service_dates(calendar, run_time),
    )
    today = run_time.date()
    return plan_stops(
        compute_stop_values(*tables, today, crews, get_settings(source).containers),
        today,
        crews,
    )


def schedule_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Count planned and completed cash collections per service-day label and visit date."""
    history = read_table(spark, source, "level_history")
    return service_review.adherence(
        history, *_read_schedule_and_calendar(spark, source)
    )


def rebalance_service_days(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a service day to each station on a weekly cadence to balance crew workload."""
    return rebalance_days(read_table(spark, source, "device_schedule"))


def service_schedule_design(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a cadence and service day per device to reduce stockouts without adding visits."""
    latest_readings = machines.get_latest_readings(
        read_table(spark, source, "level_history")
    )
    return design_schedule(
        burn_rates(spark, source),
        latest_readings.select("device", "station"),
        *_read_schedule_and_calendar(spark, source),
        get_settings(source).containers,
    )
