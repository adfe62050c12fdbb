"""Data quality checks for the stored history and the manually maintained schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from tillwatch.fleet import CASH, CONTAINERS, SERIES_KEY, Container, names
from tillwatch.functions.containers import is_finite
from tillwatch.operators.levels import unpivot_containers
from tillwatch.operators.rows import broadcast_if_small, dedup_keep_first, named_sql
from tillwatch.operators.schedule import unpivot_calendar


def profile_history(history: DataFrame) -> DataFrame:
    """Count null, duplicate and conflicting keys and missing cash values for each stored date."""
    values_sql = f"struct({', '.join(names())})"
    key_aggs = {
        "copies": "count(*)",
        "conflicting": f"min({values_sql}) != max({values_sql})",
        "cash_missing": f"count_if(startswith(device, '{CASH.prefix}') AND nickle IS NULL)",
    }
    device_aggs = {
        "row_count": "sum(copies)",
        "missing_keys": "sum(IF(station IS NULL OR device IS NULL, copies, 0))",
        "repeated_rows": "sum(copies - 1)",
        "conflicting_keys": "count_if(conflicting)",
        "stations": "count(station)",
        "cash_missing": "sum(cash_missing)",
    }
    date_aggs = {
        "row_count": "sum(row_count)",
        "devices": "count(device)",
        "missing_keys": "sum(missing_keys)",
        "repeated_rows": "sum(repeated_rows)",
        "conflicting_keys": "sum(conflicting_keys)",
        "multi_station_devices": "count_if(device IS NOT NULL AND stations > 1)",
        "cash_missing": "sum(cash_missing)",
    }
    return (
        history.groupBy("device", "reading_date", "station")
        .agg(*named_sql(key_aggs))
        .groupBy("device", "reading_date")
        .agg(*named_sql(device_aggs))
        .groupBy("reading_date")
        .agg(*named_sql(date_aggs))
    )


def find_miscalibrated_containers(
    readings: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Return the series with readings rejected by the capacity filter, and their maximum excess."""
    device_readings = readings.filter("device IS NOT NULL")
    # Co-locate rows by device so the 12x unpivot output is partially aggregated before the shuffle.
    rebalanced_df = device_readings.hint("rebalance", "device")
    series_aggs = {
        "readings": "count(*)",
        "bad_readings": "count_if(excess > 0)",
        "max_excess": "max(excess)",
        "first_bad_date": "min(IF(excess > 0, reading_date, NULL))",
        "last_bad_date": "max(IF(excess > 0, reading_date, NULL))",
    }
    return (
        unpivot_containers(rebalanced_df, containers)
        .selectExpr("*", "IF(is_vault, -level_raw, level_raw - capacity) AS excess")
        .filter(is_finite("excess"))
        .groupBy(*SERIES_KEY)
        .agg(*named_sql(series_aggs))
        .filter("bad_readings > 0")
    )


def audit_schedule(
    history: DataFrame, schedule: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per device and schedule error that drops or duplicates it in the forecast."""
    newest_first = [desc_nulls_last("reading_date"), "row_id"]
    latest_readings = dedup_keep_first(
        history.filter("device IS NOT NULL"), ["device"], newest_first
    )
    known_labels = (
        unpivot_calendar(calendar).selectExpr("service_day", "true AS known").distinct()
    )
    scheduled_df = (
        schedule.filter("device IS NOT NULL")
        .join(broadcast_if_small(known_labels), "service_day", "left")
        .selectExpr(
            "device", "station", "true AS planned", "known IS NULL AS unknown_label"
        )
    )
    checks = {
        "unscheduled": "plans = 0",
        "never_reported": "NOT reported",
        "station_differs": "plans > 0 AND reported AND NOT agrees",
        "repeated": "plans > 1",
        "unknown_label": "unknown_label",
    }
    findings_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    station_aggs = {
        "plans": "count_if(planned)",
        "reported": "bool_or(NOT planned)",
        "unknown_label": "bool_or(unknown_label)",
    }
    device_aggs = {
        "agrees": "bool_or(station IS NOT NULL AND reported AND plans > 0)",
        "plans": "sum(plans)",
        "reported": "bool_or(reported)",
        "unknown_label": "bool_or(unknown_label)",
    }
    return (
        latest_readings.selectExpr(
            "device", "station", "false AS planned", "false AS unknown_label"
        )
        .unionByName(scheduled_df)
        .groupBy("device", "station")
        .agg(*named_sql(station_aggs))
        .groupBy("device")
        .agg(*named_sql(device_aggs))
        .selectExpr(
            "device", f"explode(array_compact(array({findings_sql}))) AS finding"
        )
    )
