"""Per-machine timelines: latest status, daily grid, station history and reporting gaps.

Rows are deduplicated by machine and date before windowing, so the number of days bounds each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    datediff,
    desc,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
)

from tillwatch.fleet import names
from tillwatch.functions.containers import device_class
from tillwatch.operators.history import (
    filter_dated_readings,
    latest_date,
    deduplicate_machine_days,
)
from tillwatch.operators.rows import broadcast_if_small, dedup_keep_first, named_sql

DEVICE_WINDOW_SQL = "OVER (PARTITION BY device ORDER BY reading_date)"
OTHER_CLASS = "other"


def get_latest_readings(history: DataFrame) -> DataFrame:
    """Return each machine's latest reading, breaking ties by lowest ``row_id``."""
    return dedup_keep_first(
        filter_dated_readings(history), ["device"], [desc("reading_date"), "row_id"]
    )


def get_current_stations(history: DataFrame) -> DataFrame:
    """Return (``device``, ``station``) from each machine's latest reading, dropping null stations."""
    return get_latest_readings(history).select("device", "station").dropna()


def get_latest_status(history: DataFrame) -> DataFrame:
    """Return each machine's latest reading, days reported and days since it last reported."""
    first_stored = min_by(struct("station", "reading_date", *names()), "row_id")
    agg_exprs = {
        "latest": "max_by(reading, reading_date)",
        "first_date": "min(reading_date)",
        "days_reported": "count(*)",
    }
    return (
        filter_dated_readings(history)
        .groupBy("device", "reading_date")
        .agg(first_stored.alias("reading"))
        .groupBy("device")
        .agg(*named_sql(agg_exprs))
        .select("*", "latest.*")
        .select(
            "device",
            coalesce(device_class(), lit(OTHER_CLASS)).alias("device_class"),
            "station",
            "reading_date",
            "first_date",
            "days_reported",
            datediff(latest_date(history), "reading_date").alias("days_silent"),
            *names(),
        )
    )


def build_daily_grid(history: DataFrame) -> DataFrame:
    """Return one row per machine and day from its first to its last reading, forward-filling values."""
    fill_cols = ["station", *names()]
    return (
        deduplicate_machine_days(history)
        .selectExpr(
            "device",
            "reading_date",
            f"coalesce(datediff(lead(reading_date) {DEVICE_WINDOW_SQL}, reading_date), 1) AS days",
            *(
                f"last({name}, true) {DEVICE_WINDOW_SQL} AS {name}"
                for name in fill_cols
            ),
        )
        .selectExpr("*", "explode(sequence(0, days - 1)) AS days_since_reading")
        .selectExpr(
            "device",
            "date_add(reading_date, days_since_reading) AS grid_date",
            "days_since_reading",
            *fill_cols,
        )
    )


def build_station_periods(history: DataFrame) -> DataFrame:
    """Build each machine's station history as SCD Type 2 periods; ``valid_to`` is exclusive."""
    daily_readings = deduplicate_machine_days(history.filter("station IS NOT NULL"))
    agg_exprs = {
        "valid_from": "min(reading_date)",
        "last_seen": "max(reading_date)",
        "readings": "count(*)",
    }
    next_start = lead("valid_from").over(
        Window.partitionBy("device").orderBy("valid_from")
    )
    return (
        daily_readings.selectExpr(
            "*", f"station != lag(station) {DEVICE_WINDOW_SQL} AS moved"
        )
        .selectExpr("*", f"count_if(moved) {DEVICE_WINDOW_SQL} AS moves")
        .groupBy("device", "moves", "station")
        .agg(*named_sql(agg_exprs))
        .withColumn("valid_to", next_start)
        .select("device", "valid_from", "station", "valid_to", "last_seen", "readings")
    )


def reporting_gaps(history: DataFrame) -> DataFrame:
    """Find gaps in each machine's reading dates and count the gap days on which other machines reported."""
    device_dates = filter_dated_readings(history).select("device", "reading_date")
    # Index the fleet's distinct dates (few enough for one array) so the count is an index difference.
    fleet_dates = device_dates.agg(
        sort_array(collect_set("reading_date")).alias("dates")
    ).selectExpr("posexplode(dates) AS (fleet_day, reading_date)")
    return (
        device_dates.distinct()
        .join(broadcast_if_small(fleet_dates), "reading_date")
        .selectExpr(
            "device",
            f"date_add(lag(reading_date) {DEVICE_WINDOW_SQL}, 1) AS gap_start",
            "date_sub(reading_date, 1) AS gap_end",
            f"datediff(reading_date, lag(reading_date) {DEVICE_WINDOW_SQL}) - 1 AS missing_days",
            f"fleet_day - lag(fleet_day) {DEVICE_WINDOW_SQL} - 1 AS silent_days",
        )
        .filter("missing_days > 0")
    )
