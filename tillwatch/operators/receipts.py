"""Receipt printer errors: current errors, error episodes and most frequent descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, timestamp_diff, trim

from tillwatch.fleet import FILE_ORDER, RECEIPT_FILES
from tillwatch.functions.dates import parse_us_date, parse_us_time
from tillwatch.functions.text import ascii_lower
from tillwatch.operators.layouts import RECEIPT_LAYOUT
from tillwatch.operators.rows import dedup_keep_first, filter_latest_export

IS_EXPORT = f"file_name LIKE '{RECEIPT_FILES}.%.csv'"
IS_DATA_ROW = f"line_no > {RECEIPT_LAYOUT.header_rows}"


def get_receipt_errors(events: DataFrame) -> DataFrame:
    """Return each device's first row in the latest export, which may not be its latest event."""
    latest_export = filter_latest_export(events.filter(IS_EXPORT)).filter(IS_DATA_ROW)
    return dedup_keep_first(latest_export, ["device"], ["line_no"]).select(
        "device",
        col("locality").alias("station"),
        parse_us_date("event_time").alias("event_date"),
        col("event_description").alias("description"),
        *FILE_ORDER,
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return rows from all exports that have a device and a valid timestamp, keeping duplicates."""
    return (
        events.filter(f"{IS_EXPORT} AND {IS_DATA_ROW} AND device IS NOT NULL")
        .withColumn("occurred_at", parse_us_time("event_time"))
        .filter("occurred_at IS NOT NULL")
        .selectExpr(
            "locality AS station",
            "device",
            "occurred_at",
            "event_description description",
        )
    )


def sessionise_errors(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Sessionise each device's distinct events into episodes, split at gaps over ``gap_minutes``.

    Events in the same ``gap_minutes`` time bucket always share an episode. They are pre-aggregated,
    so the window processes one row per device and bucket regardless of burst size.
    """
    minute_offset = "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', occurred_at)"
    time_buckets = (
        filter_valid_events(events)
        .select("device", "occurred_at", "description")
        .distinct()
        .groupBy("device", expr(f"{minute_offset} DIV {gap_minutes}").alias("block"))
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            count("*").alias("events"),
        )
    )
    device_window = Window.partitionBy("device").orderBy("block")
    idle_minutes = timestamp_diff(
        "MINUTE", lag("last_at").over(device_window), "first_at"
    )
    return (
        time_buckets.withColumn("after_silence", idle_minutes > gap_minutes)
        .withColumn("episode", count_if("after_silence").over(device_window))
        .groupBy("device", "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("events").alias("event_count"),
        )
        .drop("episode")
    )


def find_frequent_errors(events: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the error descriptions that occur in at least one in ``one_in_n`` exported rows.

    Case and surrounding spaces are ignored. Counts are exact: common descriptions are partially
    aggregated before the shuffle, and rare ones are evenly distributed.
    """
    counts = (
        events.filter(f"{IS_EXPORT} AND {IS_DATA_ROW}")
        .select(ascii_lower(trim("event_description")).alias("description"))
        .filter("description != ''")
        .groupBy("description")
        .agg(count("*").alias("estimated_rows"))
    )
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        f"estimated_rows * {one_in_n} >= total_rows"
    )
