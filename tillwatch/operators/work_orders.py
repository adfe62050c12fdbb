"""Parse open work orders, track their lifetimes, and look up the levels when they were raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    last,
    sort_array,
    struct,
)

from tillwatch.fleet import WORK_ORDER_FILES, names
from tillwatch.functions.dates import date_from_parts
from tillwatch.functions.text import split_fields
from tillwatch.operators.history import deduplicate_machine_days
from tillwatch.operators.rows import broadcast_if_small, filter_latest_export


def filter_work_order_exports(work_orders: DataFrame) -> DataFrame:
    """Filter rows by export file name prefix, excluding drafts and unrelated files."""
    return work_orders.filter(col("file_name").startswith(WORK_ORDER_FILES))


def lookup_station(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join the location map to add the station: one row per match, or null if unmatched."""
    return orders.join(locations, "location_name", "left")


def parse_open_work_orders(
    work_orders: DataFrame, locations: DataFrame, year: int
) -> DataFrame:
    """Parse the latest export's ``<crew> <M/D> <issue>`` descriptions and add stations."""
    orders = lookup_station(
        filter_latest_export(filter_work_order_exports(work_orders)), locations
    )
    fields = split_fields(
        "short_description", " ", ["crew", "when", "issue"], merge_extra=True
    )
    date_parts = split_fields(fields["when"], "/", ["month", "day"])
    return orders.select(
        "line_no",
        "station",
        col("device_id").alias("device"),
        "short_description",
        fields["crew"].alias("crew"),
        date_from_parts(year, date_parts["month"], date_parts["day"]).alias(
            "date_service"
        ),
        fields["issue"].alias("issue_text"),
        col("detailed_description").alias("description"),
    )


def order_lifetimes(work_orders: DataFrame) -> DataFrame:
    """Compute each order's lifetime across all exports, keyed by machine and short description.

    An order counts as closed on the first export date after the last one that lists it.
    """
    export_rows = filter_work_order_exports(work_orders)
    file_dates = export_rows.groupBy("file_name").agg(
        F.max("modified_at").cast("date").alias("export_date")
    )
    file_dates = broadcast_if_small(file_dates)
    # The collected array stays small: it has at most one entry per calendar day.
    export_dates = file_dates.agg(sort_array(collect_set("export_date")).alias("dates"))
    next_export_dates = export_dates.selectExpr(
        "inline(transform(dates, (day, at) -> (day AS last_seen, get(dates, at + 1) AS closed_on)))"
    )
    return (
        export_rows.selectExpr("file_name", "device_id AS device", "short_description")
        .dropna()
        .join(file_dates, "file_name")
        .groupBy("device", "short_description")
        .agg(
            F.min("export_date").alias("first_seen"),
            F.max("export_date").alias("last_seen"),
            count_distinct("export_date").alias("exports"),
        )
        .join(broadcast_if_small(next_export_dates), "last_seen")
        .selectExpr(
            "device",
            "short_description",
            "first_seen",
            "last_seen",
            "exports",
            "closed_on",
            "datediff(coalesce(closed_on, last_seen), first_seen) AS days_open",
        )
    )


def join_readings_as_of(
    events: DataFrame, history: DataFrame, date_column: str
) -> DataFrame:
    """As-of join each event to its machine's latest reading row on or before the event date.

    Events without a match get nulls. The distinct (machine, date) lookup keys are unioned with the
    daily readings, and the last reading is forward-filled. This avoids a range join, and both sides
    have at most one row per machine and day.
    """
    lookup_keys = events.select("device", date_column).distinct()
    devices = broadcast_if_small(lookup_keys.select("device").distinct())
    readings = deduplicate_machine_days(
        history.join(devices, "device", "left_semi")
    ).select(
        "device",
        col("reading_date").alias(date_column),
        struct("station", "reading_date", *names()).alias("_reading"),
    )
    is_lookup_row = col("_reading").isNull()
    fill_window = (
        Window.partitionBy("device")
        .orderBy(date_column, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_readings = (
        readings.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_answer", last("_reading", ignorenulls=True).over(fill_window))
        .filter(is_lookup_row)
    )
    return events.join(as_of_readings, ["device", date_column], "left").selectExpr(
        *events.columns,
        "_answer.station",
        "_answer.reading_date",
        f"datediff({date_column}, _answer.reading_date) AS reading_age_days",
        *(f"_answer.{name}" for name in names()),
    )
