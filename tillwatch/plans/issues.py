"""Jobs that process the receipt-error and work-order exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import outages, receipts, work_orders
from tillwatch.operators.layouts import RECEIPT_LAYOUT, WORK_ORDER_LAYOUT
from tillwatch.plans import DEFAULT_RUN_TIME
from tillwatch.plans.series import stored_series
from tillwatch.session import checkpoint
from tillwatch.sources.folders import scan_receipt_export, scan_work_orders
from tillwatch.sources.inputs import Source, open_inputs, read_table


def receipt_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's first receipt-printer error in the latest export."""
    return receipts.get_receipt_errors(
        open_inputs(spark, source).current("receipt_events")
    )


def receipt_error_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionise receipt errors across all exports, to count outages rather than messages."""
    return receipts.sessionise_errors(read_table(spark, source, "receipt_events"))


def frequent_receipt_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Find error messages that account for at least 0.5% of all exported errors."""
    return receipts.find_frequent_errors(read_table(spark, source, "receipt_events"))


def newest_receipt_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest receipt-error CSV in a folder and number its records."""
    return scan_receipt_export(spark, folder).selectExpr(
        "file_name",
        f"line_no - {RECEIPT_LAYOUT.header_rows} AS record_no",
        "locality AS station",
        "device",
        "event_time",
        "event_description AS description",
    )


def newest_work_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest work-order CSV in a folder and number its records, preserving their text."""
    record_no_expr = f"line_no - {WORK_ORDER_LAYOUT.header_rows} AS record_no"
    records = scan_work_orders(spark, folder)
    return records.selectExpr("file_name", record_no_expr, *WORK_ORDER_LAYOUT.columns)


def work_orders_parsed(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Parse the station, crew, service date and issue of each open work order."""
    orders = open_inputs(spark, source).current("work_orders")
    locations = read_table(spark, source, "location_map")
    return work_orders.parse_open_work_orders(orders, locations, run_time.year)


def work_order_lifetimes(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each work order first appeared in the exports and when it was closed."""
    return work_orders.order_lifetimes(read_table(spark, source, "work_orders"))


def levels_at_work_order(spark: SparkSession, source: Source) -> DataFrame:
    """Join each work order to its device's latest reading as of the order's first-seen date."""
    lifetimes = work_order_lifetimes(spark, source)
    orders = checkpoint(lifetimes.select("device", "short_description", "first_seen"))
    history = read_table(spark, source, "level_history")
    return work_orders.join_readings_as_of(orders, history, "first_seen")


def idle_machine_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods when a device reported but had no sales, with station activity and work-order counts."""
    series = stored_series(spark, source, outages.SALES_INDICATOR_CONTAINERS)
    return outages.with_order_counts(
        outages.find_idle_outages(series), work_order_lifetimes(spark, source)
    )
