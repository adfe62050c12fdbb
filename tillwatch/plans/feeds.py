"""Jobs that parse, clean and validate the raw cash and stock feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fleet import FILE_ORDER, STATION_ALIASES
from tillwatch.operators import feed_checks, feeds
from tillwatch.operators.receipts import get_receipt_errors
from tillwatch.operators.rows import match_rows
from tillwatch.plans import DEFAULT_RUN_TIME
from tillwatch.plans.daily import output_folder
from tillwatch.schemas import STACKER_CELLS
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import scan_cash_files, scan_stacker_files
from tillwatch.sources.inputs import Source, open_inputs, read_table


def cash_file_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Parse cash file data lines into named string columns. Files with missing columns are logged."""
    return feeds.cash_cells(read_table(spark, source, "cash_lines"))


def cash_feed_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cash feed as typed readings with normalized station names."""
    return open_inputs(spark, source).cash()


def stacker_feed_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock feed as typed readings with normalized station names."""
    return open_inputs(spark, source).stock()


def feed_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Join the cash feed onto the stock feed to produce one reading per machine and day."""
    return open_inputs(spark, source).feed_readings()


def inbox_readings(
    spark: SparkSession, inbox: str, day: date, aliases: feeds.Aliases = STATION_ALIASES
) -> DataFrame:
    """Load one day's readings directly from the cash and stock CSV files in an inbox directory."""

    def load_cash() -> DataFrame:
        return feeds.clean_cash(
            feeds.cash_cells(scan_cash_files(spark, inbox, [day])), aliases
        )

    def load_stock() -> DataFrame:
        return feeds.clean_stock(scan_stacker_files(spark, inbox, [day]), aliases)

    return feeds.join_feeds(*run_concurrently(spark, [load_cash, load_stock])).drop(
        "file_date"
    )


def feed_validation(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid feed lines with their raw content and failure reason, and return the failures."""
    invalid_cash = feed_checks.find_invalid_cash_lines(
        read_table(spark, source, "cash_lines")
    )
    invalid_stock = feed_checks.find_invalid_stock_rows(
        read_table(spark, source, "stacker_rows")
    )
    quarantine = output_folder(spark, output_dir, run_time).quarantine
    return quarantine.publish(invalid_cash.unionByName(invalid_stock)).drop(
        "raw_content"
    )


def feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile cash and stock rows per machine and day, giving the reason for each mismatch."""
    inputs = open_inputs(spark, source)
    return feed_checks.reconcile_feeds(inputs.cash(), inputs.stock())


def note_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each reported note vault amount with the value computed from its note counts."""
    return feed_checks.audit_note_counts(cash_file_scan(spark, source))


def feed_row_search(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw stock rows that reference a machine or station with a current receipt error."""
    errors = get_receipt_errors(read_table(spark, source, "receipt_events"))
    search_values = errors.selectExpr("explode(array(device, station))")
    stock_rows = read_table(spark, source, "stacker_rows")
    return match_rows(stock_rows, search_values, FILE_ORDER, STACKER_CELLS)
