"""Data quality checks for the raw feeds: invalid lines, unmatched rows and amount mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, lit, struct, to_json, when

from tillwatch.fleet import (
    CASH,
    CASH_FILES,
    COUNTED_DENOMINATIONS,
    DENOMINATIONS,
    FILE_ORDER,
    STACKER_FILES,
)
from tillwatch.functions.dates import date_from_filename, parse_us_date
from tillwatch.functions.text import (
    cell_at,
    csv_cells,
    is_csv_record,
    note_count,
    parse_count,
    parse_number,
)
from tillwatch.operators.feeds import HEADER_SENTINELS, bills, parse_cash_amounts
from tillwatch.operators.layouts import CASH_LAYOUT, resolve_column_positions
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.schemas import STACKER_CELLS, STOCK_CELLS

FINDING_COLUMNS = ("feed", *FILE_ORDER, "reason", "dropped", "raw_content")
AMOUNT_TOLERANCE = 0.005


def find_invalid_cash_lines(lines: DataFrame) -> DataFrame:
    """Return the cash lines that can't be loaded, each with the first matching rejection reason."""
    column_positions = resolve_column_positions(lines, CASH_LAYOUT).select(
        "file_name", "complete", *(f"{name}_at" for name in HEADER_SENTINELS)
    )
    parsed_df = (
        lines.withColumn("cells", csv_cells("line_text"))
        .join(broadcast_if_small(column_positions), "file_name", "left")
        .withColumns(
            {name: cell_at("cells", f"{name}_at") for name in HEADER_SENTINELS}
        )
    )
    is_repeated_header = " OR ".join(
        f"{name} = '{text}'" for name, text in HEADER_SENTINELS.items()
    )
    reason = (
        when(date_from_filename("file_name", CASH_FILES).isNull(), "bad_name")
        .when(expr("complete IS NOT TRUE"), "bad_header")
        .when(expr(f"line_no <= {CASH_LAYOUT.header_rows} OR line_text = ''"), None)
        .when(~is_csv_record("line_text"), "malformed")
        .when(expr(is_repeated_header), None)
        .when(parse_number("nickle").isNull(), "no_count")
    )
    finding_exprs = {
        "feed": lit("cash"),
        "reason": reason,
        "dropped": lit(True),
        "raw_content": col("line_text"),
    }
    return (
        parsed_df.withColumns(finding_exprs)
        .filter("reason IS NOT NULL")
        .select(*FINDING_COLUMNS)
    )


def find_invalid_stock_rows(raw_df: DataFrame) -> DataFrame:
    """Return the invalid stock rows. Only those with an invalid file name are marked as dropped."""
    has_invalid_count = exists(
        array(*STOCK_CELLS.values()),
        lambda cell: ~cell.isin("", "NA") & parse_count(cell).isNull(),
    )
    reason = (
        when(date_from_filename("file_name", STACKER_FILES).isNull(), "bad_name")
        .when(expr("dev_id IS NULL OR dev_id = ''"), "no_device")
        .when(parse_us_date("synchronization").isNull(), "no_date")
        .when(has_invalid_count, "bad_number")
    )
    finding_exprs = {
        "feed": lit("stacker"),
        "reason": reason,
        "dropped": reason == "bad_name",
        "raw_content": to_json(struct(*STACKER_CELLS)),
    }
    return (
        raw_df.withColumns(finding_exprs)
        .filter("reason IS NOT NULL")
        .select(*FINDING_COLUMNS)
    )


def reconcile_feeds(cash: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each typed feed's row count and the match status per file date and device."""
    combined_df = cash.selectExpr(
        "reading_date AS file_date",
        "device",
        "station",
        "true AS is_cash",
        "false AS is_fresh",
    ).unionByName(
        stock.selectExpr(
            "file_date",
            "device",
            "station",
            "false is_cash",
            "reading_date <=> file_date is_fresh",
        )
    )
    station_aggs = {
        "cash_count": "count_if(is_cash)",
        "stacker_count": "count_if(NOT is_cash)",
        "fresh": "bool_or(is_fresh)",
    }
    device_aggs = {
        "met": "bool_or(fresh AND cash_count > 0)",
        "fresh": "bool_or(fresh)",
        "cash_count": "sum(cash_count)",
        "stacker_count": "sum(stacker_count)",
    }
    status_sql = f"""CASE WHEN stacker_count = 0 THEN 'no_stacker_row'
                      WHEN cash_count = 0 AND startswith(device, '{CASH.prefix}') THEN 'no_cash_row'
                      WHEN cash_count = 0 THEN 'stock_only'
                      WHEN NOT fresh THEN 'stale_contact'
                      WHEN NOT met THEN 'station_differs'
                      ELSE 'matched' END AS status"""
    return (
        combined_df.filter("device IS NOT NULL")
        .groupBy("file_date", "device", "station")
        .agg(*named_sql(station_aggs))
        .groupBy("file_date", "device")
        .agg(*named_sql(device_aggs))
        .selectExpr("file_date", "device", "cash_count", "stacker_count", status_sql)
    )


def audit_note_counts(cells: DataFrame) -> DataFrame:
    """Return the published and total note counts per cash line, flagging amount mismatches."""
    bill_counts = {value: bills(value) for value in DENOMINATIONS}
    return (
        parse_cash_amounts(cells)
        .select(
            *FILE_ORDER,
            "file_date",
            "device",
            note_count(bill_counts[value] for value in COUNTED_DENOMINATIONS).alias(
                "notes"
            ),
            note_count(bill_counts.values()).alias("all_notes"),
            note_count(count * value for value, count in bill_counts.items()).alias(
                "counted_value"
            ),
            "bnv",
        )
        .withColumn(
            "mismatch", F.abs(col("bnv") - col("counted_value")) > AMOUNT_TOLERANCE
        )
    )
