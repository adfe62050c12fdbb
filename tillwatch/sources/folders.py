"""Discover and read the raw files that source systems deliver to landing folders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fleet import CASH_FILES, RECEIPT_FILES, STACKER_FILES, WORK_ORDER_FILES
from tillwatch.functions.dates import period_labels
from tillwatch.operators.layouts import (
    HISTORY_LAYOUT,
    RECEIPT_LAYOUT,
    STACKER_LAYOUT,
    WORK_ORDER_LAYOUT,
    Layout,
    read_layout,
)
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.schemas import INPUT_TABLES, STATUS_TABLE
from tillwatch.sources.file_sets import FileSet
from tillwatch.sources.text_files import RecordScan, scan_lines


def _glob_alternatives(values: Iterable[str]) -> str:
    """Build a glob matching any of ``values``. If there are none, use a slash, which matches no file name."""
    return "{" + (",".join(sorted(set(values))) or "/") + "}"


def _read_columns(scan: RecordScan, layout: Layout) -> DataFrame:
    return read_layout(scan.records(), layout, headers=scan.headers(), all_records=True)


def _require_files(spark: SparkSession, path: str) -> FileSet:
    files = FileSet(spark, path)
    if files.listing().isEmpty():
        raise FileNotFoundError(f"{path} is missing or empty")
    return files


def dated_files(
    spark: SparkSession,
    folder: str,
    prefixes: Iterable[str],
    days: Sequence[date] | None = None,
) -> FileSet:
    """Return the ``<prefix>.<yymmdd>*.csv`` files directly in ``folder``, optionally filtered to ``days``."""
    date_glob = (
        "[0-9]" * 6
        if days is None
        else _glob_alternatives(period_labels(day).stamp for day in days)
    )
    return FileSet(spark, folder, f"{_glob_alternatives(prefixes)}.{date_glob}*.csv")


def scan_cash_files(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read cash files into the ``cash_lines`` schema, optionally filtered to ``days``."""
    return scan_lines(dated_files(spark, folder, [CASH_FILES], days))


def scan_stacker_files(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read stock files into the ``stacker_rows`` schema, optionally filtered to ``days``."""
    return _read_columns(
        RecordScan(dated_files(spark, folder, [STACKER_FILES], days)), STACKER_LAYOUT
    )


def scan_exports(files: FileSet, layout: Layout, newest_only: bool = True) -> DataFrame:
    """Read records from the latest file or all files, adding each file's ``modified_at`` (UTC)."""
    if newest_only:
        files = files.newest()
    df = _read_columns(RecordScan(files), layout)
    return df.join(broadcast_if_small(files.listing().drop("size")), "file_name")


def scan_receipt_export(
    spark: SparkSession, folder: str, newest_only: bool = True
) -> DataFrame:
    """Read receipt error exports into the ``receipt_events`` schema."""
    files = FileSet(spark, folder, f"{RECEIPT_FILES}.*.csv")
    return scan_exports(files, RECEIPT_LAYOUT, newest_only).select(
        *INPUT_TABLES["receipt_events"].names
    )


def scan_work_orders(
    spark: SparkSession, folder: str, newest_only: bool = True
) -> DataFrame:
    """Read work order exports into the ``work_orders`` schema."""
    files = FileSet(spark, folder, f"{WORK_ORDER_FILES}*")
    return scan_exports(files, WORK_ORDER_LAYOUT, newest_only).select(
        *INPUT_TABLES["work_orders"].names
    )


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the full status history from a CSV file or a folder of CSV files.

    ``row_id`` is ordered by file name, then by position in the file. Empty fields and ``NA`` become null.
    A missing column, or a value that cannot be cast to its column's type, raises an error.
    """

    def build_cast_expr(name: str) -> str:
        data_type = STATUS_TABLE[name].dataType.simpleString()
        # The lambda keeps the casts out of the scan's generated method. Otherwise that method exceeds
        # the JVM's JIT size limit, and every record is parsed in interpreted mode.
        message = f"format_string('record %d of %s has a bad {name}', at, file_name)"
        error = f"transform(array(line_no), at -> raise_error({message}))[0]"
        return f"CASE WHEN {name} != 'NA' THEN coalesce(try_cast({name} AS {data_type}), {error}) END"

    scan = RecordScan(_require_files(spark, path))
    df = scan.numbered(_read_columns(scan, HISTORY_LAYOUT), "row_id")
    return df.select(
        "row_id",
        *named_sql({name: build_cast_expr(name) for name in STATUS_TABLE.names}),
    )


def scan_dimension(
    spark: SparkSession, folder: str, name: str, layout: Layout
) -> DataFrame:
    """Read a manually maintained dimension CSV as string columns. Unlike feed files, it must exist."""
    return _read_columns(
        RecordScan(_require_files(spark, f"{folder}/{name}")), layout
    ).select(*layout.columns)
