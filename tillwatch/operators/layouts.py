"""Column layouts for the raw CSV feeds, and functions to parse lines with them.

Column order varies between files of the same feed, and some columns have blank headers, so column
positions are resolved from each file's own header.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tillwatch.fleet import FILE_ORDER
from tillwatch.functions.text import cell_at, csv_cells, is_csv_record
from tillwatch.operators.rows import (
    MissingColumnError,
    broadcast_within_limit,
    total_bytes,
)
from tillwatch.schemas import STATUS_TABLE, STATUS_TABLE_HEADERS
from tillwatch.session import checkpoint, scratch_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlankHeader:
    """Reference to the column with the n-th blank header (1-based)."""

    nth: int


@dataclass(frozen=True)
class Layout:
    """A feed's required columns, mapped to their source headers, and its header row count."""

    feed: str
    columns: Mapping[str, str | BlankHeader]
    header_rows: int = 1


# Header names exactly as the source systems write them.
CASH_LAYOUT = Layout(
    "cash",
    {
        "station": "Station Name",
        "device": "Device",
        "nickle": "Coins in Hopper",
        "qtr": BlankHeader(2),
        "dollar": BlankHeader(4),
        "cv": "CV Amount ($)",
        "bnv": "BNV Amount ($)",
        "bills_1": "Bills in BNV",
        "bills_2": BlankHeader(13),
        "bills_5": BlankHeader(14),
        "bills_10": BlankHeader(15),
        "bills_20": BlankHeader(16),
        "bills_50": BlankHeader(17),
        "bills_100": BlankHeader(18),
    },
    header_rows=2,
)
STACKER_LAYOUT = Layout(
    "stock",
    {
        "locality": "Locality",
        "dev_id": "DevID",
        "synchronization": "Synchronization",
        "rem_stacker5": "RemStacker5",
        "rem_stacker6": "RemStacker6",
        "rem_stacker9": "RemStacker9",
        "rem_stacker10": "RemStacker10",
        "rem_stacker13": "RemStacker13",
        "rem_stacker14": "RemStacker14",
    },
)
RECEIPT_LAYOUT = Layout(
    "receipt error",
    {
        "locality": "Locality",
        "device": BlankHeader(1),
        "event_time": "Date",
        "event_description": "Event Description",
    },
    header_rows=2,
)
WORK_ORDER_LAYOUT = Layout(
    "work order",
    {
        "location_name": "Location",
        "device_id": "Device ID",
        "symptom_code": "Symptom Code",
        "short_description": "Short description",
        "detailed_description": "Detailed description",
    },
)
HISTORY_LAYOUT = Layout(
    "history",
    {name: STATUS_TABLE_HEADERS.get(name, name) for name in STATUS_TABLE.names},
)

# Layouts of the manually maintained lookup tables, keyed by table name.
LIST_LAYOUTS = {
    "station_aliases": Layout("alias", {"alias_name": "Alias", "station": "Station"}),
    "location_map": Layout(
        "location", {"location_name": "Location", "station": "Station"}
    ),
    "device_schedule": Layout(
        "schedule",
        {"device": "Device", "station": "Station", "service_day": "Service_Day"},
    ),
    "service_calendar": Layout(
        "calendar",
        {
            "calendar_date": "Date",
            "weekly": "Weekly",
            "every_other": "Every_other",
            "biweekly": "biweekly",
            "triweekly": "triweekly",
        },
    ),
}


def _header_index_sql(header: str | BlankHeader) -> str:
    if isinstance(header, BlankHeader):
        return f"get(blanks, {header.nth - 1})"
    escaped = header.replace("\\", "\\\\").replace("'", "\\'")
    return f"int(nullif(array_position(headers, '{escaped}'), 0) - 1)"


def resolve_column_positions(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return column indexes and a ``complete`` flag for each file that has a first line.

    The checkpoint prevents filter pushdown from running the header parsing on every line.
    """
    cells = when(is_csv_record("line_text"), csv_cells("line_text"))
    index_exprs = {
        f"{name}_at": _header_index_sql(header)
        for name, header in layout.columns.items()
    }
    return checkpoint(
        lines.filter("line_no = 1")
        .select("file_name", cells.alias("headers"))
        .selectExpr(
            "*",
            "array_compact(transform(headers, (h, i) -> IF(h = '', i, NULL))) blanks",
        )
        .selectExpr(
            "file_name", *(f"{expr} AS {alias}" for alias, expr in index_exprs.items())
        )
        .selectExpr("*", f"{' + '.join(index_exprs)} IS NOT NULL AS complete")
    )


def read_layout(
    lines: DataFrame,
    layout: Layout,
    skip_incomplete: bool = False,
    headers: DataFrame | None = None,
    all_records: bool = False,
) -> DataFrame:
    """Parse (``file_name``, ``line_no``, ``line_text``) into the layout's columns as raw strings.

    Header rows, empty lines and lines with malformed quoting are dropped. Files with missing columns
    raise ``MissingColumnError``, or are logged and skipped if ``skip_incomplete`` is set. Either way,
    their names are written to a Parquet report whose path is in the message. Pass the files' first
    lines as ``headers`` to avoid scanning for them. Set ``all_records`` to skip line validation when
    no line is empty or malformed.
    """
    positions = resolve_column_positions(lines if headers is None else headers, layout)
    size_bytes, incomplete_count = positions.agg(
        total_bytes(positions), count_if(~col("complete"))
    ).first()
    if incomplete_count:
        incomplete_files = (
            positions.filter("NOT complete").select("file_name").orderBy("file_name")
        )
        report_path = scratch_folder(lines.sparkSession, "incomplete-files")
        incomplete_files.write.parquet(report_path)
        message = f"{incomplete_count} {layout.feed} file(s) lack a column; they are listed in {report_path}"
        if not skip_incomplete:
            raise MissingColumnError(
                f"{message}, starting with {incomplete_files.first().file_name}"
            )
        logger.warning(message)
        for file in incomplete_files.toLocalIterator():
            logger.warning("skipping %s", file.file_name)

    records = (
        lines
        if all_records
        else lines.filter("line_text != ''").filter(is_csv_record("line_text"))
    )
    return (
        records.filter(f"line_no > {layout.header_rows}")
        .select(*FILE_ORDER, csv_cells("line_text").alias("cells"))
        .join(
            broadcast_within_limit(positions.filter("complete"), size_bytes),
            "file_name",
        )
        .withColumns({name: cell_at("cells", f"{name}_at") for name in layout.columns})
        .select(*FILE_ORDER, *layout.columns)
    )
