"""Tests for raw file ingestion and CSV round trips. All file contents are synthetic."""

from __future__ import annotations

import os
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    CASH_HEADER,
    CASH_SUBHEADER,
    assert_rows,
    cash_line,
    csv_line,
    day,
    collect_rows,
    settings,
)
from tillwatch.fleet import names
from tillwatch.operators.layouts import LIST_LAYOUTS, STACKER_LAYOUT, WORK_ORDER_LAYOUT
from tillwatch.operators.rows import MissingColumnError
from tillwatch.plans.feeds import inbox_readings
from tillwatch.plans.issues import (
    newest_receipt_export,
    newest_work_order_export,
    work_order_lifetimes,
)
from tillwatch.session import checkpoint
from tillwatch.sources import folders, text_files
from tillwatch.sources.file_sets import FileSet
from tillwatch.sources.inputs import FileInputs, read_table

STOCK_HEADER = csv_line(*STACKER_LAYOUT.columns.values())
ORDER_HEADER = csv_line(*WORK_ORDER_LAYOUT.columns.values())
EDGE_CASE_TEXTS = [
    " a ",
    "a,b",
    '"',
    '""x',
    "\\",
    '\\"',
    "点検 ⚠",
    "#a",
    "\ta\t",
    "\0a\0",
    " NA",
]
EDGE_CASE_TEXTS += ["a\nb", "a\r\n\r\nb", "a\r", "\n", "a b\x85"]

# Read files in 2 KiB splits, each of which must be readable independently.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": 2048}
parametrize_file_splits = pytest.mark.parametrize(
    "splitting", [{}, SMALL_SPLITS], ids=["whole", "split"]
)


def write(
    path: Path, *lines: str, modified: int | None = None, newline: str = "\r\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + newline for line in lines).encode())
    if modified:
        os.utime(path, (modified, modified))


@parametrize_file_splits
def test_free_text_round_trips_in_order(spark, tmp_path, splitting):
    rng = random.Random(2)
    records = [rng.choices([None, *EDGE_CASE_TEXTS], k=5) for _ in range(200)]
    records[70][4] = 'log "line"\r\n' * 700
    lines = [csv_line(*cells) for cells in records]
    name = "wm_order [1] 5%+{a}.csv"
    write(tmp_path / name, "\ufeff" + ORDER_HEADER, *lines[:9], "", *lines[9:], "")
    with settings(spark, splitting):
        result = newest_work_order_export(spark, str(tmp_path))
        assert_rows(
            result, [(name, i, *cells) for i, cells in enumerate(records, start=1)]
        )


@parametrize_file_splits
def test_deduplication_keeps_first_row_per_key_in_large_files(
    spark, tmp_path, splitting
):
    devices = [f"221{number}" for number in range(5)] * 40
    cash = [cash_line("Quay", device, i) for i, device in enumerate(devices)]
    stock = [
        csv_line("Quay", device, "2/7/2022", *[i] * 6)
        for i, device in enumerate(devices)
    ]
    write(
        tmp_path / "cash-on-hand.220207.csv", CASH_HEADER, CASH_SUBHEADER, '"cut', *cash
    )
    write(tmp_path / "stacker.220207 b.csv", STOCK_HEADER, *stock, newline="\n")
    write(tmp_path / "stacker.220207!a.csv", STOCK_HEADER, *reversed(stock))
    ignored_line = csv_line("Quay", "stray", "2/7/2022", *[1] * 6)
    for name in (
        "stacker.220206.csv",
        "stacker.220207.csv.tmp",
        "stacker.220207.csv/stacker.220207.csv",
    ):
        write(tmp_path / name, STOCK_HEADER, ignored_line)
    with settings(spark, splitting):
        readings = inbox_readings(spark, str(tmp_path), day(0)).select(
            "device", "nickle", "lum14"
        )
        assert_rows(readings, [(f"221{i}", i, i) for i in range(5)])


def test_selects_latest_export_and_breaks_ties_by_smallest_file_name(spark, tmp_path):
    files = {"z.csv": 1000, "b.csv": 2000, "a.csv": 2000, "c.csv.tmp": 3000}
    for name, modified in files.items():
        lines = [
            "Date,Locality,,Extra,Event Description",
            "x,x,x,x,x",
            f"1/2/2022,Quay,9,,{name}",
        ]
        write(tmp_path / f"event-detail.{name}", *lines, modified=modified)
    expected = [("event-detail.a.csv", 1, "Quay", "9", "1/2/2022", "a.csv")]
    assert_rows(newest_receipt_export(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("scan", [text_files.scan_lines, text_files.scan_records])
def test_no_rows_are_lost_when_split_size_changes_during_scan(
    spark, tmp_path, monkeypatch, scan
):
    lines = [f"row {i}" for i in range(1, 2001)]
    write(tmp_path / "large.csv", *lines)
    split_bytes = iter([3001, 5003])

    def checkpoint_and_change_split_size(df):
        checkpointed_df = checkpoint(df)
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(split_bytes))
        return checkpointed_df

    monkeypatch.setattr(text_files, "checkpoint", checkpoint_and_change_split_size)
    with settings(spark, SMALL_SPLITS):
        result = scan(FileSet(spark, str(tmp_path), "*.csv"))
    assert next(split_bytes, None) is None
    assert_rows(result.select("line_no", "line_text"), enumerate(lines, start=1))


@pytest.mark.parametrize(
    "middle", ["08:00", "[a]:*", "x" * 238], ids=["colon", "glob", "longest"]
)
def test_reads_export_with_edge_case_name_and_ignores_unrelated_file(
    spark, tmp_path, middle
):
    latest_file = f"event-detail.{middle}.csv"
    for name, modified in {
        "event-detail.old.csv": 1,
        latest_file: 2,
        "note 08:00.txt": 3,
    }.items():
        lines = ["Locality,,Date,Event Description", "x,x,x,x", f"Quay,{modified},,"]
        write(tmp_path / name, *lines, modified=1000 * modified)
    result = newest_receipt_export(spark, str(tmp_path))
    assert_rows(result.select("file_name", "device"), [(latest_file, "2")])


def test_work_order_lifetimes_reads_all_export_files(spark, tmp_path):
    for week in (1, 2):
        path = tmp_path / "work_orders" / f"wm_order{week}.csv"
        write(path, ORDER_HEADER, "Quay,a,,jam,", modified=week * 7 * 86_400)
    lifetimes = work_order_lifetimes(spark, FileInputs(spark, str(tmp_path)))
    assert_rows(
        lifetimes, [("a", "jam", date(1970, 1, 8), date(1970, 1, 15), 2, None, 7)]
    )


def test_returns_empty_dataframe_when_no_files_exist(spark, tmp_path):
    assert inbox_readings(spark, str(tmp_path / "absent"), day(0)).isEmpty()
    assert newest_receipt_export(spark, str(tmp_path)).isEmpty()


def test_missing_header_column_raises(spark, tmp_path):
    write(
        tmp_path / "wm_order.csv",
        ORDER_HEADER.replace("Symptom Code", "Code"),
        "a,b,c,d,e",
    )
    with pytest.raises(MissingColumnError, match="wm_order.csv"):
        newest_work_order_export(spark, str(tmp_path))


@pytest.mark.parametrize("line", ['a,b,c,12" screen,e', 'a,b,c,"never closed,e'])
def test_unbalanced_quote_raises_instead_of_dropping_rows(spark, tmp_path, line):
    write(tmp_path / "wm_order.csv", ORDER_HEADER, line, "a,b,c,d,e")
    with pytest.raises(Exception, match="record 2 of wm_order.csv is ill-quoted"):
        newest_work_order_export(spark, str(tmp_path))


def test_scan_history_preserves_row_order_across_splits(spark, tmp_path):
    header = csv_line("Service_Day", "Station", "Date", "Device", *names())
    lines = (
        csv_line("NA", "Quay", day(0), "0221", i, *["NA"] * 11) for i in range(300)
    )
    write(tmp_path / "history.csv", header, *lines)
    with settings(spark, SMALL_SPLITS):
        history = folders.scan_history(spark, str(tmp_path / "history.csv"))
        sorted_rows = collect_rows(
            history.orderBy("row_id").select("device", "nickle", "lum14")
        )
    assert sorted_rows == [("0221", i, None) for i in range(300)]


def test_scan_history_raises_on_missing_column(spark, tmp_path):
    write(
        tmp_path / "history.csv", csv_line("Service_Day", "Station", "Date", *names())
    )
    with pytest.raises(MissingColumnError, match="history.csv"):
        folders.scan_history(spark, str(tmp_path))


def test_scan_dimension_raises_on_missing_file_or_columns(spark, tmp_path):
    layout = LIST_LAYOUTS["device_schedule"]
    with pytest.raises(FileNotFoundError):
        folders.scan_dimension(spark, str(tmp_path), "list.csv", layout)
    write(tmp_path / "list.csv", "Device,Day", "1,Mon")
    with pytest.raises(MissingColumnError, match="list.csv"):
        folders.scan_dimension(spark, str(tmp_path), "list.csv", layout)


def test_numeric_device_ids_are_cast_to_string(spark, tmp_path):
    table = pa.table(
        {"device": [2210000001.0], "station": ["Quay"], "service_day": ["Mon"]}
    )
    pq.write_table(table, tmp_path / "device_schedule.parquet")
    schedule = read_table(spark, str(tmp_path), "device_schedule")
    assert_rows(schedule, [("2210000001", "Quay", "Mon")])
