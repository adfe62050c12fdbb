"""Tests for the feeds, service issues and daily report, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import (
    assert_rows,
    cash_file,
    cash_line,
    day,
    make_df,
    make_input_df,
    stock_row,
)
from tillwatch.fleet import DENOMINATIONS, get_containers_by_name
from tillwatch.operators import feeds, issues, reports
from tillwatch.operators.receipts import sessionise_errors, get_receipt_errors
from tillwatch.operators.rows import match_rows
from tillwatch.operators.work_orders import parse_open_work_orders


def parse_cash_lines(spark, *lines: str):
    rows = cash_file("cash-on-hand.220207.csv", *lines)
    return feeds.cash_cells(make_input_df(spark, "cash_lines", rows))


def make_export_df(spark, table_name: str, file_name: str, *rows: dict):
    metadata = {"file_name": file_name, "modified_at": datetime(2022, 2, 7)}
    numbered_rows = (
        {**metadata, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, start=3)
    )
    return make_input_df(spark, table_name, numbered_rows)


def test_cash_lines_are_parsed_into_typed_readings(spark):
    cells = parse_cash_lines(
        spark, cash_line("Community ", "2211", 350), cash_line("Hynes", "2212", "n/a")
    )
    cash = feeds.clean_cash(cells).drop("file_name")
    assert_rows(
        cash,
        [(3, "Community College", day(0), "2211", 350, 1000, 640, 120.5, 1392, 66)],
    )
    assert_rows(
        feeds.clean_cash(cells, denominations=DENOMINATIONS).select("notes"), [(77,)]
    )


def test_cash_file_with_missing_column_is_logged_and_skipped(spark, caplog):
    rows = cash_file("cash-on-hand.220207-short.csv", cash_line("Quay", "2211", 1))
    rows[0]["line_text"] = rows[0]["line_text"].removesuffix(",")
    assert feeds.cash_cells(make_input_df(spark, "cash_lines", rows)).isEmpty()
    assert "cash-on-hand.220207-short.csv" in caplog.text


def test_every_incomplete_cash_file_is_reported(spark, caplog):
    files = [f"cash-on-hand.220207-{i}.csv" for i in range(25)]
    lines = [{"file_name": name, "line_no": 1, "line_text": "Device"} for name in files]
    assert feeds.cash_cells(make_input_df(spark, "cash_lines", lines)).isEmpty()
    assert all(name in caplog.text for name in files)
    assert_rows(spark.read.parquet(caplog.messages[0].rpartition(" ")[2]), zip(files))


def test_feeds_are_deduplicated_and_left_joined_from_stock(spark):
    cash_rows = [
        (None, "a", 1),
        (None, "a", 2),
        ("Quay", "stale", 3),
        ("Quay", "cash only", 4),
    ]
    cash = feeds.clean_cash(
        parse_cash_lines(spark, *(cash_line(*cells) for cells in cash_rows))
    )
    stock_rows = [
        stock_row("stacker.220207-b.csv", 2, None, "a", "2/7/2022", "20"),
        stock_row("stacker.220207-a.csv", 9, None, "a", "2/7/2022", "10"),
        stock_row("stacker.220207-a.csv", 2, "Quay", "stale", "2/6/2022", "30"),
    ]
    stock = feeds.clean_stock(make_input_df(spark, "stacker_rows", stock_rows))
    columns = ("device", "nickle", "lum9")
    assert_rows(
        feeds.join_feeds(cash, stock).select(*columns),
        [("a", 1, 10), ("stale", None, 30)],
    )
    assert_rows(
        feeds.get_latest_feed_readings(cash, stock).select(*columns),
        [("a", 2, 20), ("stale", None, 30)],
    )


def test_report_flags_device_only_if_first_receipt_error_is_on_same_day(spark):
    times = [("a", "2/6/2022 18:02"), ("a", "2/7/2022 5:40"), ("b", "2/7/2022 5:41")]
    rows = ({"device": device, "event_time": time} for device, time in times)
    errors = get_receipt_errors(
        make_export_df(spark, "receipt_events", "event-detail.1.csv", *rows)
    )
    report = make_df(
        spark, "device string, reading_date date", ("a", day(0)), ("b", day(0))
    )
    flagged = reports.attach_receipt_errors(
        report, issues.tag_receipt_errors(errors, day(0))
    )
    assert_rows(flagged.select("device", "rr"), [("a", None), ("b", "RR")])


def test_sessionise_errors_keeps_sixty_minute_gap_in_same_episode(spark):
    times = ["0:59", "1:59", "1:59", "3:00"]
    rows = ({"device": "a", "event_time": f"2/7/2022 {time}"} for time in times)
    episodes = sessionise_errors(
        make_export_df(spark, "receipt_events", "event-detail.1.csv", *rows)
    )
    assert_rows(episodes.select("event_count"), [(2,), (1,)])


def test_work_orders_are_concatenated_per_device_in_file_order(spark):
    export_df = make_export_df(
        spark,
        "work_orders",
        "wm_order.csv",
        {
            "device_id": "a",
            "short_description": "Crew 3/21 jam",
            "detailed_description": "Stuck.",
        },
        {
            "device_id": "a",
            "short_description": "Crew 3/2 full",
            "location_name": "Quay in",
        },
    )
    locations = make_input_df(
        spark, "location_map", [{"location_name": "Quay in", "station": "Quay"}]
    )
    orders = parse_open_work_orders(export_df, locations, 2023)
    columns = ("station", "issue", "description", "container", "date_service")
    assert_rows(
        issues.collapse_work_orders(orders, day(0)).select(*columns),
        [(None, "Crew 3/21 jamCrew 3/2 full", None, "wo", date(2023, 3, 21))],
    )
    nulls_skipped_df = issues.collapse_work_orders(orders, day(0), skip_nulls=True)
    assert_rows(nulls_skipped_df.select("description"), [("Stuck.",)])


def test_empty_descriptions_concatenate_to_empty_string_not_null(spark):
    blank_order = {"short_description": "", "detailed_description": ""}
    export_df = make_export_df(
        spark, "work_orders", "wm_order.csv", blank_order, blank_order
    )
    orders = parse_open_work_orders(
        export_df, make_input_df(spark, "location_map", []), 2022
    )
    collapsed = issues.collapse_work_orders(orders, day(0))
    assert_rows(collapsed.select("device", "issue", "description"), [(None, "", "")])


def test_empty_forecast_leaves_all_rows_unflagged(spark):
    report = make_df(spark, "device string", ("a",), (None,))
    forecast = make_df(spark, "device string, container string")
    flagged = reports.flag_cells(report, forecast, get_containers_by_name("cv"))
    assert_rows(flagged, [("a", False), (None, False)])


def test_filter_month_matches_both_year_and_month(spark):
    dates = [
        date(2021, 2, 9),
        date(2022, 1, 31),
        date(2022, 2, 28),
        date(2022, 3, 1),
        None,
    ]
    readings = make_df(
        spark, "reading_date date", *((reading_date,) for reading_date in dates)
    )
    assert_rows(reports.filter_month(readings, day(0)), [(date(2022, 2, 28),)])


def test_match_rows_compares_columns_as_strings(spark):
    df = make_df(
        spark, "id int, a string, b int", (1, "7", 7), (2, "7 ", None), (3, None, 7)
    )
    matches = match_rows(df, make_df(spark, "value int", (7,), (7,), (None,)), ["id"])
    assert_rows(matches, [(1, ["a", "b"]), (3, ["b"])])
