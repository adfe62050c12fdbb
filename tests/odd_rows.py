"""Edge-case rows to append to the sample fleet data. All rows, including malformed text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    CASH_HEADER,
    TABLES,
    cash_file,
    cash_line,
    day,
    stock_row,
    write_inputs,
)
from tillwatch.fleet import names

# The last two sort differently by code point than by UTF-16 code unit.
STATIONS = [
    None,
    "",
    " ",
    "NA",
    'Quay "A", East',
    "Two\nlines",
    "back\\slash",
    "\uffee",
    "\U0001f689",
]
DEVICES = [None, "", "221", "2219 ", "2229", "999", "221é"]
VALUES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -7.0,
    0.0,
    0.0,
    10.0,
    10.0,
    39.5,
    99999.0,
]


def _generate_history_rows(rng: random.Random) -> Iterator[dict]:
    for i in range(900):
        yield {
            "row_id": (-1) ** i * (10**12 + i),
            "station": rng.choice(STATIONS),
            "reading_date": rng.choice([None, day(-365), *map(day, range(-45, 0))]),
            "device": rng.choice(DEVICES),
            **{
                name: rng.choice(VALUES) if rng.random() < 0.4 else rng.uniform(0, 320)
                for name in names()
            },
        }


def _generate_cash_rows(rng: random.Random) -> Iterator[dict]:
    raw_values = ["", "n/a", "-.5x", "1,,2.5.7", "$0", " 12 ", "5c", "a-7"]
    lines = [
        cash_line(s, d, rng.choice(raw_values)) for s in STATIONS[:5] for d in DEVICES
    ]
    lines += [
        '"open,221',
        'mid"quote,221,5',
        '"a"b,221,5',
        ",",
        '""',
        " ",
        "Cut,2219 ,4",
        CASH_HEADER,
    ]
    yield from cash_file("cash-on-hand.220207 late.csv", *lines)
    yield from cash_file("cash-on-hand.220206.csv", *lines[::3])
    yield from cash_file("Cash-on-hand.220207.csv", lines[0])
    yield from cash_file("cash-on-hand.220207-headless.csv", lines[0])[1:]


def _generate_stock_rows(rng: random.Random) -> Iterator[dict]:
    contact_dates = [
        "2/7/2022",
        "02/07/20229",
        "2/6/2022 x",
        "2/30/2022",
        " 2/7/2022",
        "2/7/22",
        None,
    ]
    counts = [None, "", "NA", " 12 ", "1e3", "5.", "-3", "39", "40", "300.0", "7\n"]
    for file_name in (
        "stacker.220207 late.csv",
        "stacker.220206.csv",
        "stacker.22020.csv",
    ):
        for line_no in range(2, 120):
            fields = (
                rng.choice(options)
                for options in (STATIONS, DEVICES, contact_dates, counts)
            )
            yield stock_row(file_name, line_no, *fields)


def _generate_receipt_rows(rng: random.Random) -> Iterator[dict]:
    event_times = [
        "2/7/2022 0:00",
        "2/7/2022 1:00",
        "2/7/2022 2:01",
        "3/13/2022 2:30",
        "2/7/2022 7:61",
    ]
    event_times += ["2/7/2022 25:00", "2/7/2022 1:00 ", "2/7/2022", None]
    for line_no in range(100_000, 100_080):
        yield {
            "file_name": "event-detail.220207.csv",
            "modified_at": datetime(2022, 2, 1),
            "line_no": line_no,
            "locality": rng.choice(STATIONS),
            "device": rng.choice(DEVICES),
            "event_time": rng.choice(event_times),
            "event_description": rng.choice(
                [None, "", " ", " ÉCHEC Jam ", "Échec JAM", "\tjam"]
            ),
        }


def _generate_work_order_rows(rng: random.Random, file_name: str) -> Iterator[dict]:
    summaries = [
        "",
        "Crew",
        "Crew 2/29 x",
        " 2/7 a  b",
        "Crew  2/7",
        "Crew 2/7/9 ",
        "Crew 002/7 x",
    ]
    for line_no in range(100_000, 100_030):
        yield {
            "file_name": file_name,
            "modified_at": datetime(2022, 2, 1),
            "line_no": line_no,
            "location_name": rng.choice([None, "Twice", "Nowhere"]),
            "device_id": rng.choice(DEVICES),
            "short_description": rng.choice([None, *summaries, *summaries]),
            "detailed_description": rng.choice([None, *STATIONS[1:], "a\r\nb\r"]),
        }


def _generate_event_rows(rng: random.Random) -> Iterator[dict]:
    for _ in range(400):
        yield {
            "event_id": rng.randrange(50),
            "ts": rng.choice(
                [None, *(datetime(2022, 3, 13, hour, 30) for hour in range(9))]
            ),
            "user_id": rng.choice([None, -1]),
            "event_type": rng.choice([None, "Click", "click", "signup"]),
            "value": rng.choice(
                [None, float("nan"), float("-inf"), -7.5, 0.0, 12.0, 325.0, 325.5]
            ),
        }


def copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy an input directory, appending edge-case rows to its tables."""
    rng = random.Random(11)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    export_rows = (
        row for row in tables["work_orders"] if row["file_name"].startswith("wm_order")
    )
    latest_orders_file = max(export_rows, key=lambda row: row["modified_at"])[
        "file_name"
    ]
    tables["level_history"] += _generate_history_rows(rng)
    tables["cash_lines"] += _generate_cash_rows(rng)
    tables["stacker_rows"] += _generate_stock_rows(rng)
    tables["receipt_events"] += _generate_receipt_rows(rng)
    tables["work_orders"] += _generate_work_order_rows(rng, latest_orders_file)
    tables["location_map"] += [
        {"location_name": "Twice", "station": s} for s in (None, "b", "B", "B")
    ]
    tables["device_schedule"] += [
        {
            "device": device,
            "station": station,
            "service_day": rng.choice([None, "", "Once", "Wed"]),
        }
        for device in DEVICES
        for station in rng.choices(STATIONS, k=5)
    ]
    tables["service_calendar"] += [
        {"calendar_date": "2/9/22 extra", "biweekly": "Once", "weekly": "Wed"},
        {"calendar_date": "2/8/2022", "weekly": "Wed"},
    ]
    tables["events"] += _generate_event_rows(rng)
    return write_inputs(target_dir, **tables)
