"""Test jobs on small inputs against results calculated by hand from the business rules, not by SQL.

Every case includes a boundary value and a null. All data is synthetic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, time

import pytest

from tests.support import (
    assert_rows,
    cash_file,
    cash_line,
    day,
    make_reading,
    stock_row,
    write_inputs,
)
from tillwatch.plans import daily, feeds, fleet, issues, scheduling, series

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
FIRST_WEEK = 2022 * 53 + 1


@dataclass(frozen=True)
class Case:
    """A job's input tables and its expected rows for the selected columns."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: Sequence[str] = ("*",)


def make_daily_readings(
    device: str | None, end_offset: int = 0, station: str | None = "Quay", **levels
) -> list[dict]:
    """Build consecutive daily readings ending at ``end_offset`` from one list of levels per container."""
    daily_levels = [
        dict(zip(levels, row, strict=True))
        for row in zip(*levels.values(), strict=True)
    ]
    return [
        make_reading(device, offset, station, **row)
        for offset, row in enumerate(daily_levels, end_offset + 1 - len(daily_levels))
    ]


def history(*parts: dict | list[dict]) -> dict[str, list[dict]]:
    batches = ([part] if isinstance(part, dict) else part for part in parts)
    return {"level_history": [row for batch in batches for row in batch]}


def make_service_schedule(devices: str, *offsets: int) -> dict[str, list[dict]]:
    """Build the schedule and calendar tables for the given single-letter device IDs and day offsets."""
    return {
        "device_schedule": [
            {"device": d, "station": "Quay", "service_day": "L"} for d in devices
        ],
        "service_calendar": [
            {"calendar_date": f"{day(n):%m/%d/%y}", "weekly": "L"} for n in offsets
        ],
    }


def make_current_stock_row(line_no: int, device: str | None, count: str) -> dict:
    row = stock_row("stacker.220207.csv", line_no, "Quay", device, "2/7/2022", None)
    return row | {"rem_stacker9": count}


def make_export_rows(file_name: str, offset: int, rows: list[dict]) -> list[dict]:
    file_metadata = {
        "file_name": file_name,
        "modified_at": datetime.combine(day(offset), time(23, 59)),
    }
    return [
        file_metadata | {"line_no": line_no} | row
        for line_no, row in enumerate(rows, start=3)
    ]


JAM, DOOR = (
    {"device_id": d, "short_description": text}
    for d, text in [("a", "jam"), ("b", "door")]
)
ORDERS = {
    "work_orders": [
        *make_export_rows("wm_order1", -14, [JAM, JAM, DOOR]),
        *make_export_rows(
            "wm_order2", -7, [{"device_id": None, "short_description": "lost"}]
        ),
        *make_export_rows("wm_order3", 0, [JAM]),
        *make_export_rows("notes", 1, [DOOR]),
    ]
}

# Forecasts before the day -4 visit: false negative, true positive, false positive.
# Before the day -1 visit: true negative, false positive, true negative.
PAST_DAYS = make_service_schedule("a", -4, -1) | history(
    make_daily_readings(
        "a", -1, lum9=[100, 39, 10, 500, 39, 40, 11], qtr=[None, 100, 0, *[None] * 4]
    )
)

BAD_FEEDS = {
    "cash_lines": [
        *cash_file(
            "cash-on-hand.220207.csv",
            cash_line("Quay", "a", 1),
            '"open',
            "",
            "Quay,b,n/a",
        ),
        *cash_file("cash-on-hand.220230.csv"),
        *cash_file("cash-on-hand.220206.csv")[1:],
    ],
    "stacker_rows": [
        stock_row("stacker.220207.csv.tmp", 2, "Quay", None, None, "1"),
        stock_row("stacker.220207.csv", 2, "Quay", "", "never", "1"),
        stock_row("stacker.220207.csv", 3, "Quay", "a", "2/29/2022", "err"),
        stock_row("stacker.220207.csv", 4, "Quay", "a", "2/28/2022", "err"),
        stock_row("stacker.220207.csv", 5, None, "a", "2/28/2022", "NA"),
    ],
}

CASES: dict[Callable, Case] = {
    # 31 December falls in its own week, and 8 January starts the incomplete final week.
    series.weekly_usage: Case(
        history(
            make_daily_readings(None, -37, qtr=[1000, 990, 970, 940]),
            make_daily_readings(None, -30, qtr=[900, 100]),
            make_reading(None, None, qtr=50),
        ),
        [
            (None, "qtr", FIRST_WEEK - 2, 2021, 52, -10, 1),
            (None, "qtr", FIRST_WEEK - 1, 2021, 53, -20, 2),
            (None, "qtr", FIRST_WEEK, 2022, 1, -70, 7),
        ],
    ),
    series.pooled_stock_usage: Case(
        history(
            make_daily_readings(
                None,
                -30,
                stack5=[300, 250, 0],
                stack6=[100, 75, 0],
                lum9=[1000, 944, 0],
            )
        ),
        [
            (None, "pooled_stack", FIRST_WEEK, 2, -75, 10),
            (None, "pooled_lum", FIRST_WEEK, 1, -56, 1),
        ],
    ),
    series.rolling_burn_rates: Case(
        history(
            make_daily_readings("a", -22, qtr=[100, 90]),
            make_daily_readings("a", qtr=[70, 40]),
            make_daily_readings(None, qtr=[2, 1]),
        ),
        [(day(-23), 0, None), (day(-22), 1, 10), (day(-1), 2, 15), (day(0), 2, 25)],
        ["reading_date", "samples", "daily_mean_level"],
    ),
    series.smoothed_burn_rates: Case(
        history(
            make_daily_readings("a", qtr=[100, 90, 70, None, 5]),
            make_daily_readings("b", qtr=[100, 90, 70, 50]),
            make_daily_readings(None, qtr=[2, 1]),
        ),
        [("a", "qtr", 2, 0.1, 11, 100), ("b", "qtr", 3, 0.9, 19.9, 101)],
    ),
    series.refill_events: Case(
        history(
            make_daily_readings("a", cv=[300, 300, 20, None, 19]),
            make_daily_readings(None, qtr=[1, 9]),
        ),
        [
            ("Quay", day(-2), "a", "cv", day(-3), 50, 330, 280, None),
            ("Quay", day(0), "a", "cv", day(-2), 330, 331, 1, 2),
        ],
    ),
    series.exhausted_spells: Case(
        history(make_daily_readings("a", lum9=[11, 10, None, 3, 11, 0])),
        [
            ("a", "lum9", 1, day(-4), day(-2), 2, day(-1)),
            ("a", "lum9", 2, day(0), day(0), 1, None),
        ],
    ),
    series.days_until_exhausted: Case(
        history(
            make_daily_readings("a", lum9=[130, 110]),
            make_daily_readings("silent", -22, qtr=[60, 50]),
            make_daily_readings("empty", lum9=[5]),
            make_daily_readings("idle", qtr=[7, 7]),
        ),
        [
            ("a", 100, 20, 5),
            ("silent", 50, None, None),
            ("empty", 0, None, 0),
            ("idle", 7, 0, None),
        ],
        ["device", "usable", "daily_mean_level", "days_left"],
    ),
    series.masked_changes: Case(
        history(
            make_daily_readings(
                None, qtr=[100, 0, 0], cv=[350, 350, 350], lum9=[9, 9, 9]
            ),
            make_daily_readings("b", qtr=[*range(1000, 992, -1), 493]),
        ),
        [
            ("Quay", day(0), None, "qtr", 0, 0, "stall", True, False),
            ("Quay", day(0), "b", "qtr", 493, -500, "glitch", True, True),
        ],
    ),
    series.usage_statistics: Case(
        history(
            make_daily_readings(None, qtr=[100, 90]),
            [
                make_reading("old", offset, qtr=level)
                for offset, level in [(-45, 90), (-44, 80), (-38, 50), (-30, 40)]
            ],
        ),
        [
            (None, "qtr", 1, None, 10, None, None, None, None),
            ("old", "qtr", None, None, None, None, FIRST_WEEK - 1, 2, 2),
        ],
    ),
    fleet.lost_demand: Case(
        history(
            make_daily_readings("hopper", qtr=[300, 200, 100, 0, 0, 0, 0]),
            make_daily_readings("stock", lum9=[50, 30, 10, 10]),
            make_daily_readings("vault", cv=[250, 300, 350, 350]),
            make_daily_readings("never worked", dollar=[0, 0, None, 0]),
        ),
        [
            ("qtr", 1, 4, 300),
            ("lum9", 1, 2, 20),
            ("cv", 1, 2, 50),
            ("dollar", 1, 1, None),
        ],
        ["container", "devices", "exhausted_days", "lost_units"],
    ),
    feeds.feed_validation: Case(
        BAD_FEEDS,
        [
            ("cash", "cash-on-hand.220207.csv", 4, "malformed", True),
            ("cash", "cash-on-hand.220207.csv", 6, "no_count", True),
            ("cash", "cash-on-hand.220230.csv", 1, "bad_name", True),
            ("cash", "cash-on-hand.220230.csv", 2, "bad_name", True),
            ("cash", "cash-on-hand.220206.csv", 2, "bad_header", True),
            ("stacker", "stacker.220207.csv.tmp", 2, "bad_name", True),
            ("stacker", "stacker.220207.csv", 2, "no_device", False),
            ("stacker", "stacker.220207.csv", 3, "no_date", False),
            ("stacker", "stacker.220207.csv", 4, "bad_number", False),
        ],
    ),
    feeds.feed_reconciliation: Case(
        {
            "cash_lines": cash_file(
                "cash-on-hand.220207.csv",
                *(
                    cash_line(None, d, 1)
                    for d in ["2211", "2211", "2212", "2214", "2215", None]
                ),
            ),
            "stacker_rows": [
                stock_row("stacker.220207.csv", 2, None, "2211", "2/7/2022", "1"),
                stock_row("stacker.220207.csv", 3, None, "2213", "2/7/2022", "1"),
                stock_row("stacker.220207.csv", 4, None, "2221", "2/7/2022", "1"),
                stock_row("stacker.220207.csv", 5, None, "2214", "2/6/2022 23:59", "1"),
                stock_row("stacker.220207.csv", 6, "Quay", "2215", "2/7/2022", "1"),
            ],
        },
        [
            ("2211", 2, 1, "matched"),
            ("2212", 1, 0, "no_stacker_row"),
            ("2213", 0, 1, "no_cash_row"),
            ("2221", 0, 1, "stock_only"),
            ("2214", 1, 1, "stale_contact"),
            ("2215", 1, 1, "station_differs"),
        ],
        ["device", "cash_count", "stacker_count", "status"],
    ),
    feeds.note_count_audit: Case(
        {
            "cash_lines": cash_file(
                "cash-on-hand.220207.csv",
                *(
                    cash_line("Quay", None, 1).replace("$1,392.00", amount)
                    for amount in ("1392.004", "1392.01", "n/a")
                ),
                cash_line("Quay", None, 1).replace(",6,5,", ",,5,"),
                cash_line("Quay", None, "n/a"),
            )
        },
        [
            (66, 77, 1392, False),
            (66, 77, 1392, True),
            (66, 77, 1392, None),
            (66, None, None, None),
        ],
        ["notes", "all_notes", "counted_value", "mismatch"],
    ),
    fleet.history_quality_profile: Case(
        history(
            [
                make_reading("2211", 0, nickle=1),
                make_reading("2211", 0),
                make_reading("2211", 0, "Pier", nickle=1),
            ],
            [make_reading(None, 0, None)] * 2,
            make_reading("a", None),
        ),
        [(day(0), 5, 1, 2, 2, 1, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)],
    ),
    fleet.over_capacity_devices: Case(
        history(
            make_daily_readings("a", qtr=[float("inf"), 1000, 1001, 1200]),
            [
                make_reading("b", None, cv=-5),
                make_reading("b", 0, cv=400),
                make_reading(None, 0, cv=-1),
            ],
        ),
        [("a", "qtr", 3, 2, 200, day(-1), day(0)), ("b", "cv", 2, 1, 5, None, None)],
    ),
    scheduling.schedule_audit: Case(
        history(
            [make_reading(d, 0) for d in "abe"],
            make_reading("c", -1),
            make_reading("c", 0, None),
        )
        | make_service_schedule("", 1)
        | {
            "device_schedule": [
                *make_service_schedule("acde")["device_schedule"],
                {"device": "e"},
            ]
        },
        [
            ("b", "unscheduled"),
            ("c", "station_differs"),
            ("d", "never_reported"),
            ("e", "repeated"),
            ("e", "unknown_label"),
        ],
    ),
    daily.flagged_devices_by_container: Case(
        history(
            [make_reading(d, 0, lum9=39) for d in ("2212", "2211", "9", None)],
            [make_reading("2213", 0, lum9=40), make_reading("2221", 0, stack5=0)],
        ),
        [
            ("cash", "lum9", 9, 2, ["2211", "2212"]),
            ("cashless", "stack5", 1, 1, ["2221"]),
        ],
    ),
    daily.service_flag_changes: Case(
        history(
            [make_reading(d, -1, lum9=39) for d in "abc"],
            make_reading("d", -1, lum9=40),
        )
        | {
            "stacker_rows": [
                make_current_stock_row(2, "a", "30"),
                make_current_stock_row(3, "b", "40"),
                make_current_stock_row(4, "d", "39"),
                make_current_stock_row(5, None, "1"),
            ]
        },
        [("a", "standing"), ("b", "cleared"), ("c", "no_reading"), ("d", "new")],
        ["device", "status"],
    ),
    # The vault of "c" has a remaining capacity of 250 and needs exactly 50 + 2 days * 100.
    daily.visit_load_list: Case(
        make_service_schedule("aac", 2)
        | history(
            make_daily_readings("a", cv=[100, 200]),
            make_daily_readings("b", lum9=[39]),
            make_daily_readings("c", cv=[0, 100]),
        ),
        [
            (day(2), "Quay", "cv", "collect", 1, 200),
            (None, "Quay", "lum9", "refill", 1, 1361),
        ],
    ),
    scheduling.cadence_shortfall: Case(
        make_service_schedule("abc", -5, 1, 9)
        | history(
            make_daily_readings("a", notes=[0, 100]),
            make_daily_readings("b", notes=[0, 101]),
            make_daily_readings("c", qtr=[0, 0]),
        ),
        [("b", "L", "notes", 7, 101, 707, 700)],
    ),
    scheduling.forecast_backtest: Case(
        PAST_DAYS, [("lum9", 6, 1, 2, 1, 2), ("qtr", 1, 0, 0, 1, 0)]
    ),
    scheduling.reserve_calibration: Case(
        PAST_DAYS,
        [
            ("lum9", 50, 2, 40, 1, 2, 40, 1, 2),
            *(("lum9", target, 2, 101, 2, 3, 40, 1, 2) for target in (80, 90, 95, 99)),
            *(
                ("qtr", target, 1, None, None, None, 0, 0, 0)
                for target in (50, 80, 90, 95, 99)
            ),
        ],
    ),
    scheduling.schedule_adherence: Case(
        make_service_schedule("abc", -4, -1)
        | history(
            make_daily_readings("a", -1, bnv=[900, 0, 100, 200, 200]),
            make_daily_readings("b", -1, bnv=[900, None, None, 0]),
            [make_reading("c", -700_000, bnv=5), make_reading("c", -4, bnv=0)],
        ),
        [("L", day(-4), 2, 1, 0, 1), ("L", day(-1), 2, 0, 1, 1)],
    ),
    # "a" is refilled before the period, "b" reaches exactly zero at its visit, and "c" has no burn rate.
    scheduling.supply_plan: Case(
        make_service_schedule("aabc", -1, 2, 27, 28)
        | history(
            make_daily_readings("a", -4, qtr=[500, 400]),
            make_daily_readings("b", qtr=[300, 200]),
            make_daily_readings("c", qtr=[9]),
        ),
        [(day(2), "qtr", 2, 1300, 1, 1300), (day(27), "qtr", 2, 2000, 2, 3300)],
    ),
    fleet.station_cash_on_hand: Case(
        history(
            make_reading(
                "2211", 0, nickle=100, qtr=4, dollar=-1, cv=400, bnv=float("nan")
            ),
            [
                make_reading("2211", 0, "Pier", cv=9),
                make_reading("2212", 0, None, dollar=2),
            ],
            make_reading("2221", 0, cv=9),
        ),
        [
            ("station", "Quay", 1, 6, 400),
            ("station", None, 1, 2, 0),
            ("fleet", None, 2, 8, 400),
        ],
        ["scope", "station", "devices", "change_dollars", "vault_dollars"],
    ),
    fleet.cash_collected_monthly: Case(
        history(
            make_daily_readings(
                "a", -6, None, cv=[100, 40, 0], bnv=[500, 0, 0], qtr=[1, 2, 3]
            )
        ),
        [(None, JANUARY, 1, 60, 500, 560), (None, FEBRUARY, 1, 40, 0, 600)],
    ),
    fleet.station_stockouts: Case(
        history(
            make_reading("a", 0, stack5=10, lum9=10),
            make_reading("b", 0, stack5=0, stack6=11),
            make_reading("c", 0, None, stack5=0),
        ),
        [("Quay", day(0), "stack", 2, 1, False), ("Quay", day(0), "lum", 1, 1, True)],
    ),
    fleet.latest_device_status: Case(
        history(
            [
                make_reading("2211", -5, qtr=9),
                make_reading("2211", -2, "Pier"),
                make_reading("2211", -2, qtr=7),
            ],
            make_reading(None, 0),
        ),
        [("2211", "cash", "Pier", day(-2), day(-5), 2, 2, *[None] * 12)],
    ),
    fleet.daily_level_grid: Case(
        history(
            make_reading("a", -3, None, qtr=9),
            make_reading("a", -1, cv=5),
            make_reading("a", None, qtr=1),
        ),
        [
            (day(-3), 0, None, 9, None),
            (day(-2), 1, None, 9, None),
            (day(-1), 0, "Quay", 9, 5),
        ],
        ["grid_date", "days_since_reading", "station", "qtr", "cv"],
    ),
    fleet.device_station_periods: Case(
        history(
            [make_reading("a", offset) for offset in (-6, -4, 0)],
            make_reading("a", -3, None),
            make_reading("a", -2, "Pier"),
        ),
        [
            ("a", day(-6), "Quay", day(-2), day(-4), 2),
            ("a", day(-2), "Pier", day(0), day(-2), 1),
            ("a", day(0), "Quay", None, day(0), 1),
        ],
    ),
    issues.work_order_lifetimes: Case(
        ORDERS,
        [
            ("a", "jam", day(-14), day(0), 2, None, 14),
            ("b", "door", day(-14), day(-14), 1, day(-7), 7),
        ],
    ),
    issues.levels_at_work_order: Case(
        ORDERS
        | history(
            make_daily_readings("a", -13, qtr=[4, 5, 7]),
            make_reading("a", -14, qtr=6),
            make_reading("b", -13),
        ),
        [("a", day(-14), 0, 5), ("b", None, None, None)],
        ["device", "reading_date", "reading_age_days", "qtr"],
    ),
    fleet.usage_rollup: Case(
        history(
            make_daily_readings("2221", -6, None, lum9=[100, 90, 70]),
            make_daily_readings("x", -6, lum9=[9, 50, 50]),
        ),
        [
            ("station", "lum9", JANUARY, "cashless", None, 10, 1, 1),
            ("station", "lum9", FEBRUARY, "cashless", None, 20, 1, 1),
            ("station", "lum9", FEBRUARY, "other", "Quay", 0, 1, 1),
            ("class", "lum9", JANUARY, "cashless", None, 10, 1, 1),
            ("class", "lum9", FEBRUARY, "cashless", None, 20, 1, 1),
            ("class", "lum9", FEBRUARY, "other", None, 0, 1, 1),
            ("month", "lum9", JANUARY, None, None, 10, 1, 1),
            ("month", "lum9", FEBRUARY, None, None, 20, 2, 2),
            ("total", "lum9", None, None, None, 30, 3, 2),
        ],
    ),
    fleet.weekday_usage_profile: Case(
        history(
            make_daily_readings("a", qtr=[100, 90, 60], dollar=[None, 5, 5]),
            make_daily_readings("gap", qtr=[900, None, 100]),
            make_daily_readings("nowhere", 0, None, qtr=[9, 1]),
        ),
        [("qtr", 7, 1, 10, 0.5), ("qtr", 1, 1, 30, 1.5), ("dollar", 1, 1, 0, None)],
        ["container", "weekday", "samples", "mean_used", "weekday_factor"],
    ),
    fleet.busiest_devices: Case(
        history(
            *(
                make_daily_readings(d, qtr=[99, 99 - usage])
                for d, usage in {"d": 10, "b": 10, "a": 10, "c": 30}.items()
            ),
            make_daily_readings("nowhere", 0, None, qtr=[99, 1]),
            make_daily_readings("idle", 0, "Pier", qtr=[9, 9]),
        ),
        [
            ("Quay", 1, "c", 30),
            ("Quay", 2, "a", 10),
            ("Quay", 3, "b", 10),
            ("Pier", 1, "idle", 0),
        ],
        ["station", "place", "device", "daily_mean_level"],
    ),
    issues.frequent_receipt_errors: Case(
        {
            "receipt_events": make_export_rows(
                "event-detail.1.csv",
                0,
                [
                    {"event_description": text}
                    for text in [
                        *["Jam"] * 396,
                        " JAM ",
                        "rare",
                        "Rare",
                        "once",
                        None,
                        " ",
                    ]
                ],
            )
        },
        [("jam", 397, 400), ("rare", 2, 400)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, request) -> dict[Callable, Future]:
    """Run the selected cases concurrently, since each small job uses only one core."""

    def run_case(job: Callable, input_dir: str) -> None:
        assert_rows(
            job(spark, input_dir).select(*CASES[job].columns), CASES[job].expected
        )

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    jobs = [item.callspec.params["job"] for item in selected_tests]
    input_dirs = {
        job: write_inputs(tmp_path_factory.mktemp("in"), **CASES[job].tables)
        for job in jobs
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_case, job, input_dir)
            for job, input_dir in input_dirs.items()
        }


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()


def test_quarantine_preserves_raw_content_of_invalid_lines(spark, tmp_path):
    feeds.feed_validation(
        spark, write_inputs(tmp_path, **BAD_FEEDS), output_dir=str(tmp_path)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    raw_by_reason = {row.reason: row.raw_content for row in quarantine_df.collect()}
    assert quarantine_df.count() == 9 and (
        raw_by_reason["malformed"],
        raw_by_reason["no_count"],
    ) == ('"open', "Quay,b,n/a")
    assert (
        "err" in raw_by_reason["bad_number"] and "2/29/2022" in raw_by_reason["no_date"]
    )
