"""End-to-end tests for the daily run: raw files, reruns, restarts and output isolation."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CASH_HEADER,
    CASH_SUBHEADER,
    assert_rows,
    cash_line,
    csv_line,
    make_reading,
    settings,
    stock_row,
    write_inputs,
)
from tillwatch import cli
from tillwatch.fleet import FleetSettings, names
from tillwatch.operators.layouts import STACKER_LAYOUT, WORK_ORDER_LAYOUT
from tillwatch.operators.rows import MissingColumnError
from tillwatch.plans import daily


def nulls_last_key(*values: str | None) -> list[tuple]:
    return [(value is None, value or "") for value in values]


def read_csv_records(folder: Path) -> list[dict]:
    records = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture
def small_fleet(tmp_path) -> str:
    return write_inputs(
        tmp_path / "in",
        level_history=[
            make_reading("2221", offset, lum9=500.0 - offset)
            for offset in (-20, -19, -1)
        ],
        stacker_rows=[
            stock_row("stacker.220207.csv", 2, "Quay", "2221", "2/7/2022", "30")
        ],
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("work_orders", "symptom_code"),
        ("service_calendar", "biweekly"),
        ("stacker_rows", "dev_id"),
    ],
)
def test_missing_column_fails_run_before_any_write(
    spark, small_fleet, tmp_path, table, column
):
    path = f"{small_fleet}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnError, match=column):
        daily.daily_run(spark, small_fleet, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_overwrites_only_its_partition_even_when_empty(
    spark, small_fleet, tmp_path
):
    output = str(tmp_path / "out")
    january = daily.monthly_report(spark, small_fleet, datetime(2022, 1, 31), output)
    assert daily.monthly_report(spark, small_fleet, output_dir=output).count() == 2
    assert daily.monthly_report(
        spark, write_inputs(tmp_path / "none"), output_dir=output
    ).isEmpty()
    assert_rows(
        january.select("report_month", "month_name"), [("2022-01", "January")] * 2
    )


def test_reports_are_written_in_sorted_order(spark, odd_fleet, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        daily.daily_run(spark, odd_fleet, output_dir=str(tmp_path))
    parts = sorted(
        tmp_path.glob("daily_report/run_date=2022-02-07/device_class=cash/*.parquet")
    )
    rows = [row for part in parts for row in pq.read_table(part).to_pylist()]
    sort_keys = [nulls_last_key(row["station"], row["device"]) for row in rows]
    assert len(parts) > 1 and sort_keys == sorted(sort_keys)

    levels = [
        row
        for row in read_csv_records(tmp_path / "dashboard_extract")
        if row["level"] != "NA"
    ]
    keys = ((row["device"], row["container"], row["reading_date"]) for row in levels)
    sort_keys = [
        nulls_last_key(*(None if cell == "NA" else cell for cell in key))
        for key in keys
    ]
    assert sort_keys == sorted(sort_keys)
    assert any(row["station"] == "Two\nlines" for row in levels)


def test_cli_runs_daily_pipeline_from_raw_files(spark, tmp_path, monkeypatch, capsys):
    files = {
        "level_history.csv": [
            csv_line("Service_Day", "Station", "Date", "Device", *names()),
            csv_line("Mon", "Copley", "2022-02-06", "2211", 400, *["NA"] * 11),
        ],
        "inbox/cash-on-hand.220207.csv": [
            CASH_HEADER,
            CASH_SUBHEADER,
            cash_line("Copley Square", "2211", 200),
        ],
        "inbox/stacker.220207.csv": [
            csv_line(*STACKER_LAYOUT.columns.values()),
            "Copley,2211,2/7/2022 6:15,300,300,39,40,900,900",
        ],
        "receipts/event-detail.1.csv": [
            "Locality,,Date,Event Description",
            "Station,Device,,",
            "Copley,2211,2/7/2022 5:40,Paper low",
        ],
        "work_orders/wm_order.csv": [
            csv_line(*WORK_ORDER_LAYOUT.columns.values()),
            'Copley in,2211,JAM,Crew 2/8 coin jam,"Blocked.\nUrgent."',
        ],
        "location_map.csv": ["Location,Station", "Copley in,Copley"],
        "device_schedule.csv": ["Service_Day,Station,Device", "Wed,Copley,2211"],
        "service_calendar.csv": [
            "Date,Weekly,Every_other,biweekly,triweekly",
            "2/9/22,Wed,,,",
        ],
    }
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    io_args = [
        "--raw-files",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]

    cli.main(["daily", "--run-time", "2022-02-07T08:00", *io_args])
    report = spark.read.parquet(
        f"{tmp_path}/out/daily_report/run_date=2022-02-07/device_class=cash"
    )
    flags = ["nickle_needs_service", "lum9_needs_service", "lum10_needs_service"]
    expected = [("Wed", 200, "RR", "Crew 2/8 coin jam", True, True, False)]
    assert_rows(report.select("service_day", "nickle", "rr", "wo", *flags), expected)

    cli.main(["backfill", *io_args])
    assert "1 day(s)" in capsys.readouterr().out

    override_args = [
        "--reserve",
        "lum9=39",
        "--reserve",
        "lum10=41",
        "--capacity",
        "nickle=300",
    ]
    job_args = ["--run-time", "2022-02-07T08:00", "--result", str(tmp_path / "flags")]
    cli.main(["job", "service_forecast", *io_args, *override_args, *job_args])
    assert_rows(
        spark.read.parquet(str(tmp_path / "flags")).select("container"), [("lum10",)]
    )


def test_settings_trial_writes_reports_without_overwriting_baseline(
    spark, small_fleet, tmp_path
):
    baseline = daily.daily_report_cashless(spark, small_fleet, output_dir=str(tmp_path))
    overrides = FleetSettings.tuned(reserves={"lum9": 30, "lum10": 90})
    changes = daily.fleet_settings_trial(
        spark, small_fleet, output_dir=str(tmp_path), settings=overrides
    )
    assert_rows(
        changes.filter("container IN ('lum9', 'lum10')"),
        [
            ("2221", "lum9", "dropped", 30, 40, None, None),
            ("2221", "lum10", "kept", 30, 40, 30, 90),
        ],
    )
    trial = spark.read.parquet(
        f"{tmp_path}/settings_trial/daily_report/*/device_class=cashless"
    )
    assert [report.first().lum9_needs_service for report in (baseline, trial)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "values", [{"capacities": {"qtr": 0}}, {"reserves": {"dime": 1}}]
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        FleetSettings.tuned(**values)


def test_cli_lists_and_runs_individual_jobs(
    spark, small_fleet, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["list"])
    assert "service_forecast" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "reporting_gaps",
            "--input",
            small_fleet,
            "--result",
            str(tmp_path / "gaps"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "gaps")).select("missing_days"), [(17,)]
    )
    with pytest.raises(SystemExit, match="--run-time"):
        cli.main(["job", "service_forecast", "--input", small_fleet])


def test_large_dashboard_extract_is_compressed_without_data_loss(
    spark, small_fleet, tmp_path
):
    daily.dashboard_extract(spark, small_fleet, output_dir=str(tmp_path / "plain"))
    with settings(spark, {"spark.tillwatch.maxPlainCsvRows": 5}):
        daily.daily_run(spark, small_fleet, output_dir=str(tmp_path / "long"))
    records = []
    for part in sorted(tmp_path.glob("long/dashboard_extract/part-*")):
        with gzip.open(part, "rt", newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert len(records) == 9 and records == read_csv_records(
        tmp_path / "plain/dashboard_extract"
    )


def test_large_extract_is_written_as_gzip_without_checkpointing(
    spark, small_fleet, tmp_path, monkeypatch
):
    checkpointed_columns = []
    checkpoint = daily.checkpoint
    monkeypatch.setattr(
        daily,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or checkpoint(df),
    )
    with settings(spark, {"spark.tillwatch.maxPlainCsvRows": 5}):
        df = daily.dashboard_extract(spark, small_fleet, output_dir=str(tmp_path))
    assert df.columns not in checkpointed_columns
    assert {part.suffix for part in tmp_path.glob("dashboard_extract/part-*")} == {
        ".gz"
    }
    report = daily.output_folder(
        spark, str(tmp_path), datetime(2022, 2, 7)
    ).dashboard_extract
    assert_rows(report.read(spark, df.schema), df.collect())
