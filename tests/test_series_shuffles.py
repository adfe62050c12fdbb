"""Tests that series jobs shuffle the wide readings once and never the unpivoted levels (12x the rows)."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    collect_plan_metrics,
    make_reading,
    settings,
    write_input,
    write_inputs,
)
from tillwatch.fleet import names
from tillwatch.models.callouts import compute_stop_values
from tillwatch.operators.schedule import next_service_dates
from tillwatch.plans import (
    DEFAULT_RUN_TIME,
    issues,
    learning,
    scheduling,
    scheduling_sql,
    series,
)
from tillwatch.session import checkpoint
from tillwatch.sources.inputs import TableInputs

SHUFFLE_RECORDS_METRIC = "Exchange", "shuffleRecordsWritten"
CALENDAR = [
    {"calendar_date": date, "weekly": "Tue"} for date in ("2/1/22", "2/8/22", "2/15/22")
]


def make_steady_readings(n_devices: int, days: int) -> list[dict]:
    """Build daily readings through the day before the run date, with every container populated."""
    return [
        make_reading(f"221{i}", offset, **dict.fromkeys(names(), 20.0 - offset))
        for i in range(n_devices)
        for offset in range(-days, 0)
    ]


@pytest.fixture
def crowded_fleet(spark, tmp_path) -> Iterator[str]:
    """Yield inputs with 1,000 regular readings, one skewed device and a schedule too large to broadcast."""
    history = [
        *make_steady_readings(250, 4),
        *(make_reading("221999", offset, qtr=9.0) for offset in range(-12, 0)),
    ]
    schedule = [
        {"device": f"221{i}", "station": "Quay", "service_day": "Tue"}
        for i in range(250)
    ]
    limits = {
        "spark.tillwatch.maxGroupRows": 10,
        "spark.tillwatch.maxBroadcastBytes": 3000,
    }
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield write_inputs(
            tmp_path,
            level_history=history,
            device_schedule=schedule,
            service_calendar=CALENDAR,
        )


def test_backtest_joins_schedule_without_shuffling_daily_levels(spark, crowded_fleet):
    outcomes = scheduling.forecast_backtest(spark, crowded_fleet)
    assert collect_plan_metrics(outcomes)[SHUFFLE_RECORDS_METRIC] < 2000
    assert_matches_sql(outcomes, crowded_fleet, scheduling_sql.FORECAST_BACKTEST)


@pytest.mark.parametrize("n_files", [10, 40])
def test_calibration_scan_partition_size_stays_bounded_as_history_grows(
    spark, tmp_path, n_files
):
    for i in range(n_files):
        rows = [make_reading(f"221{i:02}", offset, qtr=9.0) for offset in range(-10, 0)]
        write_input(
            tmp_path / "level_history.parquet" / f"{i}.parquet", "level_history", rows
        )
    for name in ("device_schedule", "service_calendar"):
        write_input(tmp_path / f"{name}.parquet", name, [])
    inputs = TableInputs(spark, str(tmp_path))
    split_by_size_conf = {
        "spark.sql.files.minPartitionNum": 2,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, {**split_by_size_conf, "spark.tillwatch.readingsPerScan": 20}):
        scheduling.reserve_calibration(spark, inputs)
        rows_per_partition = (
            inputs.table("level_history").groupBy(spark_partition_id()).count()
        )
        assert rows_per_partition.agg(F.max("count")).first()[0] <= 20


def test_risk_scoring_does_not_reshuffle_history(spark, tmp_path):
    scored = learning.stockout_risk_model(
        spark, write_inputs(tmp_path, level_history=make_steady_readings(2, 30))
    )
    assert collect_plan_metrics(scored)[SHUFFLE_RECORDS_METRIC] == 0
    assert scored.filter("risk BETWEEN 0 AND 1").count() == 2 * 12 * 13


def test_rolling_burn_rates_include_all_stations_per_date_without_hash_aggregate(
    spark, tmp_path
):
    levels = [
        (-23, "A", 100.0),
        (-22, "A", 96.0),
        (-22, "B", 94.0),
        (-1, "A", 91.0),
        (0, "A", 90.0),
        (0, "B", 85.0),
    ]
    history = [
        make_reading("9", offset, station, qtr=level)
        for offset, station, level in levels
    ]
    rates = series.rolling_burn_rates(
        spark, write_inputs(tmp_path, level_history=history)
    )
    expected = [(day(-23), 0, None), (day(-22), 2, 3), (day(-1), 3, 3), (day(0), 3, 3)]
    assert_rows(rates.drop("device", "container"), expected)
    assert collect_plan_metrics(rates)["HashAggregate", "numOutputRows"] == 0


def test_supply_plan_aggregates_each_series_within_its_partition(spark, crowded_fleet):
    supplies = scheduling.supply_plan(spark, crowded_fleet)
    assert collect_plan_metrics(supplies)[SHUFFLE_RECORDS_METRIC] < 4000
    assert_matches_sql(supplies, crowded_fleet, scheduling_sql.SUPPLY_PLAN)


def test_stop_values_do_not_shuffle_on_low_cardinality_service_day(
    spark, crowded_fleet, capsys
):
    inputs = TableInputs(spark, crowded_fleet)
    visits = next_service_dates(inputs.table("service_calendar"), DEFAULT_RUN_TIME)
    stop_values = compute_stop_values(
        series.days_until_exhausted(spark, inputs),
        inputs.table("device_schedule"),
        visits,
        day(0),
    )
    stop_values.explain()
    assert "hashpartitioning(service_day" not in capsys.readouterr().out
    assert collect_plan_metrics(stop_values)[SHUFFLE_RECORDS_METRIC] < 5000
