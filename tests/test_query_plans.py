"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import day, settings
from tillwatch.operators.growth import compute_weekly_usage
from tillwatch.operators.history import prune_to_batch_dates
from tillwatch.operators.series import sort_series
from tillwatch.plans import DEFAULT_RUN_TIME, daily, fleet, issues, scheduling, series
from tillwatch.sources.inputs import TableInputs


@pytest.fixture
def plan_of(capsys):
    """Provide a helper that returns a physical plan's operator names and text, excluding subqueries."""

    def explain(df) -> tuple[list[str], str]:
        capsys.readouterr()
        df.explain("formatted")
        plan_text = capsys.readouterr().out.split("===== Subqueries")[0]
        return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE), plan_text

    return explain


@pytest.mark.parametrize(
    "job",
    [
        series.level_changes,
        series.burn_rates,
        series.rolling_burn_rates,
        series.usage_trend,
        series.refill_events,
        series.exhausted_spells,
        series.days_until_exhausted,
        series.smoothed_burn_rates,
    ],
    ids=lambda job: job.__name__,
)
def test_series_jobs_shuffle_once_before_unpivot(spark, odd_fleet, plan_of, job):
    operators, _ = plan_of(job(spark, odd_fleet))
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


@pytest.mark.parametrize(
    "job",
    [
        daily.service_forecast,
        daily.service_issues,
        fleet.reporting_gaps,
        fleet.station_peer_comparison,
        issues.levels_at_work_order,
        scheduling.forecast_backtest,
        scheduling.schedule_adherence,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_python_udfs_and_non_equi_joins(spark, odd_fleet, plan_of, job):
    operators, _ = plan_of(job(spark, odd_fleet))
    assert not [
        name for name in operators if re.search("Python|Cartesian|NestedLoop", name)
    ]


def test_dashboard_sorts_unpivoted_rows_without_shuffle(spark, odd_fleet, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tables = daily.RunDay(TableInputs(spark, odd_fleet), DEFAULT_RUN_TIME)
        tables.issues = tables.issues.limit(0)
        operators, _ = plan_of(tables.dashboard_extract())
    assert "SortMergeJoin" in operators
    assert "Exchange" not in operators[operators.index("Generate") :]


def test_cached_series_are_reused_without_extra_shuffle(spark, odd_fleet, plan_of):
    shared_series = daily.RunDay(
        TableInputs(spark, odd_fleet), DEFAULT_RUN_TIME
    ).dashboard_series
    with shared_series.kept():
        for result_df in (
            compute_weekly_usage(shared_series.changes()),
            sort_series(shared_series.changes()),
        ):
            operators, _ = plan_of(result_df)
            assert "InMemoryTableScan" in operators
            assert "Exchange" not in operators[operators.index("Generate") :]


@pytest.mark.parametrize("job", [series.container_levels, fleet.busiest_devices])
def test_rank_limits_apply_before_shuffle(spark, odd_fleet, plan_of, job):
    assert re.search(r"row_number\(\), \d, Partial", plan_of(job(spark, odd_fleet))[1])


def test_scans_prune_unused_columns(spark, odd_fleet, plan_of):
    _, plan_text = plan_of(fleet.cash_collected_monthly(spark, odd_fleet))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_text)
    assert (
        "bnv" in read_schema
        and "lum9" not in read_schema
        and "service_day" not in read_schema
    )


def test_date_filters_are_pushed_down_to_scans(spark, odd_fleet, plan_of):
    inputs = TableInputs(spark, odd_fleet)
    stock_df = inputs.stock([day(0)])
    assert "StringStartsWith(file_name,stacker.220207)" in plan_of(stock_df)[1]
    assert (
        "In(reading_date"
        in plan_of(prune_to_batch_dates(inputs.table("level_history"), stock_df))[1]
    )


@pytest.mark.parametrize(
    "job",
    [
        series.burn_rates,
        series.weekly_usage,
        series.usage_trend,
        daily.service_forecast,
    ],
    ids=lambda job: job.__name__,
)
def test_filters_do_not_reevaluate_higher_order_functions(
    spark, odd_fleet, plan_of, job
):
    _, plan_text = plan_of(job(spark, odd_fleet))
    conditions = re.findall(r"^Condition : .*", plan_text, re.MULTILINE)
    assert conditions and not any(
        "lambdafunction" in condition for condition in conditions
    )


def test_user_table_cleaning_and_differencing_use_one_shuffle(
    spark, odd_fleet, plan_of
):
    operators, _ = plan_of(series.own_table_differences(spark, odd_fleet))
    assert operators.count("Exchange") == 1
