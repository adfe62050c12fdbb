"""Tests with hand-calculated results for levels, masking, burn rates, growth and the service rule."""

from __future__ import annotations

from datetime import datetime
from statistics import stdev

import pytest

from tests.support import (
    assert_rows,
    assert_same_df,
    day,
    make_df,
    make_input_df,
    make_reading,
    collect_rows,
    settings,
)
from tillwatch.fleet import SERIES_KEY, Container, ContainerKind, get_containers_by_name
from tillwatch.operators import growth
from tillwatch.operators.burn import burn_rates
from tillwatch.operators.forecast import filter_needs_service, build_service_outlook
from tillwatch.operators.levels import container_levels
from tillwatch.operators.schedule import next_service_dates
from tillwatch.operators.segments import OutlierRule
from tillwatch.operators.series import LevelSeries, mask_low_outliers
from tillwatch.session import MAX_GROUP_ROWS
from tillwatch.sources.inputs import read_table

# A hopper that runs empty, stays empty, has one invalid reading, then is refilled and used again.
HOPPER = [300.0, 200.0, 0.0, 0.0, 1100.0, 500.0, 350.0]
CALENDAR = [
    {"calendar_date": "2/8/22", "weekly": "Tue", "biweekly": ""},
    {"calendar_date": "2/9/22", "weekly": "Wed"},
    {"calendar_date": "2/10/22", "triweekly": "Thur"},
    {"calendar_date": "2/15/22", "weekly": "Tue"},
]
WEEKLY_SCHEMA = (
    "device string, container string, week_index int, weekly_pct_diff double"
)


def series_of(
    spark, container: str, values: list[float], *extra_rows: dict
) -> LevelSeries:
    """Build a series from one device's daily values, ending on the run date."""
    start = 1 - len(values)
    rows = [
        make_reading("2211", offset, **{container: value})
        for offset, value in enumerate(values, start)
    ]
    return LevelSeries(make_input_df(spark, "level_history", [*rows, *extra_rows]))


def collect_cleaned_diffs(series: LevelSeries, container: str) -> list[tuple]:
    changes = (
        series.changes().filter(f"container = '{container}'").orderBy("reading_date")
    )
    return collect_rows(changes.select("level_diff_clean", "pct_diff_clean"))


def get_flagged_containers(
    spark, series: LevelSeries, service_day: str | None, hour: int = 8
):
    schedule_rows = [{"device": "2211", "station": "Quay", "service_day": service_day}]
    calendar = make_input_df(spark, "service_calendar", CALENDAR)
    visits = next_service_dates(calendar, datetime(2022, 2, 7, hour, 59))
    outlook = build_service_outlook(
        series, make_input_df(spark, "device_schedule", schedule_rows), visits
    )
    return filter_needs_service(outlook).select("device", "container", "threshold")


def test_vaults_are_inverted_before_the_capacity_filter(spark):
    rows = [
        make_reading(
            "9", 0, cv=400.0, bnv=-5.0, qtr=1000.0, dollar=1000.5, stack5=float("nan")
        )
    ]
    levels = container_levels(make_input_df(spark, "level_history", rows))
    assert_rows(levels.select("container", "level"), [("cv", -50), ("qtr", 1000)])


def test_null_notes_are_filled_only_for_cash_devices(spark):
    rows = [make_reading("2211", 0), make_reading("2221", 0), make_reading(None, 0)]
    levels = container_levels(make_input_df(spark, "level_history", rows))
    assert_rows(
        levels.select("device", "container", "level"), [("2211", "notes", 1200)]
    )


def test_stall_masks_only_level_diff_and_diffs_span_gaps(spark):
    expected = [
        (None, None),
        (-100, -10),
        (-200, -20),
        (None, 0),
        (500, 50),
        (-150, -15),
    ]
    assert (
        collect_cleaned_diffs(series_of(spark, "nickle", HOPPER), "nickle") == expected
    )


@pytest.mark.parametrize(
    ("steady_days", "drop", "masked"),
    [
        pytest.param(5, 61, (True, True), id="glitch"),
        pytest.param(4, 61, (False, False), id="too few values to stand out"),
        pytest.param(5, 7, (False, False), id="steady series"),
        pytest.param(5, 11, (True, False), id="steady in percent only"),
    ],
)
def test_outlier_masks(spark, steady_days, drop, masked):
    values = [300.0 - used for used in [*range(steady_days + 1), steady_days + drop]]
    last_diffs = collect_cleaned_diffs(series_of(spark, "stack5", values), "stack5")[-1]
    assert tuple(value is None for value in last_diffs) == masked


def test_level_series_matches_mask_low_outliers_with_stricter_rule(spark, odd_fleet):
    rule = OutlierRule(min_deviation=50, deviations=0.5)
    history = read_table(spark, odd_fleet, "level_history")
    changes = LevelSeries(history, get_containers_by_name("cv"), rule).changes()
    masked = mask_low_outliers(changes, "level_diff", rule=rule)
    assert changes.filter("level_diff < 0 AND level_diff_clean IS NULL").count() > 100
    assert masked.filter("NOT level_diff <=> level_diff_clean").isEmpty()


def test_burn_rates_exclude_refills(spark):
    series = series_of(spark, "nickle", HOPPER)
    rates = burn_rates(series.changes(), series.latest_date).filter(
        "container = 'nickle'"
    )
    assert_rows(rates, [("2211", "nickle", 11.25, stdev([10, 20, 0, 15]), 150, 50)])


def test_burn_rate_window_covers_22_dates_ending_on_global_max_date(spark):
    rows = [
        make_reading("9", offset, qtr=level)
        for offset, level in [(-23, 900.0), (-22, 899.0), (-21, 896.0)]
    ]
    series = LevelSeries(
        make_input_df(spark, "level_history", [*rows, make_reading(None, 0, None)])
    )
    rates = burn_rates(series.changes(), series.latest_date)
    assert_rows(rates, [("9", "qtr", 0.3, None, 3, None)])


@pytest.mark.parametrize(
    ("label", "hour", "threshold"),
    [
        ("Wed", 8, None),
        ("Thur", 8, 450),
        ("Tue", 9, None),
        ("Tue", 10, 1200),
        ("", 8, None),
    ],
)
def test_hopper_is_flagged_if_forecast_to_run_out_before_next_visit(
    spark, label, hour, threshold
):
    flagged = get_flagged_containers(
        spark, series_of(spark, "nickle", HOPPER), label, hour
    )
    assert_rows(flagged, [("2211", "nickle", threshold)] if threshold else [])


def test_stock_flag_requires_current_reading_but_no_burn_rate_or_visit(spark):
    extra_rows = make_reading("at limit", 0, lum9=40.0, nickle=0.0), make_reading(
        "silent", -1, lum9=10.0
    )
    flagged = get_flagged_containers(
        spark, series_of(spark, "lum9", [39.0], *extra_rows), None
    )
    assert_rows(flagged, [("2211", "lum9", 40)])


def test_growth_skips_missing_weeks_but_slope_accounts_for_gaps(spark):
    weekly = make_df(
        spark,
        WEEKLY_SCHEMA,
        ("9", "cv", 1, 10.0),
        ("9", "cv", 2, 12.0),
        ("9", "cv", 4, 17.0),
    )
    assert_rows(
        growth.with_period_growth(weekly).select("wow_growth_pct"),
        [(None,), (20,), (500 / 12,)],
    )
    assert_rows(growth.compute_trend_slope(weekly), [("9", "cv", 4, 3, 33 / 14)])


def test_growth_window_spans_containers_unless_partitioned_by_series(spark):
    weekly = make_df(
        spark,
        WEEKLY_SCHEMA,
        ("9", "bnv", 1, 0.0),
        ("9", "bnv", 2, 10.0),
        ("9", "cv", 1, 15.0),
    )
    cross_container_growth = growth.with_period_growth(weekly).select("wow_growth_pct")
    assert_rows(cross_container_growth, [(None,), (None,), (50,)])
    assert_rows(
        growth.with_period_growth(weekly, SERIES_KEY).select("wow_growth_pct"),
        [(None,)] * 3,
    )


def test_level_series_supports_custom_containers(spark):
    schema = "station string, reading_date date, device string, bin double"
    history = make_df(
        spark, schema, ("Quay", day(-1), "7", 2.5), ("Quay", day(0), "7", 10.0)
    )
    changes = LevelSeries(
        history, [Container("bin", ContainerKind.VAULT, 12.5)]
    ).changes()
    assert_rows(changes.select("level", "pct_diff_clean"), [(10, None), (2.5, -60)])


def test_changes_are_independent_of_row_order_and_partitioning(spark, odd_fleet):
    history = read_table(spark, odd_fleet, "level_history")
    shuffled = history.repartition(5).sortWithinPartitions("qtr")
    assert_same_df(LevelSeries(shuffled).changes(), LevelSeries(history).changes())


@pytest.mark.parametrize("group_rows", [50_000, 4], ids=["whole", "sliced"])
def test_outlier_is_detected_among_large_magnitude_diffs(spark, group_rows):
    levels = [-1e10 * i - 100 * (i > 5) for i in range(11)]
    with settings(spark, {MAX_GROUP_ROWS.key: group_rows}):
        changes = [
            row[0]
            for row in collect_cleaned_diffs(series_of(spark, "qtr", levels), "qtr")
        ]
    assert changes == [None, *[-1e10] * 5, None, *[-1e10] * 4]
