"""Test outage detection and callout planning against hand-calculated results and exhaustive search."""

from __future__ import annotations

import itertools
from datetime import datetime, time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    day,
    make_df,
    make_reading,
    collect_rows,
    write_inputs,
)
from tillwatch.models.assignment import optimise_assignment
from tillwatch.models.callouts import Crews, plan_stops
from tillwatch.plans.issues import idle_machine_outages
from tillwatch.plans.scheduling import callout_plan


def test_outage_spans_reporting_gaps_and_refills(spark, tmp_path):
    levels = {-20: 500, -19: 490, -18: 490, -15: 900, -14: 900, -13: 880, -12: 880}
    history = [
        make_reading("2211", offset, qtr=float(level), notes=100.0 + offset)
        for offset, level in levels.items()
    ]
    history += [
        make_reading("b", offset, lum9=float(-offset)) for offset in (-19, -18, -14)
    ]
    orders = [
        {
            "file_name": f"wm_order{offset}",
            "modified_at": datetime.combine(day(offset), time(9)),
            "line_no": 2,
            "device_id": "2211",
            "short_description": f"jam {offset}",
        }
        for offset in (-19, -18, -7, -6, -4)
    ]
    outages_df = idle_machine_outages(
        spark, write_inputs(tmp_path, level_history=history, work_orders=orders)
    )
    expected = [
        (day(-18), day(-14), "Quay", 3, 2, day(-13), 2),
        (day(-12), day(-12), "Quay", 1, 0, None, 2),
    ]
    assert_rows(outages_df, [("2211", *outage) for outage in expected])


def test_callout_plan_defers_station_with_later_stockout(spark, tmp_path):
    def make_hopper_readings(
        device: str, station: str | None, final_level: float, daily_usage: float
    ) -> list[dict]:
        return [
            make_reading(
                device, offset, station, qtr=final_level - daily_usage * (offset + 1)
            )
            for offset in (-2, -1)
        ]

    labels = ["Thur", "Fri"]
    input_dir = write_inputs(
        tmp_path,
        level_history=[
            *make_hopper_readings("fast", "Quay", 0, 250),
            *make_hopper_readings("slow", "Pier", 150, 50),
            *make_hopper_readings("fine", "Mole", 900, 1),
            *make_hopper_readings("lost", None, 0, 9),
        ],
        device_schedule=[{"device": "fast", "service_day": label} for label in labels],
        service_calendar=[
            {"calendar_date": f"2/{day_of_month}/22", "weekly": label}
            for day_of_month, label in enumerate(labels, 10)
        ],
    )
    plan_df = callout_plan(spark, input_dir, crews=Crews(days=2, stops_per_day=1))
    assert_rows(
        plan_df,
        [("Quay", 3, day(0), 3), ("Pier", 12, day(1), 12), ("Mole", 0, None, 0)],
    )


@given(
    st.lists(st.tuples(*[st.integers(0, 9)] * 3), min_size=1, max_size=6),
    st.integers(0, 2),
)
def test_optimised_assignment_matches_brute_force_optimum(values, stops_per_day):
    benefits = np.array([(0, *row) for row in values], float)
    stations = range(len(values))
    assignment = optimise_assignment(
        benefits, np.zeros(len(values), int), np.array([np.inf, *[stops_per_day] * 3])
    )
    plans = np.array(list(itertools.product(range(4), repeat=len(values))))
    feasible_plans = plans[
        np.all(
            [(plans == choice).sum(axis=1) <= stops_per_day for choice in (1, 2, 3)],
            axis=0,
        )
    ]
    assert np.bincount(assignment, minlength=4)[1:].max() <= stops_per_day
    assert (
        benefits[stations, assignment].sum()
        == benefits[stations, feasible_plans].sum(axis=1).max()
    )


def test_grouped_planning_reaches_global_optimum(spark):
    rng = np.random.default_rng(3)
    benefits = np.insert(
        rng.exponential(5, (290, 1)) * rng.random((290, 5)).round(1), 0, 0, axis=1
    )
    rows = [
        (str(i), 1.0, station_benefits)
        for i, station_benefits in enumerate(benefits.tolist())
    ]
    benefits_df = make_df(
        spark, "station string, exposed_days double, worth array<double>", *rows
    )
    plan_df = plan_stops(benefits_df, day(0), Crews(group_size=40, rivals_per_move=8))
    optimal_assignment = optimise_assignment(
        benefits, np.zeros(len(benefits), int), np.array([np.inf, *[15] * 5])
    )
    assert_rows(
        plan_df.groupBy("stop_date").count(),
        [(None, 215), *((day(offset), 15) for offset in range(5))],
    )
    stops = collect_rows(plan_df.dropna().select("station", "stop_date", "saved_days"))
    assert all(
        saved_days == benefits[int(station), (stop_date - day(-1)).days] > 0
        for station, stop_date, saved_days in stops
    )
    assert sum(saved_days for *_, saved_days in stops) == pytest.approx(
        benefits[range(len(benefits)), optimal_assignment].sum()
    )
