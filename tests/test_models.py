"""Test trained models on held-out data and optimisers against naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    assert_same_df,
    assert_same_table,
    data_folder,
    day,
    make_df,
    make_input_df,
    make_reading,
    collect_rows,
    run_sql,
    settings,
    write_inputs,
)
from tillwatch.fleet import CONTAINERS, WEEKLY_LABELS
from tillwatch.models.day_balance import allocate_to_least_loaded, rebalance_days
from tillwatch.models.kernels import median_slope
from tillwatch.models.stockout_risk import build_risk_examples
from tillwatch.models.usage_clusters import cluster_profiles
from tillwatch.operators.burn import burn_rates
from tillwatch.operators.series import LevelSeries
from tillwatch.plans import learning, learning_sql, scheduling
from tillwatch.session import MAX_GROUP_ROWS

CAPACITIES = {container.name: container.capacity for container in CONTAINERS}


@pytest.fixture(scope="module")
def fleet() -> str:
    return data_folder("sf0.01")


def test_usage_forecast_outperforms_mean_baseline(spark, fleet):
    predictions = learning.usage_forecast_model(spark, fleet).toArrow()
    baseline = run_sql(fleet, learning_sql.HELD_OUT_USE_WITH_PLAIN_MEAN)
    assert_same_table(
        predictions.drop_columns("predicted"), baseline.drop_columns("predicted")
    )

    def compute_normalised_error(table) -> float:
        pdf = table.to_pandas()
        abs_errors = (pdf.used - pdf.predicted).abs()
        return (abs_errors / pdf.container.map(CAPACITIES)).sum(skipna=False)

    assert compute_normalised_error(predictions) <= 0.8 * compute_normalised_error(
        baseline
    )


def test_usage_forecast_ignores_held_out_values_and_covers_unseen_series(
    spark, tmp_path
):
    training_rows = [
        make_reading("a", offset, qtr=100.0 - 10 * offset) for offset in range(-40, -13)
    ]
    held_out_rows = [
        make_reading(device, offset, qtr=500.0 - 3 * offset, dollar=500.0 - offset)
        for device in ("a", "unseen")
        for offset in (-1, 0)
    ]
    input_dir = write_inputs(tmp_path, level_history=training_rows + held_out_rows)
    predictions_df = learning.usage_forecast_model(spark, input_dir).drop(
        "reading_date"
    )
    expected = [
        (device, *row)
        for device in ("a", "unseen")
        for row in [("qtr", 3, 10), ("dollar", 1, 0)]
    ]
    assert_rows(predictions_df, expected)


def test_stockout_risk_has_high_auc_and_calibrated_mean(spark, fleet):
    predictions = learning.stockout_risk_model(spark, fleet).toArrow()
    assert_same_table(
        predictions.drop_columns("risk"),
        run_sql(fleet, learning_sql.HELD_OUT_RISK_CASES),
    )
    pdf = predictions.to_pandas()
    num_positives = pdf.ran_out.sum()
    mean_positive_rank = pdf.risk.rank()[pdf.ran_out].mean()
    auc = (mean_positive_rank - (num_positives + 1) / 2) / (len(pdf) - num_positives)
    assert pdf.risk.between(0, 1).all()
    assert auc >= 0.9
    assert pdf.risk.mean() == pytest.approx(pdf.ran_out.mean(), rel=0.25)


def test_risk_features_do_not_leak_future_readings(spark):
    rng = random.Random(4)
    rows = [
        make_reading("a", offset, stack5=float(rng.randrange(326)))
        for offset in range(-40, 1)
    ]

    def build_features(history: list[dict]):
        examples_df = build_risk_examples(
            LevelSeries(make_input_df(spark, "level_history", history))
        )
        return examples_df.where(examples_df.reading_date <= day(-11)).drop("ran_out")

    assert_same_df(build_features(rows), build_features(rows[:30]))


def assert_converged(clustered_df) -> float:
    """Assert that each centroid is its cluster's mean and each point is assigned to its nearest centroid.

    Return the fraction of variance unexplained.
    """
    pdf = clustered_df.toPandas()
    points = np.stack(pdf.profile)
    centroids = np.stack(pdf.centre)
    for cluster in set(pdf.cluster):
        in_cluster = (pdf.cluster == cluster).to_numpy()
        assert (
            np.abs(points[in_cluster].mean(axis=0) - centroids[in_cluster]).max()
            <= 1e-3
        )
        distances = np.linalg.norm(points - centroids[in_cluster][0], axis=1)
        assert (np.linalg.norm(points - centroids, axis=1) <= distances + 1e-9).all()
    return ((points - centroids) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clusters_explain_most_weekday_usage_variance(spark, fleet):
    clustered_df = learning.device_usage_clusters(spark, fleet)
    shares_df = clustered_df.selectExpr(
        "device", "posexplode(profile) AS (weekday, share)"
    )
    assert_same_table(shares_df.toArrow(), run_sql(fleet, learning_sql.WEEKDAY_SHARES))
    assert_rows(clustered_df.select("cluster").distinct(), [(0,), (1,), (2,), (3,)])
    assert assert_converged(clustered_df) <= 0.5


@pytest.mark.parametrize("distinct", [2, 4])
def test_rare_profiles_form_separate_clusters(spark, distinct):
    profiles = [np.eye(7)[i].tolist() for i in [0] * 200 + list(range(distinct))]
    clustered_df = cluster_profiles(
        make_df(spark, "profile array<double>", *((p,) for p in profiles))
    )
    assert_rows(
        clustered_df.select("cluster").distinct(), [(i,) for i in range(distinct)]
    )
    assert assert_converged(clustered_df) == pytest.approx(0)


def test_symptom_classifier_meets_accuracy_threshold_on_open_orders(spark):
    input_dir = data_folder("sf0.1")
    predictions = learning.symptom_classifier(spark, input_dir).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted_code"),
        run_sql(input_dir, learning_sql.ORDERS_TO_CODE),
    )
    orders_pdf = predictions.to_pandas()
    labelled_pdf = orders_pdf.dropna(subset="symptom_code")
    assert orders_pdf.predicted_code.notna().all()
    assert (labelled_pdf.predicted_code == labelled_pdf.symptom_code).mean() >= 0.7


@pytest.mark.parametrize(
    ("closed_code", "expected"),
    [
        ("JAM", [("FULL", True, "JAM")]),
        (None, [("FULL", True, None), (None, False, None)]),
    ],
)
def test_symptom_classifier_trains_only_on_closed_orders(
    spark, tmp_path, closed_code, expected
):
    closed_order = {
        "file_name": "wm_order b",
        "symptom_code": closed_code,
        "short_description": "jam",
    }
    open_order = {"file_name": "wm_order a", "symptom_code": "FULL"}
    file_metadata = {"modified_at": datetime(2022, 2, 7), "line_no": 2}
    input_dir = write_inputs(
        tmp_path, work_orders=[closed_order | file_metadata, open_order | file_metadata]
    )
    predictions_df = learning.symptom_classifier(spark, input_dir)
    assert_rows(
        predictions_df.select("symptom_code", "held_out", "predicted_code"), expected
    )


@examples(database=None, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 40), st.integers(0, 5), min_size=1), min_size=1
    ),
    st.sampled_from([1, 30, 10_000]),
)
def test_median_slope_is_exact_for_any_memory_limit(series, memory_limit):
    series = [sorted(points.items()) for points in series]
    pairwise_slopes = [
        [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)]
        for points in series
    ]
    series_array = pa.array(
        [[{"x": x, "y": y} for x, y in points] for points in series]
    )
    actual = median_slope(series_array, memory_limit).field("median_slope").to_pylist()
    assert actual == [
        pytest.approx(median(slopes)) if slopes else None for slopes in pairwise_slopes
    ]


@examples(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(1, 40),
)
def test_bulk_allocation_matches_sequential_greedy_allocation(
    loads, station_size, num_stations
):
    expected = [0] * len(loads)
    for _ in range(num_stations):
        expected[
            min(range(len(loads)), key=lambda i: loads[i] + station_size * expected[i])
        ] += 1
    assert allocate_to_least_loaded(loads, station_size, num_stations) == expected


def test_rebalanced_days_are_locally_optimal(spark):
    rng = random.Random(8)
    station_sizes = {f"s{i}": rng.choice([1, 1, 1, 2, 3, 7]) for i in range(60)} | {
        "hub": 25
    }
    rows = [
        {
            "station": station,
            "device": str(device),
            "service_day": rng.choice(WEEKLY_LABELS),
        }
        for station, size in station_sizes.items()
        for device in [*range(size), 0]
    ]
    rows += [
        {"station": "hub", "service_day": "Mon"},
        {"station": "x", "device": "1", "service_day": "mon"},
    ]
    plan_df = rebalance_days(make_input_df(spark, "device_schedule", rows))
    loads = Counter()
    for _, num_devices, label, _ in collect_rows(plan_df):
        loads[label] += num_devices
    assert_rows(plan_df.select("station", "devices"), station_sizes.items())
    min_load = min(loads[label] for label in WEEKLY_LABELS)
    assert all(
        load == loads[label] <= min_load + size
        for _, size, label, load in collect_rows(plan_df)
    )
    with settings(spark, {MAX_GROUP_ROWS.key: 7}):
        assert_same_df(
            rebalance_days(make_input_df(spark, "device_schedule", reversed(rows))),
            plan_df,
        )


def test_schedule_design_reduces_stockouts_without_extra_visits(spark, fleet):
    schedule_pdf = scheduling.service_schedule_design(spark, fleet).toPandas()
    devices = run_sql(
        fleet,
        "SELECT device FROM level_history UNION SELECT device FROM device_schedule",
    )
    assert sorted(schedule_pdf.device) == sorted(
        devices["device"].drop_null().to_pylist()
    )
    assert schedule_pdf.new_service_day.notna().all()
    assert (
        schedule_pdf.new_visits_per_week.sum()
        <= schedule_pdf.current_visits_per_week.sum() + 1e-6
    )
    comparable_pdf = schedule_pdf.dropna(subset="current_exhausted_days_per_week")
    totals = comparable_pdf.sum(numeric_only=True)
    assert (
        totals.new_exhausted_days_per_week
        < 0.6 * totals.current_exhausted_days_per_week
    )


def test_partitioning_global_ranking_does_not_change_schedule(spark, odd_fleet):
    with settings(spark, {MAX_GROUP_ROWS.key: 30}):
        partitioned_df = scheduling.service_schedule_design(spark, odd_fleet)
    assert_same_df(partitioned_df, scheduling.service_schedule_design(spark, odd_fleet))


def test_visits_are_reallocated_from_idle_to_busy_devices(spark, tmp_path):
    calendar = [
        {
            "calendar_date": f"{day(offset):%m/%d/%y}",
            "weekly": "Mon" if offset % 7 == 0 else None,
            "every_other": "Mon. A" if offset % 14 == 0 else "",
            "biweekly": "Mon/Thur" if offset % 7 in (0, 3) else None,
        }
        for offset in range(56)
    ]
    daily_usage = {"busy": 250, "idle": 1, "unused": 0}
    input_dir = write_inputs(
        tmp_path,
        level_history=[
            make_reading(d, i - 3, qtr=1000.0 - i * daily_usage[d])
            for d in daily_usage
            for i in range(4)
        ],
        device_schedule=[
            {"device": d, "service_day": "Mon"}
            for d in [*daily_usage, "silent", "idle", None]
        ],
        service_calendar=calendar,
    )
    schedule_df = scheduling.service_schedule_design(spark, input_dir).select(
        "device", "new_service_day"
    )
    expected = {
        "busy": "Mon/Thur",
        "idle": "Mon. A",
        "unused": "Mon. A",
        "silent": "Mon",
    }
    assert_rows(schedule_df, expected.items())

    sparse_input_dir = write_inputs(
        tmp_path / "sparse",
        level_history=[
            make_reading(d, i, qtr=1000.0 - i * daily_usage[d])
            for d in daily_usage
            for i in range(4)
        ],
        device_schedule=[{"device": "unused", "service_day": "Mon"}],
        service_calendar=calendar,
    )
    schedule_df = scheduling.service_schedule_design(spark, sparse_input_dir)
    expected = [
        ("unused", "Mon. A", True),
        ("busy", "Mon. A", True),
        ("idle", None, False),
    ]
    assert_rows(schedule_df.select("device", "new_service_day", "covered"), expected)


@pytest.mark.parametrize(
    "job",
    [
        learning.usage_forecast_model,
        learning.stockout_risk_model,
        learning.symptom_classifier,
    ],
    ids=lambda job: job.__name__,
)
def test_model_job_can_rerun_with_same_output_dir(spark, odd_fleet, tmp_path, job):
    (tmp_path / "history").write_text("kept")
    first_df, second_df = (
        job(spark, odd_fleet, output_dir=str(tmp_path)) for _ in range(2)
    )
    assert first_df.count() == second_df.count() > 0
    assert len(list(tmp_path.glob("models/*"))) == 2 and (tmp_path / "history").exists()


@pytest.mark.parametrize(
    "job",
    [
        learning.usage_forecast_model,
        learning.stockout_risk_model,
        learning.device_usage_clusters,
        scheduling.service_schedule_design,
    ],
    ids=lambda job: job.__name__,
)
def test_models_handle_edge_cases_and_empty_input(spark, odd_fleet, tmp_path, job):
    float_values = [
        value
        for row in collect_rows(job(spark, odd_fleet))
        for value in row
        if isinstance(value, float)
    ]
    assert np.isfinite(float_values).all()
    assert job(spark, write_inputs(tmp_path)).isEmpty()
