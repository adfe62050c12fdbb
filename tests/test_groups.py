"""Test the skewed-group operators against plain Python reference implementations."""

from __future__ import annotations

import random
from itertools import groupby
from statistics import mean, median, stdev

import pytest

from tests.support import (
    assert_rows,
    make_df,
    make_input_df,
    make_reading,
    collect_rows,
    settings,
)
from tillwatch.models.series_fits import clip_outliers_iteratively
from tillwatch.operators import groups
from tillwatch.operators.forecast import paginate_pick_lists
from tillwatch.operators.series import LevelSeries
from tillwatch.operators.stations import compare_with_peers
from tillwatch.session import MAX_GROUP_ROWS


@pytest.fixture(autouse=True)
def tiny_groups(spark):
    """Treat groups of more than seven rows as skewed, and disable coalescing so slices span partitions."""
    with settings(
        spark,
        {MAX_GROUP_ROWS.key: 7, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        yield


@pytest.mark.parametrize("listed_groups", [1000, 1])
def test_window_calculations_match_python_reference(spark, monkeypatch, listed_groups):
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", listed_groups)
    rng = random.Random(3)
    rows = [
        (key, position, rng.randrange(9) if rng.random() < 0.15 else None)
        for key, size in [(None, 90), ("hot", 40), ("small", 4)]
        for position in [*range(size), None]
    ]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        previous_value = None
        total = 0
        for row in group_rows:
            total += row[2] or 0
            expected.append((*row, previous_value, total, len(group_rows)))
            previous_value = previous_value if row[2] is None else row[2]

    def add_window_columns(df, group_ops):
        df = group_ops.previous(df, "earlier", "value")
        df = group_ops.running_sum(df, "total", "coalesce(value, 0)")
        return group_ops.totals(df, {"size": "count(1)"})

    df = make_df(
        spark, "key string, place int, value int", *rng.sample(rows, len(rows))
    )
    is_skewed = groups.detect_skewed_groups(df, ["key"])
    assert_rows(
        groups.apply_over_groups(df, ["key"], ["place"], add_window_columns, is_skewed),
        expected,
    )


def test_skewed_summaries_are_sliced_recursively(spark):
    group_ops_types = []

    def add_row_number(df, group_ops):
        group_ops_types.append(type(group_ops))
        return group_ops.running_sum(df, "place", "1")

    summaries = spark.range(40).selectExpr(
        "'hot' AS key", f"id * 300 AS {groups.SLICE}"
    )
    numbered_df = groups.apply_over_summaries(summaries, ["key"], add_row_number)
    assert group_ops_types == [groups.SlicedGroups]
    assert_rows(numbered_df, [("hot", i * 300, i + 1) for i in range(40)])


def test_only_groups_above_row_limit_are_skewed(spark):
    df = make_df(spark, "key string", *[(None,)] * 8, *[("at limit",)] * 7)
    assert_rows(
        df.filter(groups.detect_skewed_groups(df, ["key"])).distinct(), [(None,)]
    )
    assert groups.detect_skewed_groups(df.dropna(), ["key"]) is None


def test_no_slice_exceeds_row_limit(spark):
    slices = (
        groups.sort_into_slices(spark.range(200), ["id"]).groupBy(groups.SLICE).count()
    )
    assert max(size for _, size in collect_rows(slices)) == 7


def test_previous_level_is_forward_filled_across_all_null_slices(spark):
    rows = [
        make_reading(None, -60, qtr=900.0),
        *(make_reading(None, -i) for i in range(1, 60)),
    ]
    rows += [
        make_reading(None, None, qtr=800.0),
        *[make_reading(None, None, qtr=1.0)] * 30,
    ]
    changes = LevelSeries(make_input_df(spark, "level_history", rows)).changes()
    assert_rows(changes.select("level", "level_diff"), [(900, None), (800, -100)])


def test_median_is_exact_for_skewed_stations(spark):
    rng = random.Random(5)
    sizes = {"even": 40, "odd": 21, "small": 2}
    rates = {
        name: [float(rng.randrange(30)) for _ in range(size)]
        for name, size in sizes.items()
    }
    device_rows = [
        (f"{name}{i}", name, rate)
        for name in rates
        for i, rate in enumerate(rates[name])
    ]
    df = make_df(
        spark, "device string, station string, daily_mean_level double", *device_rows
    )
    result = compare_with_peers(
        df.selectExpr("*", "'cv' container"), df.select("device", "station")
    )
    expected = [(name, sizes[name], median(rates[name])) for name in rates]
    assert_rows(
        result.select("station", "peers", "station_median").distinct(), expected
    )


def test_skewed_pick_list_pages_are_full_and_ordered(spark):
    devices = [f"222{i:02d}" for i in range(23)]
    forecast = make_df(
        spark, "device string, container string", *((d, "lum9") for d in devices * 2)
    )
    pages = paginate_pick_lists(forecast, page_size=10).select(
        "report_position", "page", "devices"
    )
    assert collect_rows(pages) == [
        (3, 1, devices[:10]),
        (3, 2, devices[10:20]),
        (3, 3, devices[20:]),
    ]


def test_outlier_clipping_on_skewed_series_matches_python_reference(spark):
    drops = [*range(1, 13), 5, 5, 5, 40, 90, 400]
    levels = [1000.0 - sum(drops[:count]) for count in range(len(drops) + 1)]
    rows = [make_reading("9", offset, qtr=level) for offset, level in enumerate(levels)]
    inliers, passes = drops, 0
    while stdev(inliers) > 3 and max(inliers) > mean(inliers) + 2 * stdev(inliers):
        inliers, passes = [
            drop for drop in inliers if drop <= mean(inliers) + 2 * stdev(inliers)
        ], passes + 1
    clipped = clip_outliers_iteratively(
        LevelSeries(make_input_df(spark, "level_history", rows))
    )
    assert passes == 3
    assert_rows(
        clipped,
        [("9", "qtr", len(drops), len(inliers), passes, mean(inliers), max(inliers))],
    )
