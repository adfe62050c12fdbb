"""Test column renaming and per-series differences on user-supplied tables."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, assert_same_df, make_df, settings
from tillwatch import cli
from tillwatch.operators.differences import with_differences
from tillwatch.operators.rows import MissingColumnError, conform_columns


def test_columns_are_renamed_simultaneously_and_selected_in_order(spark):
    df = make_df(spark, "a int, b int, `c.d` int, e int", (1, 2, 3, 4))
    conformed_df = conform_columns(
        df, {"a": "b", "b": "a", "c.d": "e"}, ["e", "a", "b"]
    )
    assert conformed_df.first().asDict() == {
        "e": 3,
        "a": 2,
        "b": 1,
    } and conformed_df.columns == ["e", "a", "b"]


@pytest.mark.parametrize(
    ("rename", "keep", "missing"), [({"x": "b"}, ["a"], "x"), ({"a": "b"}, ["a"], "a")]
)
def test_missing_column_raises_error(spark, rename, keep, missing):
    with pytest.raises(MissingColumnError, match=f"\\) {missing}$"):
        conform_columns(make_df(spark, "a int"), rename, keep)


def test_differences_follow_sort_order_and_do_not_skip_nulls(spark):
    rows = [
        (None, 3, 9),
        (None, None, 1),
        (None, 1, 4),
        ("x", 1, 5),
        ("x", 2, None),
        ("x", 3, 6),
    ]
    df = make_df(spark, "series string, `at.day` int, row int", *rows)
    result_df = with_differences(
        df, ["series"], ["at.day"], {"before": "row"}, {"now": "at.day"}
    )
    assert result_df.columns == ["series", "at.day", "row", "now", "before"]
    expected_new_values = [
        (1, 5),
        (3, -8),
        (None, None),
        (None, None),
        (1, None),
        (2, None),
    ]
    assert_rows(
        result_df,
        [
            row + new_values
            for row, new_values in zip(rows, expected_new_values, strict=True)
        ],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_splitting_skewed_series_preserves_differences(spark, keys):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 200, NULL) AS key", "id % 700 AS at", "id * id AS value"
    )
    expected_df = with_differences(df, keys, ["at"], {"change": "value"})
    with settings(spark, {"spark.tillwatch.maxGroupRows": 100}):
        assert_same_df(
            with_differences(df, keys, ["at"], {"change": "value"}), expected_df
        )


def test_cli_accepts_rename_and_capacity_options(spark, tmp_path, monkeypatch):
    rows = [
        ("m", "beans", 1, 1, 400),
        ("m", "beans", 2, 2, 501),
        ("m", "beans", 3, 3, 350),
        ("m", "milk", 1, 4, 1),
    ]
    schema = "machine string, container string, day int, reading_id int, grams int"
    make_df(spark, schema, *rows).write.parquet(f"{tmp_path}/coffee.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rename_args = [
        "--rename",
        "machine=device",
        "--rename",
        "day=read_at",
        "--rename",
        "grams=level",
    ]
    path_args = ["--input", str(tmp_path), "--result", f"{tmp_path}/changes"]
    cli.main(
        ["differences", "coffee", *rename_args, "--capacity", "beans=500", *path_args]
    )
    changes_df = spark.read.parquet(f"{tmp_path}/changes").select(
        "previous_at", "level_diff", "pct_diff"
    )
    assert_rows(changes_df, [(None, None, None), (1, -50, -10)])
