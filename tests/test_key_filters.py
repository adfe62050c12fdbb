"""Test that Bloom filters preserve join results while excluding most rows from the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_rows,
    assert_same_df,
    make_df,
    make_input_df,
    collect_plan_metrics,
    make_reading,
    settings,
)
from tillwatch.fleet import READING_KEY
from tillwatch.operators.bloom import BloomFilter
from tillwatch.operators.history import (
    first_readings,
    join_by_reading_key,
    new_readings,
    prune_to_batch_dates,
)
from tillwatch.operators.rows import join_null_safe, match_rows

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tillwatch.maxBroadcastBytes": 0,
}


def count_shuffled_rows(df) -> int:
    return collect_plan_metrics(df)["Exchange", "shuffleRecordsWritten"]


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        make_reading(str(device), offset, qtr=1.0)
        for device in range(500)
        for offset in range(-20, 0)
    ]
    return make_input_df(
        spark, "level_history", [*rows, make_reading(None, None, None)]
    ).drop("row_id", "service_day")


@pytest.fixture(scope="module")
def batch(spark):
    """Return a batch with a few new readings and one stale device per stored date."""
    stale_rows = [
        make_reading(str(-offset), offset, qtr=2.0) for offset in range(-20, 0)
    ]
    fresh_rows = [
        make_reading("1", 0),
        make_reading("1", 0),
        make_reading("1", -3, None),
        make_reading(None, None, None),
    ]
    return make_input_df(spark, "level_history", stale_rows + fresh_rows)


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 400), (64, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_strangers
):
    df = spark.range(22_000).selectExpr(
        "nullif(id, 0) AS key", "IF(id % 2 = 0, NULL, 'x') AS other"
    )
    with settings(spark, {"spark.tillwatch.maxFilterBytes": max_bytes}):
        candidates_df, rejected_df = BloomFilter.of(
            df.filter("key < 2000 OR key IS NULL"), ["key", "other"]
        ).split(df)
    assert rejected_df.filter("key < 2000 OR key IS NULL").isEmpty()
    assert (
        22_000 - rejected_df.count() == candidates_df.count() <= 2000 + most_strangers
    )


def test_stale_devices_do_not_cause_full_history_shuffle(spark, stored, batch):
    with settings(spark, NO_BROADCASTS):
        filtered_df = new_readings(batch, stored, ["row_id"])
        date_pruned_df = join_null_safe(
            first_readings(batch),
            prune_to_batch_dates(stored, batch),
            READING_KEY,
            "anti",
        )
        assert (
            count_shuffled_rows(date_pruned_df) > 10_000
            and count_shuffled_rows(filtered_df) < 300
        )
    assert_same_df(filtered_df, date_pruned_df)
    assert filtered_df.count() == 2


@pytest.mark.parametrize("how", ["left", "anti"])
def test_unmatched_rows_bypass_shuffle(spark, stored, batch, how):
    lookup_df = batch.filter("reading_date > '2022-01-25'").select(
        *READING_KEY, lit("seen").alias("mark")
    )
    with settings(spark, NO_BROADCASTS):
        joined_df = join_by_reading_key(stored, lookup_df, how)
        assert count_shuffled_rows(joined_df) < 300
    assert_same_df(joined_df, join_null_safe(stored, lookup_df, READING_KEY, how))


def test_match_rows_with_many_values_shuffles_only_candidate_cells(spark):
    df = spark.range(5000).selectExpr(
        "id", "concat('a', id) AS a", "concat('b', id) AS b", "id * 3 AS c"
    )
    values_df = make_df(
        spark,
        "value string",
        *zip(["a7", "b7", "30", None, *(f"z{n}" for n in range(200))]),
    )
    with settings(spark, NO_BROADCASTS):
        matched_df = match_rows(df, values_df, ["id"])
        assert count_shuffled_rows(matched_df) < 600
    assert_rows(matched_df, [(7, ["a", "b"]), (10, ["c"])])
