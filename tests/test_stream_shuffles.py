"""Tests that a large micro-batch shuffles its wide readings but not the unpivoted levels."""

from __future__ import annotations

from tests.support import assert_rows, make_input_df, collect_plan_metrics, make_reading
from tillwatch.streaming import readings

SHUFFLE_RECORDS_METRIC = "Exchange", "shuffleRecordsWritten"


def make_batch(spark, days: range):
    """Build readings for three devices whose levels drop by a different amount each day."""
    rows = [
        make_reading(device, offset, lum9=offset * offset / 8)
        for device in ("a", "b", None)
        for offset in days
    ]
    return make_input_df(spark, "level_history", rows)


def track_shuffled_rows_per_write(monkeypatch, table, method_name: str) -> list[int]:
    """Patch a table's write method and return a list that records each write's shuffled row count."""
    counts = []
    original_write = getattr(table, method_name)

    def write_spy(df, number):
        counts.append(collect_plan_metrics(df)[SHUFFLE_RECORDS_METRIC])
        original_write(df, number)

    monkeypatch.setattr(table, method_name, write_spy)
    return counts


def test_weekly_stock_levels_look_up_keys_only_for_already_stored_dates(
    spark, tmp_path, monkeypatch
):
    job = readings.WeeklyStockLevels(spark, str(tmp_path))
    lookup_counts = []
    original_new_readings = readings.new_readings

    def new_readings_spy(batch, *args):
        lookup_counts.append(batch.count())
        return original_new_readings(batch, *args)

    monkeypatch.setattr(readings, "new_readings", new_readings_spy)
    job.handle(job.prepare(make_batch(spark, range(-20, -9))), 0)
    job.handle(job.prepare(make_batch(spark, range(-10, 0))), 1)
    assert lookup_counts == [0, 3]
    assert_rows(job.result().selectExpr("sum(readings)"), [(60,)])
