"""Tests that stored tables stay consistent after interrupted and retried writes."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, make_df, make_reading, stock_row, write_inputs
from tillwatch.schemas import LONG, TEXT, schema
from tillwatch.sinks import tables

COLUMNS = "key string, value long"


@pytest.fixture
def table(spark, tmp_path) -> tables.StoredTable:
    return tables.StoredTable(
        spark, str(tmp_path / "a [b]"), schema(key=TEXT, value=LONG), ["key"]
    )


@pytest.fixture
def inputs(tmp_path) -> str:
    """Write inputs where a stored reading is redelivered and another reading appears in two daily files."""
    stock_rows = [
        stock_row("stacker.220205.csv", 2, "Quay", "2221", "2/4/2022", "50"),
        stock_row("stacker.220207.csv", 2, "Quay", "2221", "2/4/2022", "70"),
        stock_row("stacker.220207.csv", 3, "Quay", "2221", "2/6/2022", "90"),
    ]
    history_rows = [make_reading("2221", -1, lum9=100.0)]
    return write_inputs(
        tmp_path / "in", level_history=history_rows, stacker_rows=stock_rows
    )


def test_upserts_replace_by_key_before_and_after_compaction(spark, table, monkeypatch):
    monkeypatch.setitem(tables.LOADS_BEFORE_COMPACTION, tables.UPSERT, 2)
    assert table.read().isEmpty()
    table.append(make_df(spark, COLUMNS, ("kept", 0), (None, 0)))
    for value in range(1, 5):
        table.upsert(make_df(spark, COLUMNS, (None, value), ("new", -value)))
        assert_rows(table.read(), [("kept", 0), (None, value), ("new", -value)])
    assert [load.kind for load in table.loads()] == [
        "append",
        "upsert",
        "upsert",
        "full",
        "upsert",
    ]
    assert_rows(table.read(before=2), [("kept", 0), (None, 1), ("new", -1)])


def test_written_by_returns_only_new_rows_when_append_triggers_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setitem(tables.LOADS_BEFORE_COMPACTION, tables.APPEND, 1)
    for value, key in enumerate("ab"):
        table.append(make_df(spark, COLUMNS, (key, value)))
    assert [load.kind for load in table.loads()] == ["append", "full"]
    assert_rows(table.read(), [("a", 0), ("b", 1)])
    assert_rows(table.written_by(1), [("b", 1)])


def test_append_is_idempotent_per_load_number(spark, table):
    for value in (1, 2):
        table.append(make_df(spark, COLUMNS, ("a", value)), number=0)
    assert_rows(table.read(), [("a", 1)])


def test_read_ignores_uncommitted_writes(spark, table, tmp_path):
    table.append(make_df(spark, COLUMNS, ("a", 1)))
    table.upsert(make_df(spark, COLUMNS, ("a", 2)))
    next(tmp_path.glob("*/load-*-upsert-*/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 1)])
    table.upsert(make_df(spark, COLUMNS, ("a", 3)))
    assert_rows(table.read(), [("a", 3)])
