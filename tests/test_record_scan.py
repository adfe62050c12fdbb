"""Tests for split-based record scanning and file listing without a Python-side list. All data is synthetic."""

from __future__ import annotations

import itertools
import os
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.java_gateway import GatewayClient
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_rows,
    csv_line,
    day,
    collect_plan_metrics,
    collect_rows,
    settings,
)
from tillwatch.fleet import names
from tillwatch.session import checkpoint
from tillwatch.sources import folders, text_files
from tillwatch.sources.csv_blocks import ParseCursor, LineFlags
from tillwatch.sources.file_sets import FileSet
from tillwatch.sources.text_files import MalformedQuoteError, RecordScan, scan_records

HISTORY_HEADER = csv_line("Service_Day", "Station", "Date", "Device", *names())
CELLS = ["", "a", "a,b", '"', '""', "\n", "\r\n\r\n", 'x\n"y"\nz', "\r", "é"]


def make_split_conf(split_bytes: int, block_lines: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": block_lines,
    }


@given(
    st.lists(
        st.lists(st.sampled_from(CELLS), min_size=2, max_size=4),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 7),
)
def test_records_round_trip_for_any_block_size(rows, block_lines):
    records = [csv_line(*cells).encode() for cells in rows]
    lines = b"\n\n".join(records).split(b"\n")
    cursor = ParseCursor(in_quotes=False)
    lines_by_record = {}
    for block in itertools.batched(lines, block_lines):
        parsed = cursor.read(LineFlags.of_csv(pa.array(block)))
        assert parsed["fault"] is None
        for i, (first, last) in enumerate(
            zip(parsed["firsts"], parsed["lasts"], strict=True)
        ):
            lines_by_record.setdefault(parsed["before"] + i, []).extend(
                block[first : last + 1]
            )
    assert {
        number: b"\n".join(parts) for number, parts in lines_by_record.items()
    } == dict(enumerate(records))


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"), [(1 << 20, 3), (257, 10_000), (600, 7)]
)
def test_multi_file_scan_is_independent_of_split_and_block_size(
    spark, tmp_path, split_bytes, block_lines
):
    rng, expected = random.Random(split_bytes), []
    for name in ("a.csv", "b.csv"):
        records = [csv_line(*rng.choices(CELLS, k=3)) for _ in range(120)]
        # This multiline field spans entire splits, which contain no quotes and look like ordinary records.
        records[50] = csv_line("long", "1,2,3\n" * 300)
        (tmp_path / name).write_bytes("\r\n".join(records).encode())
        expected += [
            (name, number, text) for number, text in enumerate(records, start=1)
        ]
    with settings(spark, make_split_conf(split_bytes, block_lines)):
        scan = RecordScan(FileSet(spark, str(tmp_path)))
    assert_rows(scan.records(), expected)
    assert_rows(scan.headers(), [row for row in expected if row[1] == 1])


@pytest.mark.parametrize(
    "bad", ['12" screen,x', '"never closed,x', '"two\nlines"and more,x', 'a"b"c,x']
)
def test_malformed_quote_error_reports_record_number_across_splits(
    spark, tmp_path, bad
):
    records = ['"a\nb",c', ""] * 200 + [bad] + ["d,e"] * 400
    (tmp_path / "late.csv").write_text("\n".join(records))
    with settings(spark, make_split_conf(500, 16)), pytest.raises(
        MalformedQuoteError, match="record 201 of late.csv"
    ):
        scan_records(FileSet(spark, str(tmp_path)))


def test_scan_history_checkpoints_lines_once_and_shuffles_only_split_boundaries(
    spark, tmp_path, monkeypatch
):
    stations = [
        "Quay",
        "A name so long that many splits end within it, on two\nlines",
    ] * 3000
    rows = (
        csv_line("NA", station, day(0), "a", i, *["NA"] * 11)
        for i, station in enumerate(stations)
    )
    (tmp_path / "history.csv").write_text("\n".join([HISTORY_HEADER, *rows]))
    checkpointed = []
    monkeypatch.setattr(
        text_files, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    with settings(spark, make_split_conf(20_000, 10_000)):
        history = folders.scan_history(spark, str(tmp_path / "history.csv"))
        blocks, splits = checkpointed
        assert collect_plan_metrics(blocks)["Exchange", "shuffleRecordsWritten"] == 0
    n_splits = splits.count()
    assert "lines" not in splits.columns and n_splits > 15
    assert (
        0
        < collect_plan_metrics(history)["Exchange", "shuffleRecordsWritten"]
        <= 2 * n_splits
    )
    assert collect_rows(history.orderBy("row_id").select("nickle", "station")) == list(
        enumerate(stations)
    )


def test_scan_history_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    row = csv_line('"A"', "Quay, West", day(0), "a", 1.5, *["NA"] * 10, "")
    (tmp_path / "history.csv").write_text("\n".join([HISTORY_HEADER, row]))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        history = folders.scan_history(spark, str(tmp_path))
        history.explain("codegen")
    assert_rows(history, [(2, '"A"', "Quay, West", day(0), "a", 1.5, *[None] * 11)])
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_type_error_reports_column_and_record_number(spark, tmp_path):
    rows = (
        csv_line("NA", "Quay", day(0), "a", cell, *["NA"] * 11) for cell in (1, "many")
    )
    (tmp_path / "history.csv").write_text("\n".join([HISTORY_HEADER, *rows]))
    with pytest.raises(
        SparkRuntimeException, match="record 3 of history.csv has a bad nickle"
    ):
        folders.scan_history(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("max_group_rows", [2, 1000])
def test_history_row_ids_are_unique_and_follow_file_name_order(
    spark, tmp_path, max_group_rows
):
    row_counts = {"é.csv": 2, "a.csv": 3, "B.csv": 1, "c.csv": 0, "d.csv": 2}
    for name, n_rows in row_counts.items():
        rows = (
            csv_line("NA", name, day(0), "a", i, *["NA"] * 11) for i in range(n_rows)
        )
        (tmp_path / name).write_text("\n".join([HISTORY_HEADER, *rows]))
    with settings(spark, {"spark.tillwatch.maxGroupRows": max_group_rows}):
        history = folders.scan_history(spark, str(tmp_path))
    ids, *columns = zip(
        *collect_rows(history.orderBy("row_id").select("row_id", "station", "nickle")),
        strict=True,
    )
    assert list(zip(*columns, strict=True)) == [
        (name, i) for name in sorted(row_counts) for i in range(row_counts[name])
    ]
    assert len(set(ids)) == len(ids)


def test_listing_includes_only_matching_top_level_files(spark, tmp_path):
    folder = tmp_path / "in [1]"
    for name in ("a 08:00.csv", "b%+.csv", "b.txt", "day=1/c.csv", "old.csv/d.csv"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("abc")
        os.utime(folder / name, (86_400.5, 86_400.5))
    (folder / "begun.csv").touch()
    files = FileSet(spark, str(folder), "*.csv")
    modified_at = datetime(1970, 1, 2, 0, 0, 0, 500_000)
    assert_rows(
        files.listing(), [("a 08:00.csv", 3, modified_at), ("b%+.csv", 3, modified_at)]
    )
    assert_rows(files.newest().lines(), [("a 08:00.csv", 0, b"abc")])
    assert folders.dated_files(spark, str(folder), ["a"], days=[]).listing().isEmpty()


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    calls = []
    original_send = GatewayClient.send_command

    def send_command_spy(client, command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(client, command, *args, **kwargs)

    def count_jvm_calls(n_files: int) -> int:
        folder = tmp_path / str(n_files)
        folder.mkdir()
        for i in range(n_files):
            (folder / f"stacker.220207-{i}.csv").write_text("x")
        calls.clear()
        files = folders.dated_files(spark, str(folder), ["stacker"], [day(0)])
        assert (files.listing().count(), files.lines().count()) == (n_files, n_files)
        assert files.newest().lines().count() == 1
        return sum(calls)

    monkeypatch.setattr(GatewayClient, "send_command", send_command_spy)
    assert count_jvm_calls(2) >= count_jvm_calls(300) > 0
