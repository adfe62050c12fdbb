"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import operator
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schemas import (
    DOUBLE,
    INPUT_TABLES,
    LONG,
    STOCK_CELLS,
    TEXT,
    TIME,
    schema,
)
from tillwatch.session import literal_table

# Input table schemas, plus an event log that represents a user-supplied table.
TABLES = {
    **INPUT_TABLES,
    "events": schema(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=DOUBLE
    ),
}

CASH_HEADER = (
    "Station Name,Device,Coins in Hopper,,,,,,CV Amount ($),,,,,,,,"
    "BNV Amount ($),Bills in BNV,,,,,,"
)
CASH_SUBHEADER = ",,5c,,25c,,$1,,,,,,,,,,,$1,$2,$5,$10,$20,$50,$100"


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days from the default run date."""
    return date(2022, 2, 7) + timedelta(days=offset)


def make_df(spark: SparkSession, ddl_schema: str, *rows: tuple) -> DataFrame:
    return literal_table(spark, rows, ddl_schema)


def make_reading(
    device: str | None, offset: int | None, station: str | None = "Quay", **values
) -> dict:
    """Build a history row dated ``offset`` days from the default run date."""
    reading_date = None if offset is None else day(offset)
    return {
        "device": device,
        "reading_date": reading_date,
        "station": station,
        **values,
    }


def csv_line(*cells: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def cash_line(station: str | None, device: str | None, nickel_count: object) -> str:
    """Build a ``CASH_HEADER`` data line with 77 notes worth $1,392; 66 are counted by default."""
    coins = [nickel_count, "", "1,000", "", 640, "", "$120.50", *[""] * 7]
    return csv_line(station, device, *coins, "$1,392.00", 10, 1, 6, 5, 50, 4, 1)


def cash_file(file_name: str, *lines: str) -> list[dict]:
    """Build the ``cash_lines`` rows for a file with the standard headers."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([CASH_HEADER, CASH_SUBHEADER, *lines], start=1)
    ]


def stock_row(file_name: str, line_no: int, *cells: str | None) -> dict:
    """Build a ``stacker_rows`` row from station, device, last contact and one count for all slots."""
    station, device, last_contact, count = cells
    return {
        "file_name": file_name,
        "line_no": line_no,
        "locality": station,
        "dev_id": device,
        "synchronization": last_contact,
        **dict.fromkeys(STOCK_CELLS.values(), count),
    }


def _make_arrow_input(table_name: str, rows: Iterable[dict]) -> pa.Table:
    if table_name == "level_history":
        rows = ({"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build an input DataFrame from dicts; missing columns are null and history row IDs are generated."""
    return spark.createDataFrame(
        _make_arrow_input(table_name, rows), TABLES[table_name]
    )


def write_input(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_input(table_name, rows), path)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path; omitted tables are empty."""
    for name in TABLES:
        write_input(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_plan_metrics(df: DataFrame) -> Counter:
    """Execute the plan and sum its metrics by (operator, metric), such as ("Exchange", "dataSize")."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        name = node.nodeName().split()[0]
        for metric, value in as_java(node.metrics()).items():
            totals[name, metric] += max(value.value(), 0)
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(as_java(node.children()))
    return totals


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return pa.table(connection.sql(query))


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by exact columns first, so floating-point error can't reorder otherwise distinct rows."""
    exact = [
        c
        for c in table.columns
        if c.type != pa.float64() and not pa.types.is_nested(c.type)
    ]
    rounded = [pc.round(c, 6) for c in table.columns if c.type == pa.float64()]
    keys = pa.table({str(i): column for i, column in enumerate(exact + rounded)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 float tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names}"
    assert actual.schema.types == expected.schema.types, f"types {actual.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type == pa.float64():
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                list(map(operator.eq, actual_col.to_pylist(), expected_col.to_pylist()))
            )
        if not matches.all():
            first_mismatch = [int(matches.argmin())]
            diff = f"{actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"
            raise AssertionError(f"{name} differs in {(~matches).sum()} row(s): {diff}")


def assert_same_df(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    table = actual.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(records, table.schema))


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    table = actual.toArrow()
    # DuckDB doesn't report the nullability of list elements.
    types = [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]
    nullable_fields = list(zip(table.column_names, types, strict=True))
    assert_same_table(table.cast(pa.schema(nullable_fields)), run_sql(folder, query))
