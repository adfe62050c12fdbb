"""Test that approximate counts stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np

from tests.support import run_sql
from tillwatch.operators.usage import low_stock_machines
from tillwatch.plans import fleet, fleet_sql


def test_approx_low_stock_counts_are_within_tolerance(spark, odd_fleet):
    key_columns = ["container", "reading_date"]
    estimates = fleet.approx_low_stock_devices(spark, odd_fleet).toPandas()
    exact = run_sql(odd_fleet, fleet_sql.EXACT_LOW_STOCK_DEVICES).to_pandas()
    estimates, exact = (
        counts.set_index(key_columns).sort_index() for counts in (estimates, exact)
    )
    assert estimates.low_rows.equals(exact.low_rows)
    assert ((estimates - exact).abs() <= np.maximum(1, 0.05 * exact)).all(axis=None)


def test_approx_low_stock_counts_are_accurate_at_high_cardinality(spark):
    history = spark.range(300_000).selectExpr(
        "'Quay' AS station",
        "DATE '2022-02-01' + int(id DIV 150000) AS reading_date",
        "string(pmod(id, 200000)) AS device",
        "39D AS stack5",
        *(f"40D AS {slot}" for slot in ("stack6", "lum9", "lum10", "lum13", "lum14")),
    )
    _, second_day = low_stock_machines(history).orderBy("reading_date").collect()
    assert abs(second_day.devices_day / 150_000 - 1) < 0.03
    assert abs(second_day.devices_22_days / 200_000 - 1) < 0.03
