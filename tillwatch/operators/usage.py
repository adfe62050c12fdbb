"""Fleet-wide usage and low-stock aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.fleet import BURN_RATE_DAYS, SERIES_KEY, STOCK_CONTAINERS, Container
from tillwatch.functions.containers import device_class, exhausted_at
from tillwatch.functions.dates import iso_weekday
from tillwatch.operators.history import filter_dated_readings
from tillwatch.operators.levels import unpivot_containers
from tillwatch.operators.machines import OTHER_CLASS
from tillwatch.operators.series import daily_use, filter_consumption

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**15 registers estimate a distinct count with a standard error of about 0.6 percent.
SKETCH_BITS = 15


def _monthly_use(changes: DataFrame) -> DataFrame:
    return filter_consumption(changes).withColumn(
        "month_start", trunc("reading_date", "month")
    )


def usage_rollup(changes: DataFrame) -> DataFrame:
    """Roll up usage by container, month, machine class and station, with subtotals at each grain.

    Rows are pre-aggregated per machine within their existing partitions, so only those aggregates
    are expanded into the four grouping sets and shuffled.
    """
    dimensions = ["container", "month_start", "device_class", "station"]
    grouping_sets = [dimensions[:depth] for depth in range(1, len(dimensions) + 1)]
    grain_sql = "elt(bit_count(grouping_id()) + 1, 'station', 'class', 'month', 'total') AS grain"
    return (
        _monthly_use(changes)
        .groupBy(*SERIES_KEY, "month_start", "station")
        .agg(F.sum("used").alias("used"), count("*").alias("readings"))
        .withColumn("device_class", coalesce(device_class(), lit(OTHER_CLASS)))
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            expr(grain_sql),
            F.sum("used").alias("used"),
            F.sum("readings").alias("readings"),
            count_distinct("device").alias("devices"),
        )
        .select("grain", *dimensions, "used", "readings", "devices")
    )


def weekday_profile(changes: DataFrame) -> DataFrame:
    """Compute mean daily usage per station, container and weekday, and its ratio to the all-days mean."""
    station_container_window = Window.partitionBy("station", "container")
    mean_used = col("used") / col("samples")
    overall_mean = F.sum("used").over(station_container_window) / F.sum("samples").over(
        station_container_window
    )
    return (
        daily_use(changes)
        .filter("station IS NOT NULL")
        .groupBy("station", "container", iso_weekday("reading_date").alias("weekday"))
        .agg(count("*").alias("samples"), F.sum("used").alias("used"))
        .withColumn("mean_used", mean_used)
        .withColumn("weekday_factor", try_divide(mean_used, overall_mean))
        .drop("used")
    )


def lost_demand(changes: DataFrame) -> DataFrame:
    """Estimate the demand lost to exhausted containers, per station, container and month.

    Demand on a day that ends exhausted is imputed as the series' mean usage on non-exhausted days.
    Lost demand is the shortfall against that mean; a series that was always exhausted has no
    estimate. A day that stays empty counts as zero usage. Refills, anomalous readings and changes
    across a reporting gap don't reflect daily demand and are excluded.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    baseline_totals = [
        F.sum(when(~col("exhausted"), col(name))).over(series_window)
        for name in ("used", "days")
    ]
    group_cols = ["station", "container", "month_start"]
    return (
        filter_dated_readings(changes)
        .filter("datediff(reading_date, previous_date) = 1")
        .filter("level_diff_clean <= 0 OR level_diff = 0")
        .withColumn("used", F.abs("level_diff"))
        .withColumn("month_start", trunc("reading_date", "month"))
        .groupBy(
            "device", *group_cols, (col("level") <= exhausted_at()).alias("exhausted")
        )
        .agg(count("*").alias("days"), F.sum("used").alias("used"))
        .withColumn(
            "shortfall", col("days") * try_divide(*baseline_totals) - col("used")
        )
        .filter("exhausted")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("devices"),
            F.sum("days").alias("exhausted_days"),
            expr("sum(IF(shortfall < 0, 0, shortfall)) AS lost_units"),
        )
    )


def usage_quantiles(changes: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 usage per container, by month and overall."""
    quantiles = percentile_approx("used", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _monthly_use(changes)
        .groupingSets(
            [["container", "month_start"], ["container"]], "container", "month_start"
        )
        .agg(count("*").alias("samples"), quantiles.alias("q"))
        .selectExpr(
            "container", "month_start", "samples", "q[0] p50", "q[1] p90", "q[2] p99"
        )
    )


def low_stock_machines(
    history: DataFrame,
    days: int = BURN_RATE_DAYS,
    slots: Sequence[Container] = STOCK_CONTAINERS,
) -> DataFrame:
    """Estimate the distinct count of low-stock machines per container, daily and over a trailing window.

    Builds one HyperLogLog sketch per day and container, then merges them for the trailing count.
    """
    any_low_sql = " OR ".join(f"{slot.name} < {slot.reserve}" for slot in slots)
    # Sketches ignore empty strings, so hash the IDs first.
    device_sketch = hll_sketch_agg(xxhash64("device"), SKETCH_BITS)
    return (
        unpivot_containers(filter_dated_readings(history).filter(any_low_sql), slots)
        .filter("level_raw < reserve")
        .groupBy("container", "reading_date")
        .agg(count("*").alias("low_rows"), device_sketch.alias("machines"))
        .selectExpr("*", f"explode(sequence(0, {days})) AS age")
        .groupBy("container", date_add("reading_date", "age").alias("reading_date"))
        .agg(
            expr("max(IF(age = 0, low_rows, NULL)) AS low_rows"),
            expr(
                "max(IF(age = 0, hll_sketch_estimate(machines), NULL)) AS devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("machines")).alias(
                f"devices_{days + 1}_days"
            ),
        )
        .filter("low_rows IS NOT NULL")
    )
