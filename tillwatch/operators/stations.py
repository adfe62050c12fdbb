"""Station-level metrics: cash totals, stockouts and peer comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, trunc

from tillwatch.fleet import (
    CASH,
    COIN_VALUES,
    MONEY_VAULTS,
    POOLS,
    SERIES_KEY,
    Pool,
    names,
)
from tillwatch.operators.groups import (
    OrderedGroups,
    detect_skewed_groups,
    apply_over_groups,
)
from tillwatch.operators.history import deduplicate_machine_days
from tillwatch.operators.rows import named_sql
from tillwatch.session import checkpoint

PEER_KEY = ("station", "container")


def cash_on_hand(history: DataFrame) -> DataFrame:
    """Sum the dollars in cash machines' hoppers and vaults per day, by station and fleet-wide."""

    def valid_amount_sql(name: str) -> str:
        return f"IF({name} >= 0 AND {name} < double('inf'), {name}, 0)"

    change_sql = " + ".join(
        f"{value}D * {valid_amount_sql(name)}" for name, value in COIN_VALUES.items()
    )
    aggregations = {
        "devices": "count(*)",
        "change_dollars": f"sum({change_sql})",
        "vault_dollars": f"sum({' + '.join(map(valid_amount_sql, names(MONEY_VAULTS)))})",
    }
    return (
        deduplicate_machine_days(history.filter(col("device").startswith(CASH.prefix)))
        .groupingSets(
            [["reading_date", "station"], ["reading_date"]], "reading_date", "station"
        )
        .agg(
            expr("IF(grouping(station) = 1, 'fleet', 'station') AS scope"),
            *named_sql(aggregations),
        )
        .select("scope", "reading_date", "station", *aggregations)
    )


def monthly_collections(refills: DataFrame) -> DataFrame:
    """Sum the dollars collected from vaults per station and month, with a running total."""
    running_window = Window.partitionBy("station").orderBy("month_start")
    aggregations = {
        "coin_dollars": "sum(IF(container = 'cv', amount, 0))",
        "note_dollars": "sum(IF(container = 'bnv', amount, 0))",
    }
    return (
        refills.filter(col("container").isin(names(MONEY_VAULTS)))
        .groupBy("device", "reading_date", "station")
        .agg(*named_sql(aggregations))
        .groupBy("station", trunc("reading_date", "month").alias("month_start"))
        .agg(
            count("*").alias("collections"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .withColumn(
            "running_dollars",
            F.sum(expr("coin_dollars + note_dollars")).over(running_window),
        )
    )


def stockouts(history: DataFrame, pools: Sequence[Pool] = POOLS) -> DataFrame:
    """Count the machines whose reported slots were all empty, per station, day and product."""

    def stack_entry_sql(pool: Pool) -> str:
        remaining_exprs = (
            f"IF(abs({slot.name}) < double('inf'), {slot.name} - {slot.exhausted_at}, NULL)"
            for slot in pool.slots
        )
        return f"'{pool.product}', greatest({', '.join(remaining_exprs)}, NULL) <= 0"

    unpivot_sql = f"stack({len(pools)}, {', '.join(map(stack_entry_sql, pools))}) AS (product, sold_out)"
    return (
        deduplicate_machine_days(history)
        .filter("station IS NOT NULL")
        .selectExpr("station", "reading_date", unpivot_sql)
        .groupBy("station", "reading_date", "product")
        .agg(
            count("sold_out").alias("devices_reporting"),
            count_if("sold_out").alias("devices_out"),
        )
        .filter("devices_out > 0")
        .selectExpr("*", "devices_out = devices_reporting AS station_out")
    )


def _join_rates_to_stations(rates: DataFrame, stations: DataFrame) -> DataFrame:
    non_null_rates = rates.select(*SERIES_KEY, "daily_mean_level").dropna()
    return non_null_rates.join(stations, "device")


def busiest_machines(
    rates: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` machines by burn rate for each station and container.

    Rates are rounded to six decimals so that floating-point error doesn't affect the ranking. Spark
    also applies the rank limit before the shuffle, so large stations don't cause skew.
    """
    rank_window = Window.partitionBy(*PEER_KEY).orderBy(
        F.round("daily_mean_level", 6).desc(), "device"
    )
    return (
        _join_rates_to_stations(rates, stations)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(*PEER_KEY, "place", "device", "daily_mean_level")
    )


def compare_with_peers(rates: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each burn rate with the exact median and the sum for its station and container.

    The median is computed by rank because Spark's built-in collects a whole group in one buffer.
    """

    def add_peer_stats(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        df = groups.running_sum(df, "place", "1")
        df = groups.totals(
            df, {"peers": "count(1)", "station_sum": "sum(daily_mean_level)"}
        )
        middle_values_sql = (
            "IF(2 * place BETWEEN peers AND peers + 2, daily_mean_level, NULL)"
        )
        return groups.totals(df, {"station_median": f"avg({middle_values_sql})"})

    stations = checkpoint(stations)
    # Each group has at most one row per machine, so machine counts are enough to detect skew.
    skewed_groups = detect_skewed_groups(stations, ["station"])
    station_rates = _join_rates_to_stations(rates, stations)
    ranked = apply_over_groups(
        station_rates,
        PEER_KEY,
        ["daily_mean_level", "device"],
        add_peer_stats,
        skewed_groups,
    )
    return ranked.selectExpr(
        *SERIES_KEY,
        "station",
        "daily_mean_level",
        "peers",
        "station_median",
        "try_divide(daily_mean_level, station_median) AS ratio",
        "try_divide(daily_mean_level, station_sum) AS station_share",
    )
