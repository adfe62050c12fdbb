"""Distribute weekly stations across service days to balance crew load."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tillwatch.fleet import WEEKLY_LABELS
from tillwatch.operators.groups import detect_skewed_groups, apply_over_groups
from tillwatch.operators.rows import broadcast_if_small
from tillwatch.session import checkpoint, literal_table


def allocate_to_least_loaded(
    loads: Sequence[int], station_size: int, n_stations: int
) -> list[int]:
    """Greedily assign equal-sized stations to the least-loaded day and return the count per day."""

    def count_stations_needed(target_load: int) -> list[int]:
        return [max(0, -((load - target_load) // station_size)) for load in loads]

    targets = range(min(loads), min(loads) + station_size * n_stations + 1)
    target_load = targets[
        bisect_right(targets, n_stations, key=lambda t: sum(count_stations_needed(t)))
        - 1
    ]
    quotas = count_stations_needed(target_load)
    days_by_load = sorted(
        range(len(loads)), key=lambda day: loads[day] + station_size * quotas[day]
    )
    for day in days_by_load[: n_stations - sum(quotas)]:
        quotas[day] += 1
    return quotas


def rebalance_days(
    schedule: DataFrame, labels: Sequence[str] = WEEKLY_LABELS
) -> DataFrame:
    """Assign each weekly station to the least-loaded day, in descending order of station size.

    Moving any single station cannot improve the result. Stations of equal size are interchangeable,
    so the allocation needs only the station count per size, and n machines give fewer than sqrt(2n)
    distinct sizes. Spark then ranks the stations of each size by name and joins them to each day's
    rank range.
    """
    stations = checkpoint(
        schedule.dropna(subset=["device", "station"])
        .filter(col("service_day").isin(list(labels)))
        .groupBy("station")
        .agg(count_distinct("device").alias("devices"))
    )
    loads, rank_ranges = [0] * len(labels), []
    for size, count in sorted(
        stations.groupBy("devices").count().collect(), reverse=True
    ):
        n_assigned = 0
        for day, quota in enumerate(allocate_to_least_loaded(loads, size, count)):
            rank_ranges.append((size, n_assigned + 1, n_assigned + quota, day))
            loads[day] += size * quota
            n_assigned += quota
    plan = literal_table(
        schedule.sparkSession,
        [
            (size, first, last, labels[day], loads[day])
            for size, first, last, day in rank_ranges
        ],
        "devices bigint, first bigint, last bigint, new_service_day string, day_load bigint",
    )
    ranked_stations = apply_over_groups(
        stations,
        ["devices"],
        ["station"],
        lambda df, groups: groups.running_sum(df, "place", "1"),
        detect_skewed_groups(stations, ["devices"]),
    )
    return (
        ranked_stations.join(broadcast_if_small(plan), "devices")
        .filter("place BETWEEN first AND last")
        .select("station", "devices", "new_service_day", "day_load")
    )
