"""Plan extra crew stops for the coming days to minimise the time containers spend empty or full.

Assigning each station at most one day under a daily stop limit is a transportation problem. Stations
are hash-partitioned into groups, and each group is solved with its share of the stops. The top
candidates for each possible reassignment are then re-optimised together until there is no further
gain, which proves the plan optimal. Each task and the driver process a bounded number of stations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.fleet import CONTAINERS, TOLERANCE, Container
from tillwatch.functions.containers import capacity, exhausted_at
from tillwatch.models import assignment
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.operators.schedule import machine_labels
from tillwatch.session import checkpoint, literal_table

cloudpickle.register_pickle_by_value(assignment)

# ``worth`` holds a station's days saved per choice: index 0 is no stop, followed by one entry per day.
PLAN_SCHEMA = "station string, exposed_days double, worth array<double>, choice long"


@dataclass(frozen=True)
class Crews:
    """Capacity for extra stops: up to ``stops_per_day`` on each of the first ``days`` days.

    If unset, ``stops_per_day`` is derived from ``percent_of_stations``, rounded up. A machine with no
    scheduled visit is assumed to be visited after ``unscheduled_days``. ``group_size`` and
    ``rivals_per_move`` limit how many stations are optimised together, and only affect performance.
    """

    days: int = 5
    stops_per_day: int | None = None
    percent_of_stations: int = 5
    unscheduled_days: int = 14
    group_size: int = 2000
    rivals_per_move: int = 200

    def __post_init__(self) -> None:
        if (
            not 1 <= self.days <= 7
            or min(self.stops_per_day or 0, self.percent_of_stations) < 0
        ):
            raise ValueError(
                "crews plan one to seven days, and the number of stops can't be negative"
            )


def compute_stop_values(
    latest: DataFrame,
    schedule: DataFrame,
    next_dates: DataFrame,
    today: date,
    crews: Crews = Crews(),
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Compute each station's ``exposed_days`` before scheduled visits and days saved per stop (``worth``).

    ``latest`` is the output of ``days_until_exhausted``. A stop services all of a station's containers,
    which then deplete at their burn rates.
    """
    visits = machine_labels(schedule).join(
        broadcast_if_small(next_dates), "service_day"
    )
    visits = visits.groupBy("device").agg(
        datediff(F.min("next_service_date"), lit(today)).alias("visit")
    )
    days_of_supply = try_divide(
        capacity(containers) - exhausted_at(containers), "daily_mean_level"
    )
    timing_cols = {
        "runs_out": greatest(
            datediff("reading_date", lit(today)) + col("days_left"), lit(0.0)
        ),
        "visit": coalesce("visit", lit(crews.unscheduled_days)),
        "lasts": coalesce(days_of_supply, lit(float("inf"))),
    }

    def build_exposure_sql(start: str, end: str) -> str:
        return f"sum(IF(days_left IS NULL, 0D, greatest({end} - {start}, 0D)))"

    savings = [
        build_exposure_sql(f"greatest(runs_out, {day})", f"least(visit, {day} + lasts)")
        for day in range(crews.days)
    ]
    agg_exprs = {
        "exposed_days": build_exposure_sql("runs_out", "visit"),
        "worth": f"array(0D, {', '.join(savings)})",
    }
    with_visits = latest.filter("station IS NOT NULL").join(visits, "device", "left")
    return (
        with_visits.withColumns(timing_cols)
        .groupBy("station")
        .agg(*named_sql(agg_exprs))
    )


def plan_stops(
    stop_values: DataFrame, today: date, crews: Crews = Crews()
) -> DataFrame:
    """Assign each station from ``compute_stop_values`` a ``stop_date`` or null, maximising days saved."""
    stop_values = checkpoint(stop_values)
    n_stations = stop_values.count()
    daily_stops = (
        -(-n_stations * crews.percent_of_stations // 100)
        if crews.stops_per_day is None
        else crews.stops_per_day
    )
    n_groups = n_stations // crews.group_size + 1
    plan = checkpoint(_plan_in_groups(stop_values, n_groups, daily_stops, crews.days))
    while n_groups > 1 and (
        reassignments := _find_reassignments(plan, daily_stops, crews)
    ):
        updates = broadcast(
            literal_table(
                plan.sparkSession, reassignments, "station string, better long"
            )
        )
        plan = plan.join(updates, "station", "left").withColumn(
            "choice", coalesce("better", "choice")
        )
        plan = checkpoint(plan.drop("better"))
    saved_days = expr("worth[int(choice)]")
    stop_date = date_add(lit(today), expr("int(choice) - 1"))
    return plan.select(
        "station",
        "exposed_days",
        when(saved_days > TOLERANCE, stop_date).alias("stop_date"),
        when(saved_days > TOLERANCE, saved_days).otherwise(0.0).alias("saved_days"),
    )


def _plan_in_groups(
    stop_values: DataFrame, n_groups: int, daily_stops: int, days: int
) -> DataFrame:
    def solve_group(key: tuple[pa.Scalar, ...], stations: pa.Table) -> pa.Table:
        stations = stations.drop_columns("group").sort_by("station")
        worth = (
            stations["worth"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, days + 1)
        )
        quota = daily_stops // n_groups + (key[0].as_py() < daily_stops % n_groups)
        assigned = assignment.optimise_assignment(
            worth, np.zeros(len(worth), np.int64), np.array([np.inf, *[quota] * days])
        )
        return stations.append_column("choice", pa.array(assigned))

    grouped = stop_values.withColumn(
        "group", pmod(xxhash64("station"), lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(solve_group, PLAN_SCHEMA)


def _find_reassignments(
    plan: DataFrame, daily_stops: int, crews: Crews
) -> list[tuple[str, int]]:
    """Re-optimise the stations with the highest gain (or lowest loss) per move and return the changes."""
    by_gain = Window.partitionBy("choice", "other").orderBy(
        expr("worth[int(choice)] - value"), "station"
    )
    ranked = plan.selectExpr("*", "posexplode(worth) AS (other, value)").filter(
        "other != choice"
    )
    ranked = ranked.withColumn("rank", row_number().over(by_gain)).filter(
        col("rank") <= crews.rivals_per_move
    )
    candidates = ranked.select("station", "worth", "choice").distinct().collect()
    stations, worth, assigned = zip(*sorted(candidates), strict=True)
    used_slots = dict(plan.groupBy("choice").count().collect())
    free_slots = [
        np.inf,
        *(
            daily_stops - used_slots.get(choice, 0)
            for choice in range(1, crews.days + 1)
        ),
    ]
    optimised = assignment.optimise_assignment(
        *map(np.array, (worth, assigned, free_slots))
    )
    return [
        (stations[i], int(optimised[i])) for i in np.flatnonzero(optimised != assigned)
    ]
