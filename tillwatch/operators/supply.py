"""Project container levels at upcoming visits to plan supply orders and cash collections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwatch.fleet import CONTAINERS, TOLERANCE, Container
from tillwatch.functions.containers import capacity, exhausted_at
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.operators.service_review import visit_plans


def plan_supplies(
    latest_levels: DataFrame,
    schedule: DataFrame,
    calendar: DataFrame,
    period: tuple[date, date],
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Forecast the units to deliver or collect per container and visit date in ``period`` (inclusive).

    ``latest_levels`` holds each series' last ``level`` and its ``daily_mean_level``. Every visit resets
    the level to capacity, so the level on arrival depends only on the preceding visit or reading and
    needs no day-by-day simulation.
    """
    plans, plan_visits = visit_plans(schedule, calendar)
    period_visits = broadcast_if_small(
        plan_visits.filter(col("visit_date").between(*period))
    )
    start_level_sql = "IF(previous_visit > reading_date, capacity, level)"
    elapsed_days_sql = "datediff(visit_date, greatest(previous_visit, reading_date))"
    aggregations = {
        "devices": "count(*)",
        "units": "sum(capacity - arrival)",
        "exhausted_devices": f"count_if(arrival - empty <= {TOLERANCE}D)",
    }
    running_total_sql = (
        "sum(units) OVER (PARTITION BY container ORDER BY visit_date) AS running_units"
    )
    return (
        latest_levels.filter("daily_mean_level IS NOT NULL")
        .join(plans, "device")
        .join(period_visits, "plan")
        .filter("visit_date > reading_date")
        .withColumns(
            {"capacity": capacity(containers), "empty": exhausted_at(containers)}
        )
        .withColumn(
            "arrival",
            expr(
                f"greatest({start_level_sql} - {elapsed_days_sql} * daily_mean_level, empty)"
            ),
        )
        .groupBy("visit_date", "container")
        .agg(*named_sql(aggregations))
        .selectExpr("*", running_total_sql)
    )
