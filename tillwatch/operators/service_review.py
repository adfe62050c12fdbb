"""Evaluate the schedule and service rule: cadence shortfalls, backtesting and visit adherence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    to_json,
)

from tillwatch.fleet import CONTAINERS, TOLERANCE, Container, get_containers_by_name
from tillwatch.functions.containers import (
    container_constant,
    expected_use,
    is_below_threshold,
    reserve,
)
from tillwatch.functions.dates import days_to_service
from tillwatch.operators.burn import with_rolling_rates
from tillwatch.operators.groups import OrderedGroups
from tillwatch.operators.history import filter_dated_readings
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.operators.schedule import machine_labels, visit_gaps, visits
from tillwatch.operators.series import LevelSeries


def cadence_shortfall(
    rates: DataFrame,
    schedule: DataFrame,
    calendar: DataFrame,
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Find series whose expected usage over the mean visit gap exceeds capacity minus reserve."""
    usable_capacity = container_constant(lambda c: c.capacity - c.reserve, containers)
    return (
        machine_labels(schedule)
        .join(broadcast_if_small(visit_gaps(calendar)), "service_day")
        .join(rates, "device")
        .select(
            "device", "service_day", "container", "mean_gap_days", "daily_mean_level"
        )
        .withColumn("expected_use", col("mean_gap_days") * col("daily_mean_level"))
        .withColumn("usable_capacity", usable_capacity)
        .filter(is_below_threshold(col("usable_capacity"), col("expected_use")))
    )


def visit_plans(
    schedule: DataFrame, calendar: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each device's ``plan``, and each plan's visit dates with their ``previous_visit``.

    Devices with the same set of service days share a plan. The calendar bounds the visits per plan.
    """
    visit_dates = broadcast_if_small(visits(calendar))
    plans = broadcast_if_small(
        machine_labels(schedule)
        .join(visit_dates, "service_day", "left_semi")
        .groupBy("device")
        .agg(to_json(sort_array(collect_set("service_day"))).alias("plan"))
    )
    previous_visit = lag("visit_date").over(
        Window.partitionBy("plan").orderBy("visit_date")
    )
    return plans, (
        plans.select("plan")
        .distinct()
        .selectExpr("plan", "explode(from_json(plan, 'array<string>')) AS service_day")
        .join(visit_dates, "service_day")
        .select("plan", "visit_date")
        .distinct()
        .withColumn("previous_visit", previous_visit)
    )


def attach_next_visit(
    days: DataFrame, schedule: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the device's ``next_visit`` after ``reading_date``, dropping rows that have none.

    Each plan's next visit is precomputed for every calendar day, which replaces a range join with
    two equi-joins that cause no fan-out.
    """
    plans, plan_visits = visit_plans(schedule, calendar)
    day_before_first_visit = (
        visits(calendar).agg(date_sub(F.min("visit_date"), 1)).scalar()
    )
    interval_start = coalesce("previous_visit", day_before_first_visit)
    next_visits = plan_visits.withColumn("since", interval_start).selectExpr(
        "plan",
        "visit_date AS next_visit",
        "explode(sequence(since, visit_date - 1)) AS day",
    )
    return (
        days.join(plans, "device")
        .withColumn("day", greatest("reading_date", day_before_first_visit))
        .join(broadcast_if_small(next_visits), ["plan", "day"])
        .drop("plan", "day")
    )


def build_backtest_cases(
    series: LevelSeries, schedule: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one case per series and historical date whose outcome by the next visit is known.

    Each case has its ``level``, its ``expected_use`` and the booleans ``flagged`` and ``ran_out``.
    Visits are joined on the existing partitioning, so the daily rows aren't shuffled even if the
    schedule is too large to broadcast.
    """

    def attach_rates_and_next_visit(
        changes: DataFrame, groups: OrderedGroups
    ) -> DataFrame:
        return attach_next_visit(
            with_rolling_rates(changes, series.burn_rate_days, groups),
            schedule,
            calendar,
        )

    cases = series.apply(attach_rates_and_next_visit).filter("next_read <= next_visit")
    days_to_visit = days_to_service("next_visit", "reading_date")
    expected_usage = expected_use(
        days_to_visit, col("daily_mean_level"), series.containers
    )
    return cases.select(
        "container",
        "level",
        expected_usage.alias("expected_use"),
        is_below_threshold(
            col("level"), expected_usage + reserve(series.containers)
        ).alias("flagged"),
        expr("(next_exhausted <= next_visit) IS TRUE AS ran_out"),
    )


def backtest(
    series: LevelSeries, schedule: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the service rule's confusion matrix per container for run-outs by the next visit."""
    outcome_exprs = {
        "cases": "count(*)",
        "hits": "count_if(flagged AND ran_out)",
        "false_alarms": "count_if(flagged AND NOT ran_out)",
        "misses": "count_if(ran_out AND NOT flagged)",
        "quiet": "count_if(NOT flagged AND NOT ran_out)",
    }
    return (
        build_backtest_cases(series, schedule, calendar)
        .groupBy("container")
        .agg(*named_sql(outcome_exprs))
    )


def calibrate_reserves(
    cases: DataFrame,
    target_percents: Sequence[int],
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Find the smallest integer reserve that meets each target recall on ``build_backtest_cases``.

    Cases are pre-aggregated by the smallest reserve that flags them, so a container's capacity
    bounds its window size. Cases without a threshold are never flagged and may make a target
    unreachable.
    """
    if not target_percents or not all(
        1 <= percent <= 100 for percent in target_percents
    ):
        raise ValueError("give targets from 1 to 100 percent")
    margin = f"level - expected_use + {TOLERANCE}D"
    count_exprs = {
        "run_outs": "count_if(ran_out)",
        "others": "count_if(NOT ran_out)",
        "current_hits": "count_if(flagged AND ran_out)",
        "current_false_alarms": "count_if(flagged AND NOT ran_out)",
    }
    total_cols = ["run_outs", "current_hits", "current_false_alarms"]
    cumulative_window = "OVER (PARTITION BY container ORDER BY reserve NULLS LAST)"
    meets_target = "reserve IS NOT NULL AND 100 * hits >= target_pct * run_outs"
    return (
        cases.groupBy(
            "container", expr(f"IF({margin} < 0, 0, floor({margin}) + 1) AS reserve")
        )
        .agg(*named_sql(count_exprs))
        .selectExpr(
            "container",
            "reserve",
            f"sum(run_outs) {cumulative_window} AS hits",
            f"sum(others) {cumulative_window} AS false_alarms",
            *(
                f"sum({name}) OVER (PARTITION BY container) AS {name}"
                for name in total_cols
            ),
        )
        .filter("run_outs > 0")
        .withColumn("target_pct", explode(lit(list(target_percents))))
        .groupBy("container", "target_pct", *total_cols)
        .agg(
            expr(
                f"min(IF({meets_target}, struct(reserve, hits, false_alarms), NULL)) AS least"
            )
        )
        .withColumn("current_reserve", reserve(containers).cast("long"))
        .select(
            "container",
            "target_pct",
            "run_outs",
            "least.*",
            "current_reserve",
            *total_cols[1:],
        )
    )


def adherence(
    history: DataFrame, schedule: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count completed and skipped collections per service day and visit, using note vault levels.

    The intervals between a device's consecutive reading dates cover each planned visit once. They
    are clipped to the calendar's range so that a bad date doesn't explode into millions of rows.
    """
    min_date, max_date = (
        visits(calendar).agg(agg_fn("visit_date")).scalar() for agg_fn in (F.min, F.max)
    )
    covered_days = (
        filter_dated_readings(
            LevelSeries(history, get_containers_by_name("bnv")).changes()
        )
        .groupBy("device", "reading_date")
        .agg(
            F.min("previous_date").alias("since"),
            expr("bool_or(level_diff > 0) AS emptied"),
        )
        .withColumn("start", greatest(date_add("since", 1), min_date))
        .withColumn("end", least("reading_date", max_date))
        .filter("since < reading_date AND start <= end")
        .selectExpr(
            "device",
            "emptied",
            "datediff(reading_date, since) = 1 AS observed",
            "explode(sequence(start, end)) AS visit_date",
        )
    )
    count_exprs = {
        "planned": "count(*)",
        "collected": "count_if(observed AND emptied)",
        "skipped": "count_if(observed AND NOT emptied)",
        "unobserved": "count_if(NOT observed)",
    }
    return (
        covered_days.join(machine_labels(schedule), "device")
        .join(broadcast_if_small(visits(calendar)), ["service_day", "visit_date"])
        .groupBy("service_day", "visit_date")
        .agg(*named_sql(count_exprs))
    )
