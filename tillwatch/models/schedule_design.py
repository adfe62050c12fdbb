"""Propose a cadence and service day for each machine to reduce run-outs without adding visits.

Every machine has one option per cadence, with a cost in visits and an expected time spent
exhausted. All machines start on their least frequent option. Upgrades are then selected greedily
across the fleet by exhausted days saved per added visit, up to the current schedule's visit total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from tillwatch.fleet import CONTAINERS, TOLERANCE, Container
from tillwatch.functions.containers import container_constant
from tillwatch.operators.groups import detect_skewed_groups, apply_over_groups
from tillwatch.operators.rows import broadcast_if_small, dedup_keep_first
from tillwatch.operators.schedule import machine_labels, unpivot_calendar
from tillwatch.session import checkpoint

# Scale parameter of a logistic distribution with a standard deviation of 1.
LOGISTIC_SCALE = 0.5513

# Expected days exhausted between visits: demand in excess of supply under random daily usage, in days.
DAYS_EXHAUSTED = """least(gap, coalesce(try_divide(
    greatest(excess, 0) + IF(scale > 0, scale * log1p(exp(-abs(excess) / scale)), 0),
    daily_mean_level), 0))"""


def _label_visits(calendar: DataFrame) -> DataFrame:
    """Return each visit with its label's cadence and the ``gap`` in days since that label's previous visit."""
    by_label = Window.partitionBy("service_day")
    return checkpoint(
        unpivot_calendar(calendar)
        .dropna()
        .withColumn("cadence", F.min("cadence").over(by_label))
        .distinct()
        .withColumn("previous", lag("visit_date").over(by_label.orderBy("visit_date")))
        .withColumn("gap", datediff("visit_date", "previous"))
    )


def _estimate_exhausted_days(
    burn_rates: DataFrame, visits: DataFrame, containers: Sequence[Container]
) -> DataFrame:
    """Estimate the exhausted container-days for each machine under each label."""
    gap_counts = visits.groupBy("service_day", "gap").count()
    usable_capacity = container_constant(
        lambda c: c.capacity - c.exhausted_at, containers
    )
    return (
        burn_rates.withColumn("gaps", visits.agg(collect_set("gap")).scalar())
        .withColumn("supply", usable_capacity)
        .withColumn("gap", explode("gaps"))
        .withColumn("excess", expr("gap * daily_mean_level - supply"))
        .withColumn("scale", LOGISTIC_SCALE * sqrt("gap") * col("daily_sd_level"))
        .groupBy("device", "gap")
        .agg(expr(f"sum({DAYS_EXHAUSTED}) AS per_gap"))
        .join(broadcast_if_small(gap_counts), "gap")
        .groupBy("device", "service_day")
        .agg(expr("round(sum(count * per_gap), 6) AS exhausted"))
    )


def _machines(stations: DataFrame, schedule: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each machine with its station and its currently scheduled label with the most visits."""
    scheduled_machines = schedule.selectExpr("device", "station AS listed")
    all_machines = (
        stations.unionByName(scheduled_machines, allowMissingColumns=True)
        .filter("device IS NOT NULL")
        .groupBy("device")
        .agg(expr("coalesce(min(station), min(listed)) AS station"))
    )
    matched_labels = machine_labels(schedule).join(
        broadcast_if_small(labels), "service_day"
    )
    current_labels = dedup_keep_first(
        matched_labels, ["device"], [desc("visits"), "service_day"]
    ).selectExpr(
        "device",
        "service_day current_day",
        "cadence current_cadence",
        "visits current_visits",
    )
    return all_machines.join(current_labels, "device", "left")


def _select_station_labels(
    machines: DataFrame, visits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Select, per station and cadence, the label that best overlaps the station's most common label.

    This aligns the visit dates of a station's machines, so crews make fewer separate stops there.
    """
    labels_by_date = visits.groupBy("visit_date").agg(
        collect_set("service_day").alias("served")
    )
    overlap_counts = (
        visits.join(labels_by_date, "visit_date")
        .select("service_day", explode("served").alias("current_day"))
        .groupBy("service_day", "current_day")
        .agg(count("*").alias("shared"))
    )
    label_counts = machines.groupBy("site", "current_day").agg(
        count("current_day").alias("votes")
    )
    candidates = (
        dedup_keep_first(label_counts, ["site"], [desc("votes"), "current_day"])
        .withColumn("labels", labels.agg(collect_list(struct("*"))).scalar())
        .select("site", "current_day", inline("labels"))
        .join(
            broadcast_if_small(overlap_counts), ["service_day", "current_day"], "left"
        )
    )
    order_by = [expr("shared / visits").desc(), xxhash64("site", "service_day")]
    best_labels = dedup_keep_first(candidates, ["site", "cadence"], order_by)
    return best_labels.select("site", *labels.columns)


def _select_within_budget(options: DataFrame, budget: int) -> DataFrame:
    """Select at most one option per machine within ``budget`` visits, using a greedy knapsack heuristic.

    If the budget can't cover all machines, currently scheduled machines take priority, followed by
    those with the most exhausted days.
    """
    by_device = Window.partitionBy("device")
    # Score each option by its minimum saving per added visit relative to any cheaper option.
    savings_sql = """transform(filter(rivals, rival -> rival.visits < visits),
                           rival -> (rival.exhausted - exhausted) / (visits - rival.visits))"""
    order_by = ["rank", "priority", "device", "visits", "exhausted", "service_day"]
    preceding_window = by_device.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scored_options = checkpoint(
        options.withColumn(
            "rivals", collect_list(struct("visits", "exhausted")).over(by_device)
        )
        .withColumn("rank", expr(f"-coalesce(array_min({savings_sql}), double('inf'))"))
        .withColumn(
            "priority", expr("(current_day IS NULL, -array_max(rivals.exhausted))")
        )
        .filter(col("rank") < -TOLERANCE)
        .withColumn("held", F.max("visits").over(preceding_window))
        .withColumn("fleet", lit(0))
        .drop("rivals")
    )
    added_visits_sql = "greatest(visits - coalesce(held, 0), 0)"
    within_budget = apply_over_groups(
        scored_options,
        ["fleet"],
        order_by,
        lambda df, groups: groups.running_sum(df, "spent", added_visits_sql),
        detect_skewed_groups(scored_options, ["fleet"]),
    ).filter(f"spent <= {budget}")
    return dedup_keep_first(
        within_budget, ["device"], [desc("visits"), "exhausted", "service_day"]
    )


def design_schedule(
    burn_rates: DataFrame,
    stations: DataFrame,
    schedule: DataFrame,
    calendar: DataFrame,
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Return each machine's current and proposed labels, with weekly visits and exhausted days for both.

    ``stations`` has the (``device``, ``station``) of every machine that has reported. Machines
    without burn rates keep their cadence. Total visits never exceed the current schedule's. If that
    budget can't cover all machines even at the least frequent cadence, the remaining machines get a
    null label and ``covered`` is false.
    """
    visits = _label_visits(calendar)
    labels = visits.groupBy("service_day", "cadence").agg(count("*").alias("visits"))
    # A label with a single visit has no gap between visits, so it can't be scored.
    labels = labels.filter("visits > 1")
    machines = checkpoint(
        _machines(stations, schedule, labels).withColumn(
            "site", coalesce("station", "device")
        )
    )
    label_map_sql = (
        "map_from_entries(collect_list((service_day, exhausted))) AS exhausted_by_label"
    )
    estimates = (
        _estimate_exhausted_days(burn_rates, visits, containers)
        .groupBy("device")
        .agg(expr(label_map_sql))
    )
    scored_machines = checkpoint(machines.join(estimates, "device", "left"))
    options = (
        scored_machines.join(
            broadcast_if_small(_select_station_labels(machines, visits, labels)), "site"
        )
        .filter(
            "exhausted_by_label IS NOT NULL OR coalesce(cadence = current_cadence, true)"
        )
        .withColumn("exhausted", expr("coalesce(exhausted_by_label[service_day], 0)"))
        .drop("exhausted_by_label")
    )
    budget = machines.agg(F.sum("current_visits")).first()[0] or 0
    weeks = visits.agg(
        expr("(datediff(max(visit_date), min(visit_date)) + 1) / 7")
    ).scalar()
    selected_options = _select_within_budget(options, budget).select(
        "device", *labels.columns
    )
    return (
        scored_machines.join(selected_options, "device", "left")
        .withColumn("weeks", weeks)
        .selectExpr(
            "device",
            "station",
            "current_day AS current_service_day",
            "cadence AS new_cadence",
            "service_day AS new_service_day",
            "coalesce(current_visits, 0) / weeks AS current_visits_per_week",
            "coalesce(visits, 0) / weeks AS new_visits_per_week",
            "exhausted_by_label[current_day] / weeks AS current_exhausted_days_per_week",
            "exhausted_by_label[service_day] / weeks AS new_exhausted_days_per_week",
            "service_day IS NOT NULL AS covered",
        )
    )
