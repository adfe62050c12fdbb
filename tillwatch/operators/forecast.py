"""Forecast which containers need service before their next visit, and build the crews' pick lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    nullifzero,
    sort_array,
    when,
)

from tillwatch.fleet import (
    CONTAINERS,
    DEVICE_CLASSES,
    SERIES_KEY,
    Container,
    DeviceClass,
    ContainerKind,
    names,
)
from tillwatch.functions.containers import (
    capacity,
    device_class,
    is_below_threshold,
    is_kind,
    service_threshold,
)
from tillwatch.functions.dates import days_to_service
from tillwatch.operators.burn import attach_burn_rates, is_recent
from tillwatch.operators.groups import (
    OrderedGroups,
    detect_skewed_groups,
    apply_over_groups,
)
from tillwatch.operators.schedule import attach_next_service, attach_schedule
from tillwatch.operators.series import LevelSeries, latest_snapshot
from tillwatch.session import checkpoint

PICK_LIST_KEY = ("device_class", "container")


def build_service_outlook(
    series: LevelSeries, schedule: DataFrame, next_dates: DataFrame
) -> DataFrame:
    """Return each level on the fleet's latest date with its next service date and threshold."""
    as_of_date = series.latest_date
    lookback_days = series.burn_rate_days

    def get_latest_with_rates(changes: DataFrame, groups: OrderedGroups) -> DataFrame:
        recent = attach_burn_rates(
            changes.filter(is_recent(as_of_date, lookback_days)),
            groups,
            as_of_date,
            lookback_days,
        )
        return latest_snapshot(recent, as_of_date)

    return with_thresholds(
        series.apply(get_latest_with_rates), schedule, next_dates, series.containers
    )


def with_thresholds(
    latest_levels: DataFrame,
    schedule: DataFrame,
    next_dates: DataFrame,
    containers: Sequence[Container] = CONTAINERS,
) -> DataFrame:
    """Add the next service date and threshold to levels that already have ``daily_mean_level``."""
    days = days_to_service("next_service_date", "reading_date")
    threshold = service_threshold(days, col("daily_mean_level"), containers)
    return attach_next_service(
        attach_schedule(latest_levels, schedule), next_dates
    ).select(
        "station",
        *SERIES_KEY,
        "reading_date",
        "service_day",
        "next_service_date",
        days.alias("days_to_service"),
        "level",
        "daily_mean_level",
        threshold.alias("threshold"),
    )


def filter_needs_service(outlook: DataFrame) -> DataFrame:
    """Return rows whose level is below their threshold. Rows with a null threshold are excluded."""
    return outlook.filter(is_below_threshold(col("level"), col("threshold")))


def compare_service_flags(outlook: DataFrame, previous_outlook: DataFrame) -> DataFrame:
    """Label each series flagged in either outlook as ``new``, ``standing``, ``cleared`` or ``no_reading``."""
    is_flagged = is_below_threshold(col("level"), col("threshold"))
    current_flags = outlook.select(*SERIES_KEY, is_flagged.alias("now"))
    previous_flags = filter_needs_service(previous_outlook).selectExpr(
        *SERIES_KEY, "true AS earlier"
    )
    status = """CASE WHEN now AND earlier THEN 'standing' WHEN now THEN 'new'
                     WHEN NOT now THEN 'cleared' ELSE 'no_reading' END AS status"""
    return (
        current_flags.unionByName(previous_flags, allowMissingColumns=True)
        .filter("device IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(bool_or("now").alias("now"), bool_or("earlier").alias("earlier"))
        .filter("now OR earlier")
        .selectExpr(*SERIES_KEY, status)
    )


def compare_forecasts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each series flagged in either forecast as ``added``, ``dropped`` or ``kept``.

    Includes each forecast's minimum level and maximum threshold, or nulls if it doesn't flag the series.
    """
    sides, agg_exprs = [], []
    for side, df in {"old": old, "new": new}.items():
        level_col = f"{side}_level"
        threshold_col = f"{side}_threshold"
        sides.append(
            df.selectExpr(
                *SERIES_KEY, f"level AS {level_col}", f"threshold AS {threshold_col}"
            )
        )
        agg_exprs += [
            F.min(level_col).alias(level_col),
            F.max(threshold_col).alias(threshold_col),
        ]
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    status = """CASE WHEN old_level IS NULL THEN 'added' WHEN new_level IS NULL THEN 'dropped'
                     ELSE 'kept' END AS status"""
    compared = combined.groupBy(*SERIES_KEY).agg(*agg_exprs)
    return compared.selectExpr(
        *SERIES_KEY, status, *compared.columns[len(SERIES_KEY) :]
    )


def with_report_position(
    df: DataFrame, classes: Sequence[DeviceClass] = DEVICE_CLASSES
) -> DataFrame:
    """Add each container's 1-based position in its ``device_class`` report, or null if not listed."""
    report_columns = coalesce(
        *(
            when(col("device_class") == c.name, lit(names(c.containers)))
            for c in classes
        )
    )
    position = nullifzero(array_position(report_columns, col("container")))
    return df.withColumn("report_position", position.cast("int"))


def _get_flagged_machines(forecast: DataFrame) -> DataFrame:
    return (
        forecast.select(device_class().alias("device_class"), *SERIES_KEY)
        .dropna()
        .distinct()
    )


def _build_pick_lists(flagged: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        with_report_position(flagged)
        .groupBy(*PICK_LIST_KEY, "report_position", *extra_keys)
        .agg(
            count("*").alias("device_count"),
            sort_array(collect_list("device")).alias("devices"),
        )
        .orderBy(
            "device_class", asc_nulls_last("report_position"), "container", *extra_keys
        )
    )


def devices_by_container(forecast: DataFrame) -> DataFrame:
    """Collect flagged machines into one sorted array per class and container, in report order.

    The arrays grow with the fleet; use ``paginate_pick_lists`` to bound the row size.
    """
    return _build_pick_lists(_get_flagged_machines(forecast))


def paginate_pick_lists(forecast: DataFrame, page_size: int = 50) -> DataFrame:
    """Split the pick lists from ``devices_by_container`` into numbered pages."""

    def with_page(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered = groups.running_sum(df, "place", "1")
        return numbered.withColumn("page", expr(f"(place - 1) DIV {page_size} + 1"))

    flagged = checkpoint(_get_flagged_machines(forecast))
    is_skewed = detect_skewed_groups(flagged, PICK_LIST_KEY)
    return _build_pick_lists(
        apply_over_groups(flagged, PICK_LIST_KEY, ["device"], with_page, is_skewed),
        "page",
    )


def compute_visit_loads(
    forecast: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Sum the units to refill or collect per service date, station and container."""
    visit_keys = ["next_service_date", "station", "container"]
    task = when(is_kind(ContainerKind.VAULT, containers), "collect").otherwise("refill")
    units = F.sum(capacity(containers) - col("level"))
    return (
        forecast.select(*visit_keys, "device", "level")
        .distinct()
        .groupBy(*visit_keys, task.alias("task"))
        .agg(count("*").alias("devices"), units.alias("units"))
    )
