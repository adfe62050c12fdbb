"""Detect events within a series: refills, masked changes and exhausted periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillwatch.fleet import (
    CONTAINERS,
    READING_KEY,
    SERIES_KEY,
    Container,
    ContainerKind,
)
from tillwatch.functions.containers import exhausted_at, is_kind
from tillwatch.operators.groups import OrderedGroups
from tillwatch.operators.history import filter_dated_readings
from tillwatch.operators.rows import named_sql
from tillwatch.operators.series import LevelSeries


def _find_refills(changes: DataFrame, series: OrderedGroups) -> DataFrame:
    refills = filter_dated_readings(changes).filter("level_diff > 0")
    return series.previous(refills, "last_refill", "reading_date").selectExpr(
        *READING_KEY,
        "container",
        "previous_date",
        "previous_level AS level_before",
        "level AS level_after",
        "level_diff AS amount",
        "datediff(reading_date, last_refill) AS days_since_refill",
    )


def find_refill_events(series: LevelSeries) -> DataFrame:
    """Return every level increase with its amount and the days since the series' previous refill."""
    return series.apply(_find_refills)


def find_masked_changes(
    changes: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Return the changes excluded from the unit or percentage burn rates, with the reason.

    A zero change at the empty level is labelled ``stall``; any other masked change is a ``glitch``.
    """
    is_empty = (col("level") == exhausted_at(containers)) & ~is_kind(
        ContainerKind.VAULT, containers
    )
    is_stalled = (col("level_diff") == 0) & is_empty
    return (
        changes.filter("level_diff IS NOT NULL")
        .select(
            *READING_KEY,
            "container",
            "level",
            "level_diff",
            when(is_stalled, "stall").otherwise("glitch").alias("reason"),
            isnull("level_diff_clean").alias("masked_in_units"),
            isnull("pct_diff_clean").alias("masked_in_pct"),
        )
        .filter("masked_in_units OR masked_in_pct")
    )


def _find_exhausted_periods(changes: DataFrame, series: OrderedGroups) -> DataFrame:
    period_readings = (
        filter_dated_readings(changes)
        .selectExpr(
            "*",
            "level <= exhausted_at AS exhausted",
            "(previous_level <= exhausted_at) IS TRUE AS was_exhausted",
        )
        .filter("exhausted OR was_exhausted")
    )
    # The reading that ends a period shares its spell_no, so it is aggregated with that period.
    period_aggs = {
        "first_date": "min(reading_date)",
        "last_date": "max(IF(exhausted, reading_date, NULL))",
        "readings": "count_if(exhausted)",
        "restored_on": "max(IF(exhausted, NULL, reading_date))",
    }
    return (
        series.running_sum(period_readings, "spell_no", "int(NOT was_exhausted)")
        .groupBy(*SERIES_KEY, "spell_no")
        .agg(*named_sql(period_aggs))
        .selectExpr(*SERIES_KEY, "int(spell_no) AS spell_no", *period_aggs)
    )


def find_exhausted_periods(series: LevelSeries) -> DataFrame:
    """Return each run of consecutive exhausted readings, numbered per series, with its end date."""
    return series.apply(_find_exhausted_periods)
