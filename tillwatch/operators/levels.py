"""Container levels in long format, with vault values converted to remaining capacity.

The rules are SQL fragments over the constants added by ``unpivot_containers``, so they work on
both columns and array elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.fleet import CONTAINERS, READING_KEY, Container, ContainerKind
from tillwatch.operators.history import fill_missing_notes

LEVEL_COLUMNS = (*READING_KEY, "container", "level_raw", "level", "pct_remaining")


def unpivot_containers(
    readings: DataFrame,
    containers: Sequence[Container] = CONTAINERS,
    id_cols: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Unpivot to one row per reading and container with ``level_raw`` and its constants, keeping nulls.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning.
    """
    stack_args = ", ".join(
        f"'{c.name}', {c.name}, {c.kind is ContainerKind.VAULT},"
        f" {c.capacity}D, {c.exhausted_at}D, {c.reserve}D"
        for c in containers
    )
    output_cols = "container, level_raw, is_vault, capacity, exhausted_at, reserve"
    return readings.selectExpr(
        *id_cols, f"stack({len(containers)}, {stack_args}) AS ({output_cols})"
    )


def remaining_capacity(raw_level: str) -> str:
    """Return SQL for the level: the raw value, or a vault's remaining capacity, so usage always lowers it."""
    return f"IF(is_vault, capacity - {raw_level}, {raw_level})"


def within_capacity(level: str) -> str:
    """Return a SQL predicate for a valid level: finite and at most the capacity. Negatives are allowed."""
    return f"({level} <= capacity AND {level} > double('-inf'))"


def pct_remaining(level: str) -> str:
    """Return SQL for the level as a percentage of capacity."""
    return f"100 * {level} / capacity"


def is_stalled(level: str, previous_level: str) -> str:
    """Return a SQL predicate for a hopper or slot that stayed empty and so does not reflect demand."""
    return f"({level} = exhausted_at AND {level} = {previous_level} AND NOT is_vault)"


def container_levels(
    readings: DataFrame, containers: Sequence[Container] = CONTAINERS
) -> DataFrame:
    """Return one row per reading and container with a valid level."""
    return (
        unpivot_containers(fill_missing_notes(readings), containers)
        .selectExpr("*", f"{remaining_capacity('level_raw')} AS level")
        .filter(within_capacity("level"))
        .selectExpr("*", f"{pct_remaining('level')} AS pct_remaining")
        .select(*LEVEL_COLUMNS)
    )
