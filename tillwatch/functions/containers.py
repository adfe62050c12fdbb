"""Per-container constants and rules, for tables with one row per container."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, startswith, when

from tillwatch.fleet import (
    CONTAINERS,
    DEVICE_CLASSES,
    TOLERANCE,
    Container,
    DeviceClass,
    ContainerKind,
    Pool,
)


def container_constant(
    get_value: Callable[[Container], float],
    containers: Iterable[Container | Pool] = CONTAINERS,
    column: str = "container",
) -> Column:
    """Look up ``get_value`` for each row's container, using a CASE expression to avoid a join."""
    branches = " ".join(
        f"WHEN '{c.name}' THEN {float(get_value(c))}D" for c in containers
    )
    return expr(f"CASE {column} {branches} END")


def capacity(
    containers: Iterable[Container | Pool] = CONTAINERS, column: str = "container"
) -> Column:
    """Return the capacity of each row's container or pool."""
    return container_constant(lambda c: c.capacity, containers, column)


def pct_of_capacity(
    units: Column,
    containers: Iterable[Container | Pool] = CONTAINERS,
    column: str = "container",
) -> Column:
    """Return ``units`` as a percentage of the capacity of each row's container or pool."""
    return 100 * units / capacity(containers, column)


def exhausted_at(containers: Iterable[Container] = CONTAINERS) -> Column:
    """Return the level at or below which each row's container stops working."""
    return container_constant(lambda c: c.exhausted_at, containers)


def is_kind(
    kind: ContainerKind, containers: Iterable[Container] = CONTAINERS
) -> Column:
    """Return whether each row's container is of the given kind."""
    return col("container").isin([c.name for c in containers if c.kind is kind])


def reserve(containers: Iterable[Container] = CONTAINERS) -> Column:
    """Return the safety stock level that the service rule requires for each row's container."""
    return container_constant(lambda c: c.reserve, containers)


def expected_use(
    days: Column, daily_usage: Column, containers: Sequence[Container] = CONTAINERS
) -> Column:
    """Return the usage that the service rule expects before the next visit.

    This is zero for stock slots: they act as fallbacks for each other, so only their reserve
    applies and no burn rate or visit date is required.
    """
    return when(is_kind(ContainerKind.STOCK, containers), 0.0).otherwise(
        days * daily_usage
    )


def service_threshold(
    days: Column, daily_usage: Column, containers: Sequence[Container] = CONTAINERS
) -> Column:
    """Return a container's required level: its reserve plus expected usage until the next visit."""
    return expected_use(days, daily_usage, containers) + reserve(containers)


def is_below_threshold(amount: Column, threshold: Column) -> Column:
    """Return whether ``amount`` is more than ``TOLERANCE`` below ``threshold``; false if either is null."""
    return coalesce(threshold - amount > TOLERANCE, lit(False))


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither infinite nor NaN, or null for null input."""
    return F.abs(value) < float("inf")


def device_class(
    device: Column | str = "device", classes: Iterable[DeviceClass] = DEVICE_CLASSES
) -> Column:
    """Return the device class name based on the ID prefix, or null if no prefix matches."""
    return coalesce(*(when(startswith(device, lit(c.prefix)), c.name) for c in classes))
