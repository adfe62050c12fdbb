"""Container and device definitions, and constants for the service rules."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from enum import Enum


class ContainerKind(Enum):
    """Container type. Hoppers and stock slots deplete with use, while vaults fill up."""

    HOPPER = "hopper"
    VAULT = "vault"
    STOCK = "stock"


@dataclass(frozen=True)
class Container:
    """One compartment of a device.

    Its *level* is the remaining quantity, or the remaining space for a vault, so usage always
    lowers it. The container stops working at level ``exhausted_at``. ``reserve`` is the safety
    stock level required by the service rule.
    """

    name: str
    kind: ContainerKind
    capacity: float
    exhausted_at: float = 0
    reserve: float = 0


# The containers in report order. The names, "nickle" included, are values in published tables.
CONTAINERS = (
    Container("nickle", ContainerKind.HOPPER, 1000),
    Container("qtr", ContainerKind.HOPPER, 1000),
    Container("dollar", ContainerKind.HOPPER, 1000),
    Container("cv", ContainerKind.VAULT, 350, reserve=50),
    Container("bnv", ContainerKind.VAULT, 12000, reserve=5000),
    Container("notes", ContainerKind.VAULT, 1200, reserve=500),
    Container("stack5", ContainerKind.STOCK, 325, exhausted_at=10, reserve=40),
    Container("stack6", ContainerKind.STOCK, 325, exhausted_at=10, reserve=40),
    Container("lum9", ContainerKind.STOCK, 1400, exhausted_at=10, reserve=40),
    Container("lum10", ContainerKind.STOCK, 1400, exhausted_at=10, reserve=40),
    Container("lum13", ContainerKind.STOCK, 1400, exhausted_at=10, reserve=40),
    Container("lum14", ContainerKind.STOCK, 1400, exhausted_at=10, reserve=40),
)
CASH_CONTAINERS = tuple(c for c in CONTAINERS if c.kind is not ContainerKind.STOCK)
STOCK_CONTAINERS = tuple(c for c in CONTAINERS if c.kind is ContainerKind.STOCK)


def names(containers: Iterable[Container] = CONTAINERS) -> list[str]:
    """Return the container names, which are also their column names in a reading."""
    return [container.name for container in containers]


def get_containers_by_name(*container_names: str) -> tuple[Container, ...]:
    """Return the standard containers with these names, in the given order."""
    by_name = {container.name: container for container in CONTAINERS}
    return tuple(by_name[name] for name in container_names)


@dataclass(frozen=True)
class Pool:
    """A group of stock slots that sell the same product and act as fallbacks for each other."""

    name: str
    product: str
    capacity: float
    slots: tuple[Container, ...]


# The card pool's planning capacity is set independently; it is not the sum of its slot capacities.
POOLS = (
    Pool("pooled_stack", "stack", 750, get_containers_by_name("stack5", "stack6")),
    Pool(
        "pooled_lum",
        "lum",
        5600,
        get_containers_by_name("lum9", "lum10", "lum13", "lum14"),
    ),
)


@dataclass(frozen=True)
class DeviceClass:
    """A device type, identified by its ID prefix, and its installed containers."""

    name: str
    prefix: str
    containers: tuple[Container, ...]


CASH = DeviceClass("cash", "221", CONTAINERS)
CASHLESS = DeviceClass("cashless", "222", STOCK_CONTAINERS)
DEVICE_CLASSES = (CASH, CASHLESS)

# Maps station names in the feeds to canonical names. "Community " has a trailing space.
STATION_ALIASES = {
    "Chestnut Hills": "Chestnut Hill",
    "Community ": "Community College",
    "Dudley Station": "Nubian",
    "Copley Square": "Copley",
    "Hynes": "Hynes Convention Center",
    "Kenmore Square": "Kenmore",
    "Government": "Government Center",
    "Downtown": "Downtown Crossing",
    "Tufts Medical": "Tufts Medical Center",
}

# File name prefix for each feed.
CASH_FILES = "cash-on-hand"
STACKER_FILES = "stacker"
RECEIPT_FILES = "event-detail"
WORK_ORDER_FILES = "wm_order"

# Dollars per coin in each hopper, and the vaults whose raw value is in dollars.
COIN_VALUES = {"nickle": 0.05, "qtr": 0.25, "dollar": 1.0}
MONEY_VAULTS = get_containers_by_name("cv", "bnv")

# Accepted banknote denominations, and the subset included in the published `notes` total.
DENOMINATIONS = (1, 2, 5, 10, 20, 50, 100)
COUNTED_DENOMINATIONS = (1, 2, 20, 50, 100)

# The cadence columns of the service calendar, and the labels of the weekly cadence.
CADENCES = ("weekly", "every_other", "biweekly", "triweekly")
WEEKLY_LABELS = ("Mon", "Tue", "Wed", "Thur", "Fri")

# After this hour of the day, tomorrow's routes can no longer be changed.
CUTOFF_HOUR = 9

# Burn rate lookback in days from the latest date. The window is inclusive, so it covers 22 dates.
BURN_RATE_DAYS = 21

# A change is an outlier if it is this many standard deviations below its series mean, provided
# that the standard deviation itself exceeds the minimum.
OUTLIER_DEVIATIONS = 2
OUTLIER_MIN_DEVIATION = 3

# Number of weeks used to fit the usage trend, and number shown in the growth report.
TREND_WEEKS = 6
REPORT_WEEKS = 4

# Tolerance for threshold comparisons, so that floating-point error cannot change the result.
TOLERANCE = 1e-9

READING_KEY = ("station", "reading_date", "device")
SERIES_KEY = ("device", "container")
FILE_ORDER = ("file_name", "line_no")


@dataclass(frozen=True)
class FleetSettings:
    """Per-run configuration: container constants and the burn rate lookback window."""

    containers: tuple[Container, ...] = CONTAINERS
    burn_rate_days: int = BURN_RATE_DAYS

    @classmethod
    def tuned(
        cls,
        capacities: Mapping[str, float] | None = None,
        reserves: Mapping[str, float] | None = None,
        burn_rate_days: int = BURN_RATE_DAYS,
    ) -> FleetSettings:
        """Return the default settings with overrides applied by container name."""
        capacities, reserves = capacities or {}, reserves or {}
        if unknown := sorted({*capacities, *reserves} - {*names()}):
            raise ValueError(f"unknown container(s): {', '.join(unknown)}")
        if not all(0 < value < math.inf for value in capacities.values()):
            raise ValueError("a capacity must be a positive number")
        if not all(
            0 <= value < math.inf for value in [*reserves.values(), burn_rate_days]
        ):
            raise ValueError("reserves and the burn rates' days must be numbers from 0")
        containers = (
            replace(
                c,
                capacity=capacities.get(c.name, c.capacity),
                reserve=reserves.get(c.name, c.reserve),
            )
            for c in CONTAINERS
        )
        return cls(tuple(containers), burn_rate_days)

    def among(self, containers: Iterable[Container]) -> tuple[Container, ...]:
        """Return the given containers as configured in these settings, matched by name."""
        by_name = {container.name: container for container in self.containers}
        return tuple(by_name[container.name] for container in containers)


STANDARD_SETTINGS = FleetSettings()
