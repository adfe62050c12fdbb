"""Detect outages: periods in which a machine kept reporting but had no sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tillwatch.fleet import CONTAINERS
from tillwatch.operators.rows import named_sql
from tillwatch.operators.series import LevelSeries
from tillwatch.session import checkpoint

# Exclude notes: a missing count is stored as 0, so its changes can look like sales.
SALES_INDICATOR_CONTAINERS = tuple(
    container for container in CONTAINERS if container.name != "notes"
)

# Work orders are exported weekly, so one may first appear this many days after its outage ends.
ORDER_DELAY_DAYS = 7


def compute_machine_activity(changes: DataFrame) -> DataFrame:
    """Return the station and a ``sold`` flag for each machine and date that has an earlier reading.

    ``busy_days`` is a running count of the machine's days with sales, so it also identifies each idle
    period. Each machine's window is bounded by the number of days.
    """
    window_sql = "OVER (PARTITION BY device ORDER BY reading_date)"
    return (
        changes.filter("device IS NOT NULL AND previous_date < reading_date")
        .groupBy("device", "reading_date")
        .agg(*named_sql({"station": "min(station)", "sold": "bool_or(level_diff < 0)"}))
        .selectExpr(
            "*",
            f"count_if(sold) {window_sql} AS busy_days",
            f"lead(reading_date) {window_sql} AS next_date",
        )
    )


def find_idle_outages(changes: DataFrame | LevelSeries) -> DataFrame:
    """Find each machine's runs of reporting days without sales, and count those days with station sales.

    Given a ``LevelSeries``, daily activity is computed using the readings' existing partitioning.
    """
    if isinstance(changes, LevelSeries):
        activity = checkpoint(changes.apply(lambda df, _: compute_machine_activity(df)))
    else:
        activity = checkpoint(compute_machine_activity(changes))
    station_sales = (
        activity.filter("sold")
        .selectExpr("station", "reading_date", "true AS station_sold")
        .distinct()
    )
    agg_exprs = {
        "first_date": "min(reading_date)",
        "last_date": "max(reading_date)",
        "station": "min_by(station, reading_date)",
        "idle_days": "count(*)",
        "station_busy_days": "count(station_sold)",
        "resumed_on": "max_by(next_date, reading_date)",
    }
    idle_days = activity.filter("NOT sold").join(
        station_sales, ["station", "reading_date"], "left"
    )
    return (
        idle_days.groupBy("device", "busy_days")
        .agg(*named_sql(agg_exprs))
        .drop("busy_days")
    )


def with_order_counts(
    outages: DataFrame, orders: DataFrame, delay_days: int = ORDER_DELAY_DAYS
) -> DataFrame:
    """Add the count of the machine's orders ``first_seen`` during an outage or up to ``delay_days`` after.

    Orders are pre-aggregated by date and joined as one array per machine, bounded by the number of days.
    """
    daily_counts = orders.groupBy("device", "first_seen").count()
    per_device = daily_counts.groupBy("device").agg(
        collect_list(struct("first_seen", "count")).alias("raised")
    )
    in_date_range = f"day.first_seen >= first_date AND datediff(day.first_seen, last_date) <= {delay_days}"
    count_sql = f"coalesce(aggregate(raised, 0L, (sum, day) -> sum + IF({in_date_range}, day.count, 0)), 0)"
    return outages.join(per_device, "device", "left").selectExpr(
        *outages.columns, f"{count_sql} AS order_count"
    )
