"""Jobs that compute machine, station and fleet-wide metrics from the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fleet import MONEY_VAULTS, STOCK_CONTAINERS
from tillwatch.operators import audits, machines, station_names, stations, usage
from tillwatch.operators.events import find_refill_events
from tillwatch.operators.history import first_readings
from tillwatch.plans.series import burn_rates, level_changes, stored_series
from tillwatch.sources.inputs import Source, read_table, get_settings


def _read_history(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "level_history")


def latest_device_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's last known state and the time since it last reported."""
    return machines.get_latest_status(_read_history(spark, source))


def daily_level_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per machine and calendar day, forward-filling values across gaps."""
    return machines.build_daily_grid(_read_history(spark, source))


def device_station_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's station history as periods with start and end dates."""
    return machines.build_station_periods(_read_history(spark, source))


def reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in machine reporting, distinguishing missed readings from days with no pipeline run."""
    return machines.reporting_gaps(_read_history(spark, source))


def history_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys, missing keys and missing cash readings in the stored history, per day."""
    return audits.profile_history(_read_history(spark, source))


def over_capacity_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Find containers whose out-of-range readings indicate a miscalibrated counter."""
    readings = first_readings(_read_history(spark, source))
    return audits.find_miscalibrated_containers(
        readings, get_settings(source).containers
    )


def station_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group spelling variants of each station name to find aliases missing from the static mapping."""
    aliases = read_table(spark, source, "station_aliases")
    return station_names.group_station_names(_read_history(spark, source), aliases)


def station_cash_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the cash held in machines each day, per station and fleet-wide."""
    return stations.cash_on_hand(_read_history(spark, source))


def cash_collected_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the cash collected from vaults per station and month, with a running total."""
    collection_events = find_refill_events(stored_series(spark, source, MONEY_VAULTS))
    return stations.monthly_collections(collection_events)


def station_stockouts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which machines or entire stations were out of cards or tickets."""
    return stations.stockouts(_read_history(spark, source))


def busiest_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three machines by burn rate for each station and container."""
    current_stations = machines.get_current_stations(_read_history(spark, source))
    return stations.busiest_machines(burn_rates(spark, source), current_stations)


def station_peer_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each machine's burn rate with its station's median to find idle and overloaded machines."""
    current_stations = machines.get_current_stations(_read_history(spark, source))
    return stations.compare_with_peers(burn_rates(spark, source), current_stations)


def usage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up usage per container by month, machine class and station, with subtotals."""
    return usage.usage_rollup(level_changes(spark, source))


def weekday_usage_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each station's usage by weekday to help choose service days."""
    return usage.weekday_profile(level_changes(spark, source))


def lost_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the demand lost to exhausted containers, per station, container and month."""
    return usage.lost_demand(level_changes(spark, source))


def approx_usage_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of usage between readings to validate the service rule's reserves."""
    return usage.usage_quantiles(level_changes(spark, source))


def approx_low_stock_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of low-stock machines per container, daily and over the trailing three weeks."""
    slots = get_settings(source).among(STOCK_CONTAINERS)
    return usage.low_stock_machines(_read_history(spark, source), slots=slots)
