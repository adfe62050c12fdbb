"""DuckDB reference queries for the fleet jobs."""

from tillwatch.plans.common_sql import (
    CAPACITY,
    DEVICE_CLASS,
    EMPTY_LEVEL,
    IS_VAULT,
    STOCK_COLUMNS,
    STORED_READINGS,
    each,
)
from tillwatch.plans.series_sql import (
    BURN_RATES,
    DAILY_USES,
    DATED_CHANGES,
    REFILL_EVENTS,
    USES,
)

_DATED = "FROM level_history WHERE device IS NOT NULL AND reading_date IS NOT NULL"
_FIRST_OF_DAY = (
    "QUALIFY row_number() OVER (PARTITION BY device, reading_date ORDER BY row_id) = 1"
)
_MACHINE_DAYS = f"{_DATED} {_FIRST_OF_DAY}"

LATEST_DEVICE_STATUS = f"""
SELECT device, {DEVICE_CLASS} AS device_class, station, reading_date,
    min(reading_date) OVER machine AS first_date, count(*) OVER machine AS days_reported,
    ((SELECT max(reading_date) FROM level_history) - reading_date)::INT AS days_silent,
    {each("{0}")}
FROM ({_MACHINE_DAYS}) WINDOW machine AS (PARTITION BY device)
QUALIFY reading_date = max(reading_date) OVER machine
"""

DAILY_LEVEL_GRID = f"""
WITH known AS ({_MACHINE_DAYS}),
grid AS (
    SELECT device,
        unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE
            AS grid_date
    FROM known GROUP BY device)
SELECT grid.device, grid_date, (grid_date - max(reading_date) OVER w)::INT AS days_since_reading,
    last_value(station IGNORE NULLS) OVER w AS station,
    {each("last_value({0} IGNORE NULLS) OVER w AS {0}")}
FROM grid LEFT JOIN known ON known.device = grid.device AND reading_date = grid_date
WINDOW w AS (PARTITION BY grid.device ORDER BY grid_date)
"""

DEVICE_STATION_PERIODS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY reading_date)
        - row_number() OVER (PARTITION BY device, station ORDER BY reading_date) AS run
    FROM ({_DATED} AND station IS NOT NULL {_FIRST_OF_DAY}))
SELECT device, min(reading_date) AS valid_from, station,
    lead(min(reading_date)) OVER (PARTITION BY device ORDER BY min(reading_date)) AS valid_to,
    max(reading_date) AS last_seen, count(*) AS readings
FROM runs GROUP BY device, station, run
"""

REPORTING_GAPS = f"""
WITH pairs AS (SELECT DISTINCT device, reading_date {_DATED}),
gaps AS (
    SELECT device, lag(reading_date) OVER (PARTITION BY device ORDER BY reading_date) + 1
        AS gap_start, reading_date - 1 AS gap_end
    FROM pairs)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    (SELECT count(*) FROM (SELECT DISTINCT reading_date FROM pairs)
     WHERE reading_date BETWEEN gap_start AND gap_end)::INT AS silent_days
FROM gaps WHERE gap_start <= gap_end
"""

HISTORY_QUALITY_PROFILE = f"""
WITH marked AS (
    SELECT *,
        count(DISTINCT ({each("{0}")})) OVER (PARTITION BY reading_date, station, device)
            AS versions,
        count(DISTINCT station) OVER (PARTITION BY reading_date, device) AS stations
    FROM level_history)
SELECT reading_date, count(*) AS row_count, count(DISTINCT device) AS devices,
    count(*) FILTER (station IS NULL OR device IS NULL) AS missing_keys,
    count(*) - count(DISTINCT (station, device)) AS repeated_rows,
    count(DISTINCT (station, device)) FILTER (versions > 1) AS conflicting_keys,
    count(DISTINCT device) FILTER (stations > 1) AS multi_station_devices,
    count(*) FILTER (device LIKE '221%' AND nickle IS NULL) AS cash_missing
FROM marked GROUP BY reading_date
"""

OVER_CAPACITY_DEVICES = f"""
WITH measured AS (
    SELECT *, CASE WHEN {IS_VAULT} THEN -raw ELSE raw - {CAPACITY} END AS excess
    FROM ({STORED_READINGS}) UNPIVOT (raw FOR container IN ({each("{0}")}))
    WHERE device IS NOT NULL AND isfinite(raw))
SELECT device, container, count(*) AS readings, count(*) FILTER (excess > 0) AS bad_readings,
    max(excess) AS max_excess, min(reading_date) FILTER (excess > 0) AS first_bad_date,
    max(reading_date) FILTER (excess > 0) AS last_bad_date
FROM measured GROUP BY device, container HAVING max(excess) > 0
"""

STATION_NAME_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT station, (SELECT count(*) FROM level_history h WHERE h.station = n.station) AS row_count
    FROM (SELECT station FROM level_history UNION SELECT station FROM station_aliases
          UNION SELECT alias_name FROM station_aliases) n
    WHERE station IS NOT NULL),
links AS (
    SELECT a.station AS one, b.station AS other
    FROM level_history a JOIN level_history b USING (device, reading_date)
    WHERE a.station <> b.station
    UNION SELECT alias_name, station FROM station_aliases
    UNION SELECT station, alias_name FROM station_aliases),
reached(station, other) AS (
    SELECT station, station FROM spellings
    UNION SELECT station, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT own.station, first(other ORDER BY peer.row_count DESC, other) AS standard_name,
    count(*) AS group_size, own.row_count
FROM reached JOIN spellings own USING (station) JOIN spellings peer ON peer.station = other
GROUP BY own.station, own.row_count
"""

_MONEY = each(
    "CASE WHEN isfinite({0}) AND {0} > 0 THEN {0} ELSE 0 END AS {0}",
    ("nickle", "qtr", "dollar", "cv", "bnv"),
)
_MONEY_SUMS = """count(*) AS devices, sum(0.05 * nickle + 0.25 * qtr + dollar) AS change_dollars,
    sum(cv + bnv) AS vault_dollars"""

STATION_CASH_ON_HAND = f"""
WITH money AS (
    SELECT reading_date, station, {_MONEY} FROM ({_MACHINE_DAYS}) WHERE device LIKE '221%')
SELECT 'station' AS scope, reading_date, station, {_MONEY_SUMS}
FROM money GROUP BY reading_date, station
UNION ALL SELECT 'fleet', reading_date, NULL, {_MONEY_SUMS} FROM money GROUP BY reading_date
"""

CASH_COLLECTED_MONTHLY = f"""
SELECT *, sum(coin_dollars + note_dollars) OVER (PARTITION BY station ORDER BY month_start)
    AS running_dollars
FROM (
    SELECT station, date_trunc('month', reading_date)::DATE AS month_start,
        count(DISTINCT (device, reading_date)) AS collections,
        coalesce(sum(amount) FILTER (container = 'cv'), 0) AS coin_dollars,
        coalesce(sum(amount) FILTER (container = 'bnv'), 0) AS note_dollars
    FROM ({REFILL_EVENTS}) WHERE container IN ('cv', 'bnv') GROUP BY ALL)
"""

STATION_STOCKOUTS = f"""
WITH products AS (
    SELECT station, reading_date, device, if(slot LIKE 'lum%', 'lum', 'stack') AS product,
        bool_and(remaining <= 10) AS sold_out
    FROM ({_MACHINE_DAYS}) UNPIVOT (remaining FOR slot IN ({each("{0}", STOCK_COLUMNS)}))
    WHERE station IS NOT NULL AND isfinite(remaining) GROUP BY ALL)
SELECT station, reading_date, product, count(*) AS devices_reporting,
    count(*) FILTER (sold_out) AS devices_out, bool_and(sold_out) AS station_out
FROM products GROUP BY ALL HAVING bool_or(sold_out)
"""

_STATION_RATES = f"""
SELECT device, container, station, daily_mean_level
FROM ({BURN_RATES}) JOIN ({LATEST_DEVICE_STATUS}) USING (device)
WHERE daily_mean_level IS NOT NULL AND station IS NOT NULL
"""

BUSIEST_DEVICES = f"""
SELECT station, container,
    (row_number() OVER (
        PARTITION BY station, container ORDER BY round(daily_mean_level, 6) DESC, device
    ))::INT AS place,
    device, daily_mean_level
FROM ({_STATION_RATES}) QUALIFY place <= 3
"""

STATION_PEER_COMPARISON = f"""
SELECT *, count(*) OVER w AS peers, median(daily_mean_level) OVER w AS station_median,
    daily_mean_level / nullif(station_median, 0) AS ratio,
    daily_mean_level / nullif(sum(daily_mean_level) OVER w, 0) AS station_share
FROM ({_STATION_RATES}) WINDOW w AS (PARTITION BY station, container)
"""

USAGE_ROLLUP = f"""
SELECT CASE grouping(month_start, device_class, station)
        WHEN 0 THEN 'station' WHEN 1 THEN 'class' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    container, month_start, device_class, station, sum(used) AS used, count(*) AS readings,
    count(DISTINCT device) AS devices
FROM (SELECT *, date_trunc('month', reading_date)::DATE AS month_start,
          {DEVICE_CLASS} AS device_class
      FROM ({USES}))
GROUP BY container, ROLLUP (month_start, device_class, station)
"""

WEEKDAY_USAGE_PROFILE = f"""
SELECT station, container, isodow(reading_date)::INT AS weekday, count(*) AS samples,
    avg(used) AS mean_used, avg(used) / nullif(any_value(overall), 0) AS weekday_factor
FROM (SELECT *, avg(used) OVER (PARTITION BY station, container) AS overall FROM ({DAILY_USES}))
WHERE station IS NOT NULL GROUP BY ALL
"""

LOST_DEMAND = f"""
WITH days AS (
    SELECT *, avg(used) FILTER (level > {EMPTY_LEVEL}) OVER (PARTITION BY device, container)
        AS demand
    FROM (SELECT *, -level_diff AS used FROM ({DATED_CHANGES})
          WHERE reading_date - previous_date = 1 AND (level_diff = 0 OR level_diff_clean < 0))),
machines AS (
    SELECT device, station, container, date_trunc('month', reading_date)::DATE AS month_start,
        count(*) AS n, sum(demand - used) AS shortfall
    FROM days WHERE level <= {EMPTY_LEVEL} GROUP BY ALL)
SELECT station, container, month_start, count(*) AS devices, sum(n)::BIGINT AS exhausted_days,
    sum(if(shortfall < 0, 0, shortfall)) AS lost_units
FROM machines GROUP BY ALL
"""

# Exact counts used to validate the approximate counts of low-stock devices.
EXACT_LOW_STOCK_DEVICES = f"""
WITH low AS (
    SELECT container, reading_date, device
    FROM ({_DATED}) UNPIVOT (remaining FOR container IN ({each("{0}", STOCK_COLUMNS)}))
    WHERE remaining < 40)
SELECT container, reading_date, count(*) AS low_rows, count(DISTINCT device) AS devices_day,
    (SELECT count(DISTINCT device) FROM low l WHERE l.container = low.container
     AND l.reading_date BETWEEN low.reading_date - 21 AND low.reading_date) AS devices_22_days
FROM low GROUP BY container, reading_date
"""
