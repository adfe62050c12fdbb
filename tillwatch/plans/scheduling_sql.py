"""DuckDB reference queries for the scheduling jobs."""

from tillwatch.plans.common_sql import (
    CAPACITY,
    EMPTY_LEVEL,
    IS_STOCK,
    RUN_DATE,
    THRESHOLD,
)
from tillwatch.plans.series_sql import (
    BURN_RATES,
    DATED_CHANGES,
    DATED_LEVELS,
    DAYS_UNTIL_EXHAUSTED,
    ROLLING_BURN_RATES,
)

_LABELS = """
SELECT calendar_date, unnest([weekly, every_other, biweekly, triweekly]) AS service_day
FROM service_calendar
"""
_MACHINE_LABELS = "SELECT DISTINCT device, service_day FROM device_schedule"

VISITS = rf"""
SELECT DISTINCT service_day,
    try_strptime(parts.m || '/' || parts.d || '/20' || parts.y, '%m/%d/%Y')::DATE AS visit_date
FROM (
    SELECT service_day,
        regexp_extract(calendar_date, '^(\d\d?)/(\d\d?)/(\d\d)', ['m', 'd', 'y']) AS parts
    FROM ({_LABELS}))
WHERE service_day <> '' AND visit_date IS NOT NULL
"""

NEXT_SERVICE_DATES = f"""
SELECT run_hour, service_day, min(visit_date) AS next_service_date
FROM (SELECT *, unnest([8, 10]) AS run_hour FROM ({VISITS}))
WHERE visit_date > {RUN_DATE} + if(run_hour > 9, 1, 0) GROUP BY ALL
"""

SCHEDULE_AUDIT = f"""
WITH latest AS (
    SELECT device, station FROM level_history WHERE device IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device ORDER BY reading_date DESC NULLS LAST, row_id) = 1),
planned AS (FROM device_schedule WHERE device IS NOT NULL)
SELECT device, 'unscheduled' AS finding FROM latest ANTI JOIN planned USING (device)
UNION SELECT device, 'never_reported' FROM planned ANTI JOIN latest USING (device)
UNION SELECT device, 'station_differs' FROM latest ANTI JOIN planned USING (device, station)
    WHERE device IN (SELECT device FROM planned)
UNION SELECT device, 'repeated' FROM planned GROUP BY device HAVING count(*) > 1
UNION SELECT device, 'unknown_label'
    FROM planned ANTI JOIN (FROM ({_LABELS}) WHERE service_day <> '') USING (service_day)
"""

CADENCE_SHORTFALL = f"""
WITH gaps AS (
    SELECT service_day, (max(visit_date) - min(visit_date)) / (count(*) - 1) AS mean_gap_days
    FROM ({VISITS}) GROUP BY 1 HAVING count(*) > 1)
SELECT device, service_day, container, mean_gap_days, daily_mean_level,
    mean_gap_days * daily_mean_level AS expected_use,
    (CASE WHEN container = 'cv' THEN 300 WHEN container = 'bnv' THEN 7000
          WHEN container = 'notes' THEN 700 WHEN container LIKE 'stack%' THEN 285
          WHEN container LIKE 'lum%' THEN 1360 ELSE 1000 END)::DOUBLE AS usable_capacity
FROM ({_MACHINE_LABELS}) JOIN gaps USING (service_day) JOIN ({BURN_RATES}) USING (device)
WHERE expected_use - usable_capacity > 1e-9
"""

_BACKTEST_CASES_CTE = f"""
WITH days AS MATERIALIZED (
    SELECT device, container, reading_date, min(level) AS level FROM ({DATED_LEVELS}) GROUP BY ALL),
upcoming AS (
    SELECT device, reading_date, min(visit_date) AS next_visit
    FROM (SELECT DISTINCT device, reading_date FROM days)
    JOIN ({_MACHINE_LABELS}) USING (device) JOIN ({VISITS}) USING (service_day)
    WHERE visit_date > reading_date GROUP BY ALL),
candidates AS (
    SELECT *, next_visit - reading_date AS days_to_service,
        coalesce({THRESHOLD} - level > 1e-9, false) AS flagged
    FROM ({ROLLING_BURN_RATES}) JOIN days USING (device, container, reading_date)
    JOIN upcoming USING (device, reading_date)),
judged AS MATERIALIZED (
    SELECT container, flagged, bool_or(later.level <= {EMPTY_LEVEL}) AS ran_out,
        any_value(c.level - if({IS_STOCK}, 0, days_to_service * daily_mean_level)) AS spare
    FROM candidates c JOIN days later USING (device, container)
    WHERE later.reading_date > c.reading_date AND later.reading_date <= next_visit
    GROUP BY device, container, c.reading_date, flagged)
"""

FORECAST_BACKTEST = f"""
{_BACKTEST_CASES_CTE}
SELECT container, count(*) AS cases, count(*) FILTER (flagged AND ran_out) AS hits,
    count(*) FILTER (flagged AND NOT ran_out) AS false_alarms,
    count(*) FILTER (NOT flagged AND ran_out) AS misses,
    count(*) FILTER (NOT flagged AND NOT ran_out) AS quiet
FROM judged GROUP BY container
"""

RESERVE_CALIBRATION = f"""
{_BACKTEST_CASES_CTE},
targets AS (
    SELECT container, count(*) AS run_outs, list(spare ORDER BY spare NULLS LAST) AS spares,
        unnest([50, 80, 90, 95, 99]) AS target_pct
    FROM judged WHERE ran_out GROUP BY container),
reserves AS (
    SELECT container, target_pct, run_outs, spares[(target_pct * run_outs + 99) // 100] AS last_spare,
        if(last_spare < -1, 0, floor(last_spare + 1e-9) + 1)::BIGINT AS reserve
    FROM targets)
SELECT container, target_pct, run_outs, reserve,
    if(reserve IS NULL, NULL, count(*) FILTER (reserve - spare > 1e-9 AND ran_out)) AS hits,
    if(reserve IS NULL, NULL, count(*) FILTER (reserve - spare > 1e-9 AND NOT ran_out))
        AS false_alarms,
    (CASE WHEN {IS_STOCK} THEN 40 WHEN container = 'cv' THEN 50 WHEN container = 'bnv' THEN 5000
          WHEN container = 'notes' THEN 500 ELSE 0 END)::BIGINT AS current_reserve,
    count(*) FILTER (flagged AND ran_out) AS current_hits,
    count(*) FILTER (flagged AND NOT ran_out) AS current_false_alarms
FROM reserves JOIN judged USING (container) GROUP BY container, target_pct, run_outs, reserve
"""

SUPPLY_PLAN = f"""
WITH stops AS (
    SELECT DISTINCT device, visit_date FROM device_schedule JOIN ({VISITS}) USING (service_day)),
arrivals AS (
    SELECT container, visit_date,
        lag(visit_date) OVER (PARTITION BY device, container ORDER BY visit_date) AS served,
        greatest({EMPTY_LEVEL}, if(served IS NULL,
            level - daily_mean_level * (visit_date - reading_date),
            {CAPACITY} - daily_mean_level * (visit_date - served))) AS arrival
    FROM ({DAYS_UNTIL_EXHAUSTED}) JOIN stops USING (device)
    WHERE daily_mean_level IS NOT NULL AND visit_date > reading_date)
SELECT visit_date, container, count(*) AS devices, sum({CAPACITY} - arrival) AS units,
    count(*) FILTER (arrival - {EMPTY_LEVEL} <= 1e-9) AS exhausted_devices,
    sum(units) OVER (PARTITION BY container ORDER BY visit_date) AS running_units
FROM arrivals WHERE visit_date BETWEEN {RUN_DATE} AND DATE '2022-03-06'
GROUP BY visit_date, container
"""

SCHEDULE_ADHERENCE = f"""
WITH vault AS MATERIALIZED (FROM ({DATED_CHANGES}) WHERE container = 'bnv'),
spans AS (
    SELECT device, min(reading_date) AS first_date, max(reading_date) AS last_date
    FROM vault GROUP BY 1),
judged AS (
    SELECT service_day, visit_date, CASE
        WHEN (device, visit_date) NOT IN (SELECT (device, reading_date) FROM vault)
          OR (device, visit_date - 1) NOT IN (SELECT (device, reading_date) FROM vault)
            THEN 'unobserved'
        WHEN (device, visit_date) IN (SELECT (device, reading_date) FROM vault WHERE level_diff > 0)
            THEN 'collected'
        ELSE 'skipped' END AS outcome
    FROM ({_MACHINE_LABELS}) JOIN spans USING (device) JOIN ({VISITS}) USING (service_day)
    WHERE visit_date > first_date AND visit_date <= last_date)
SELECT service_day, visit_date, count(*) AS planned,
    count(*) FILTER (outcome = 'collected') AS collected,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'unobserved') AS unobserved
FROM judged GROUP BY ALL
"""
