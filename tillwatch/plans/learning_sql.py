"""DuckDB reference queries for the rows that the trained models must score."""

from tillwatch.plans.common_sql import CAPACITY, EMPTY_LEVEL
from tillwatch.plans.series_sql import DAILY_USES, DATED_LEVELS

_CUTOFF = "(SELECT max(reading_date) - 14 FROM level_history)"

HELD_OUT_USE_WITH_PLAIN_MEAN = f"""
SELECT device, container, reading_date, used, coalesce(
    avg(used) FILTER (known) OVER (PARTITION BY device, container),
    avg(used) FILTER (known) OVER (PARTITION BY container), 0) AS predicted
FROM (SELECT *, reading_date <= {_CUTOFF} AS known FROM ({DAILY_USES})) QUALIFY NOT known
"""

HELD_OUT_RISK_CASES = f"""
WITH days AS MATERIALIZED (
    SELECT device, container, reading_date, min(level) <= {EMPTY_LEVEL} AS exhausted
    FROM ({DATED_LEVELS}) WHERE reading_date > {_CUTOFF} GROUP BY device, container, reading_date)
SELECT device, container, d.reading_date, bool_or(later.exhausted) AS ran_out
FROM days d JOIN days later USING (device, container)
WHERE NOT d.exhausted AND later.reading_date - d.reading_date BETWEEN 1 AND 3 GROUP BY ALL
"""

WEEKDAY_SHARES = f"""
SELECT device, weekday, mean / sum(mean) OVER machine AS share
FROM (SELECT device, (isodow(reading_date) - 1)::INT AS weekday, avg(used / {CAPACITY}) AS mean
      FROM ({DAILY_USES}) GROUP BY ALL)
WINDOW machine AS (PARTITION BY device)
QUALIFY count(*) OVER machine = 7 AND sum(mean) OVER machine > 0
"""

ORDERS_TO_CODE = """
WITH exports AS (FROM work_orders WHERE starts_with(file_name, 'wm_order'))
SELECT device_id, short_description, detailed_description, min(symptom_code) AS symptom_code,
    bool_or(file_name = (SELECT first(file_name ORDER BY modified_at DESC, file_name) FROM exports))
        AS held_out
FROM exports GROUP BY ALL HAVING held_out OR count(symptom_code) = 0
"""
