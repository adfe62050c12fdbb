"""Date parsing for feed formats, plus week and period label helpers for reports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    datediff,
    dayofyear,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    weekday,
)

# Number of year digits -> (regex for a leading month/day/year, ISO replacement).
US_DATE_PATTERNS = {
    4: (r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})", "$3-$1-$2"),
    2: (r"\A(\d{1,2})/(\d{1,2})/(\d{2})", "20$3-$1-$2"),
}
US_TIME_PATTERN = (
    r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{2})\z",
    "$3-$1-$2 $4:00",
)

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def _to_iso_format(text: Column | str, pattern: str, replacement: str) -> Column:
    """Rewrite the match of ``pattern`` in ISO format, so casts don't depend on session config."""
    return regexp_replace(regexp_extract(text, pattern, 0), pattern, replacement)


def parse_us_date(text: Column | str, year_digits: int = 4) -> Column:
    """Parse the month/day/year at the start of a string. Two-digit years map to 2000-2099."""
    return _to_iso_format(text, *US_DATE_PATTERNS[year_digits]).try_cast("date")


def parse_us_time(text: Column | str) -> Column:
    """A whole text such as ``2/6/2022 18:02`` as a timestamp without a zone."""
    return _to_iso_format(text, *US_TIME_PATTERN).try_cast("timestamp_ntz")


def date_from_filename(file_name: Column | str, prefix: str) -> Column:
    """Extract the date from a file name of the form ``<prefix>.<yymmdd><anything>.csv``."""
    pattern = rf"(?s)\A{re.escape(prefix)}\.(\d\d)(\d\d)(\d\d).*\.csv\z"
    return _to_iso_format(file_name, pattern, "20$1-$2-$3").try_cast("date")


def date_from_parts(year: int, month: Column, day: Column) -> Column:
    """Build a date in ``year`` from one- or two-digit month and day strings."""
    month_day = concat(month, lit("/"), day)
    return _to_iso_format(
        month_day, r"\A(\d{1,2})/(\d{1,2})\z", f"{year:04d}-$1-$2"
    ).try_cast("date")


def week_of_year(day: Column | str) -> Column:
    """Return the week (1-53), counted in seven-day blocks from 1 January. Not the ISO week."""
    return ((dayofyear(day) + 6) / 7).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the first day of the week, as defined by ``week_of_year``."""
    return date_sub(day, pmod(dayofyear(day) - 1, lit(7)))


def week_index(day: Column | str) -> Column:
    """Return a week number that is contiguous across year boundaries."""
    return F.year(day) * 53 + week_of_year(day)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def days_to_service(
    next_service_date: Column | str, reading_date: Column | str
) -> Column:
    """Return the days from the reading date (not the run date) to the next service visit."""
    return datediff(next_service_date, reading_date)


@dataclass(frozen=True)
class PeriodLabels:
    """Formatted date labels used in feed file names and report names."""

    stamp: str
    iso_date: str
    month: str
    month_name: str


def period_labels(day: date) -> PeriodLabels:
    """Return the labels for a date, in English regardless of locale."""
    return PeriodLabels(
        f"{day:%y%m%d}", f"{day:%Y-%m-%d}", f"{day:%Y-%m}", MONTH_NAMES[day.month - 1]
    )
