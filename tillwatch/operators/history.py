"""Deduplicate the reading history and merge incoming feeds into it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit

from tillwatch.fleet import CASH, CONTAINERS, READING_KEY, names
from tillwatch.operators.bloom import BloomFilter
from tillwatch.operators.groups import detect_skewed_groups, route
from tillwatch.operators.rows import dedup_keep_first, join_null_safe, with_sql
from tillwatch.session import estimate_task_count

# Above this many dates in a batch, an IN filter would prune little and bloat the query plan.
MAX_LISTED_DATES = 2000


def first_readings(history: DataFrame) -> DataFrame:
    """Deduplicate by station, date and machine, keeping the row with the lowest ``row_id``."""
    return dedup_keep_first(history, READING_KEY, [asc_nulls_last("row_id")])


def apply_in_bounded_tasks(
    readings: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    by_range: bool = False,
) -> DataFrame:
    """Apply a ``transform`` that groups by at least ``keys``, on partitions small enough to sort in memory.

    ``keys`` must include ``device``. Skewed machines skip the repartition and use the transform's own
    shuffle, which reduces each group map-side.
    """

    def repartition_and_apply(df: DataFrame) -> DataFrame:
        num_tasks = estimate_task_count(df.sparkSession, df.count() * len(CONTAINERS))
        return transform(
            df.repartitionByRange(num_tasks, *keys)
            if by_range
            else df.repartition(num_tasks, *keys)
        )

    return route(
        readings,
        detect_skewed_groups(readings, ["device"]),
        repartition_and_apply,
        transform,
    )


def first_readings_by_date(history: DataFrame) -> DataFrame:
    """Deduplicate with ``first_readings`` and range-partition by date in the same shuffle."""
    deduped = apply_in_bounded_tasks(
        history, ["reading_date", "station", "device"], first_readings, by_range=True
    )
    return deduped.sortWithinPartitions("reading_date")


def filter_dated_readings(history: DataFrame) -> DataFrame:
    """Return rows with a non-null ``device`` and ``reading_date``."""
    return history.filter("device IS NOT NULL AND reading_date IS NOT NULL")


def deduplicate_machine_days(history: DataFrame) -> DataFrame:
    """Keep the first stored row per machine and date, regardless of station.

    The result has at most one row per machine per day, so it is safe to window by machine.
    """
    return dedup_keep_first(
        filter_dated_readings(history), ["device", "reading_date"], ["row_id"]
    )


def latest_date(readings: DataFrame) -> Column:
    """Return the fleet's latest reading date as a scalar subquery."""
    return readings.agg(F.max("reading_date")).scalar()


def fill_missing_notes(readings: DataFrame, prefix: str = CASH.prefix) -> DataFrame:
    """Fill null note counts with 0 for cash machines. The count does not apply to other machines."""
    if "notes" not in readings.columns:
        return readings
    notes_sql = f"IF(notes IS NULL AND startswith(device, '{prefix}'), 0D, notes)"
    return with_sql(readings, {"notes": notes_sql})


def merge_history(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Append new readings, which must be unique by key, so that stored rows take precedence.

    New rows get a null ``row_id``, which sorts last. Deduplication is deferred to ``LevelSeries``,
    which already requires a shuffle.
    """
    columns = [*READING_KEY, *names()]
    return history.select("row_id", *columns).unionByName(
        daily.select(*columns), allowMissingColumns=True
    )


def prune_to_batch_dates(
    stored: DataFrame, batch: DataFrame, date_col: str = "reading_date"
) -> DataFrame:
    """Filter a large table to the dates in ``batch`` using predicate pushdown."""
    return stored.filter(build_date_filter(batch, date_col))


def build_date_filter(batch: DataFrame, date_col: str = "reading_date") -> Column:
    """Build a literal predicate matching every date or null in ``batch``. It never evaluates to null."""
    days = [
        row[0]
        for row in batch.selectExpr(f"unix_date({date_col})")
        .distinct()
        .take(MAX_LISTED_DATES + 1)
    ]
    if len(days) > MAX_LISTED_DATES:
        return lit(True)
    date_literals = ", ".join(
        f"date_from_unix_date({day})" for day in days if day is not None
    )
    in_clause = f"{date_col} IN ({date_literals})" if date_literals else "false"
    return expr(
        f"{date_col} IS NULL OR {in_clause}"
        if None in days
        else f"{date_col} IS NOT NULL AND {in_clause}"
    )


def split_by_batch_keys(
    stored: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches and definite non-matches for the reading keys in ``batch``.

    The batch's dates prune the scan. A single stale machine would still pull in the whole fleet's
    rows for its date, so a Bloom filter on the batch's keys excludes those before any shuffle.
    """
    date_filter = build_date_filter(batch)
    candidates, unmatched = BloomFilter.of(batch, READING_KEY).split(
        stored.filter(date_filter)
    )
    return candidates, unmatched.unionByName(stored.filter(~date_filter))


def join_by_reading_key(stored: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    """Left or anti join on the reading key, skipping the shuffle for nearly all unmatched stored rows."""
    candidates, unmatched = split_by_batch_keys(stored, batch)
    return join_null_safe(candidates, batch, READING_KEY, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def new_readings(
    batch: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ``batch`` that is not already stored."""
    existing_keys, _ = split_by_batch_keys(stored.select(*READING_KEY), batch)
    return join_null_safe(
        dedup_keep_first(batch, READING_KEY, order), existing_keys, READING_KEY, "anti"
    )


def compute_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that ``incoming`` updates or inserts, labeled with their ``outcome``.

    Non-null incoming values overwrite stored values. Other stored columns pass through.
    """
    old_cols = {name: f"_old_{name}" for name in names()}
    candidates, _ = split_by_batch_keys(stored, incoming)
    existing = candidates.withColumnsRenamed(old_cols).withColumn("_stored", lit(True))
    joined = join_null_safe(incoming, existing, READING_KEY, "left")
    merge_exprs = {name: f"coalesce({name}, {old_cols[name]})" for name in old_cols}
    has_changed = " OR ".join(
        f"NOT {merge_exprs[name]} <=> {old_cols[name]}" for name in old_cols
    )
    return with_sql(
        joined.filter(f"_stored IS NULL OR {has_changed}"),
        {**merge_exprs, "outcome": "IF(_stored, 'updated', 'inserted')"},
    ).select(*stored.columns, "outcome")
