"""Row-over-row differences for long-format tables with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    create_map,
    lit,
    struct,
    try_element_at,
)

from tillwatch.fleet import SERIES_KEY
from tillwatch.operators.groups import (
    OrderedGroups,
    detect_skewed_groups,
    apply_over_groups,
    route,
)
from tillwatch.operators.levels import pct_remaining, within_capacity
from tillwatch.operators.rows import (
    dedup_keep_first,
    exact_column,
    quoted_name,
    require_columns,
)

LONG_READING_COLUMNS = (*SERIES_KEY, "read_at", "reading_id", "level")


def with_differences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    diff_cols: Mapping[str, str],
    lag_cols: Mapping[str, str] | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compare each row with the previous row in its series, regardless of the gap between them.

    Rows are partitioned by ``keys`` (null-safe) and sorted ascending by ``order_by``, nulls last.
    Ties are broken by the compared values. ``diff_cols`` and ``lag_cols`` map output names to the
    source columns to difference or lag; both outputs are null on a series' first row.
    ``preprocess`` can clean each series first, within the same shuffle. A series that is too large
    for one task is split across several.
    """
    lag_cols, quoted_keys = lag_cols or {}, [quoted_name(name) for name in keys] or [
        "true"
    ]
    value_cols = list(dict.fromkeys([*lag_cols.values(), *diff_cols.values()]))
    # Nest the caller's columns in structs, where they need no quoting and can't collide with internal names.
    key_exprs = {f"key_{i}": F.expr(key) for i, key in enumerate(quoted_keys)}
    sort_exprs = {f"place_{i}": exact_column(name) for i, name in enumerate(order_by)}
    packed_exprs = {
        **key_exprs,
        **sort_exprs,
        "now": struct(*map(exact_column, value_cols)),
        "row": struct("*"),
    }

    def add_lag(packed_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.previous(packed_df, "before", "now")

    def compute_diffs(input_df: DataFrame, is_skewed: Column | None) -> DataFrame:
        require_columns(input_df.columns, [*order_by, *value_cols], "the table")
        packed_df = input_df.select(
            *(expr.alias(name) for name, expr in packed_exprs.items())
        )
        lagged_df = apply_over_groups(
            packed_df, list(key_exprs), [*sort_exprs, "now"], add_lag, is_skewed
        )
        row, current, previous = map(col, ["row", "now", "before"])
        output_exprs = {name: row[name] for name in input_df.columns}
        output_exprs |= {alias: previous[name] for alias, name in lag_cols.items()}
        output_exprs |= {
            alias: current[name] - previous[name] for alias, name in diff_cols.items()
        }
        return lagged_df.select(
            *(expr.alias(name) for name, expr in output_exprs.items())
        )

    require_columns(df.columns, keys, "the table")
    return route(
        df,
        detect_skewed_groups(df, quoted_keys),
        lambda unskewed_df: compute_diffs(
            preprocess(unskewed_df.repartition(*key_exprs.values())), None
        ),
        lambda skewed_df: compute_diffs(preprocess(skewed_df), lit(True)),
    )


def compute_level_differences(
    readings: DataFrame, capacities: Mapping[str, float]
) -> DataFrame:
    """Return the valid levels and unmasked differences of a table with ``LONG_READING_COLUMNS``.

    Readings are deduplicated by series and timestamp, keeping the lowest id, then the lowest level.
    That reading is dropped unless its level is finite and within its container's known capacity.
    """
    if not all(0 < value < float("inf") for value in capacities.values()):
        raise ValueError("a capacity must be a positive number")
    map_args = chain.from_iterable(
        (lit(name), lit(float(value))) for name, value in capacities.items()
    )
    capacity_map = create_map(*map_args).cast("map<string, double>")
    dedup_order = [asc_nulls_last("reading_id"), asc_nulls_last("level")]

    def select_valid_levels(df: DataFrame) -> DataFrame:
        return (
            dedup_keep_first(df, [*SERIES_KEY, "read_at"], dedup_order)
            .withColumn(
                "capacity",
                try_element_at(capacity_map, col("container").cast("string")),
            )
            .filter(within_capacity("level"))
            .selectExpr(
                *LONG_READING_COLUMNS, f"{pct_remaining('level')} AS pct_remaining"
            )
        )

    typed_df = readings.withColumn("level", col("level").cast("double"))
    diff_cols = {"level_diff": "level", "pct_diff": "pct_remaining"}
    return with_differences(
        typed_df,
        SERIES_KEY,
        ["read_at"],
        diff_cols,
        {"previous_at": "read_at"},
        select_valid_levels,
    )
