"""Generic DataFrame helpers: strict selection, deduplication, null-safe joins and row search."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    get,
    lit,
    row_number,
    sort_array,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FractionalType,
    StringType,
    StructType,
)

from tillwatch.operators.bloom import BloomFilter
from tillwatch.session import MAX_BROADCAST_BYTES, checkpoint


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError``, naming the source, if any required column is missing."""
    present = set(available)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")


def quoted_name(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return f"`{name.replace('`', '``')}`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, without parsing dots as nested fields."""
    return col(quoted_name(name))


def conform_columns(
    df: DataFrame,
    rename_map: Mapping[str, str],
    output_columns: Sequence[str],
    source: str = "the table",
) -> DataFrame:
    """Apply all old-to-new renames simultaneously, then select ``output_columns`` in order.

    A missing column raises an error. A renamed column replaces any existing column of that name.
    """
    require_columns(df.columns, rename_map, source)
    if len(set(rename_map.values())) < len(rename_map):
        raise ValueError("two columns can't get the same name")
    source_names = {name: name for name in df.columns if name not in rename_map} | {
        new: old for old, new in rename_map.items()
    }
    require_columns(source_names, output_columns, source)
    return df.select(
        *(exact_column(source_names[name]).alias(name) for name in output_columns)
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its types.

    An id that a spreadsheet stored as the number 221001.0 becomes the string ``221001``, so that it
    matches the join keys in the feeds.
    """
    source_schema = df.schema
    columns = []
    for field in schema:
        column = col(field.name)
        is_fractional = isinstance(source_schema[field.name].dataType, FractionalType)
        if is_fractional and isinstance(field.dataType, StringType):
            column = column.try_cast("long")
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def with_sql(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns defined by SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def named_sql(columns: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in columns.items()]


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated key shuffles only
    one row per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_file_name(exports: DataFrame) -> Column:
    """Return the last modified ``file_name`` as a scalar subquery; ties go to the smallest name."""
    latest_row = exports.orderBy(desc("modified_at"), "file_name").limit(1)
    return latest_row.select("file_name").scalar()


def filter_latest_export(exports: DataFrame) -> DataFrame:
    """Filter exports to the rows of the most recently modified file."""
    return exports.filter(col("file_name") == latest_file_name(exports))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping the join keys from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the in-memory size of a table of scalars and numeric arrays."""
    size_exprs = [f"{16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size({field.name}), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def broadcast_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast threshold.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession) else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a derived join input, measure it, and add a broadcast hint if it is small.

    Otherwise, Spark only knows the size after it has started shuffling the large side.
    """
    df = checkpoint(df)
    return broadcast_within_limit(df, df.agg(total_bytes(df)).first()[0])


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Perform a null-safe semi join on all columns of ``lookup_df``."""
    return selective_join(df, lookup_df, lookup_df.columns, "semi")


def selective_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or semi join in which few rows of ``df`` are expected to match.

    ``df`` isn't scanned if ``lookup_df`` is empty, and isn't shuffled if ``lookup_df`` is small.
    Otherwise, a Bloom filter drops nearly all unmatched rows before the shuffle.
    """
    lookup_df = checkpoint(lookup_df)
    size_bytes = lookup_df.agg(total_bytes(lookup_df)).first()[0]
    if not size_bytes:
        df = df.limit(0)
    elif size_bytes > MAX_BROADCAST_BYTES.get(df.sparkSession):
        df = BloomFilter.of(lookup_df, keys).candidates(df)
    return join_null_safe(df, broadcast_within_limit(lookup_df, size_bytes), keys, how)


def match_rows(
    df: DataFrame,
    search_values: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Find rows where any cell equals a value in the single-column ``search_values``, as strings.

    Returns the ``keys`` of each matching row and its ``matched_columns``, in ``columns`` order.
    """
    columns = list(columns or (name for name in df.columns if name not in keys))
    string_casts = ", ".join(f"string(`{name}`)" for name in columns)
    cells = df.selectExpr(
        *keys, f"posexplode(array({string_casts})) AS (_place, _cell)"
    )
    lookup_df = (
        search_values.toDF("_cell")
        .selectExpr("string(_cell) AS _cell")
        .dropna()
        .distinct()
    )
    positions = sort_array(collect_set("_place"))
    return (
        semi_join(cells, lookup_df)
        .groupBy(*keys)
        .agg(
            transform(positions, lambda pos: get(lit(columns), pos)).alias(
                "matched_columns"
            )
        )
    )
