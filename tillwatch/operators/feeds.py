"""Parse the daily cash and stock feeds and combine them into readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, transform

from tillwatch.fleet import (
    CASH_CONTAINERS,
    CASH_FILES,
    COUNTED_DENOMINATIONS,
    FILE_ORDER,
    READING_KEY,
    STACKER_FILES,
    STATION_ALIASES,
    STOCK_CONTAINERS,
    Container,
    names,
)
from tillwatch.functions.dates import date_from_filename, parse_us_date
from tillwatch.functions.text import (
    note_count,
    parse_count,
    parse_number,
    recode_values,
)
from tillwatch.operators.layouts import CASH_LAYOUT, read_layout
from tillwatch.operators.rows import named_sql, with_sql
from tillwatch.schemas import STOCK_CELLS

Aliases = DataFrame | Mapping[str, str]

FEED_KEY = ("file_date", *READING_KEY)
FIRST_ROW_AGGS = {"cash": "min(cash)", "stock": "min(stock)"}
LAST_ROW_AGGS = {"cash": "max(cash)", "stock": "max(stock)"}

# Cell values that identify the two cash header rows when they are repeated in the data.
HEADER_SENTINELS = {"station": "Station Name", "nickle": "5c"}


def drop_header_rows(
    df: DataFrame, sentinels: Mapping[str, str] = HEADER_SENTINELS
) -> DataFrame:
    """Drop rows in which a column equals its header text. Null or empty cells never match."""
    for column, header_text in sentinels.items():
        df = df.filter(~col(column).eqNullSafe(header_text))
    return df


def standardise_stations(
    df: DataFrame, aliases: Aliases = STATION_ALIASES
) -> DataFrame:
    """Standardise station names using a mapping or a lookup table (``alias_name``, ``station``)."""
    if isinstance(aliases, Mapping):
        return df.withColumn("station", recode_values("station", aliases))
    lookup_df = aliases.selectExpr("alias_name AS station", "station AS _standard")
    return (
        df.join(lookup_df, "station", "left")
        .withColumn("station", coalesce("_standard", "station"))
        .select(*df.columns)
    )


def cash_cells(lines: DataFrame) -> DataFrame:
    """Parse the data lines of validly named cash files into string columns and add the file date."""
    file_date = date_from_filename("file_name", CASH_FILES)
    cells = read_layout(
        lines.filter(file_date.isNotNull()), CASH_LAYOUT, skip_incomplete=True
    )
    return drop_header_rows(cells).select(
        *FILE_ORDER, file_date.alias("file_date"), *CASH_LAYOUT.columns
    )


def parse_cash_amounts(cells: DataFrame) -> DataFrame:
    """Parse the numeric columns of ``cash_cells``, dropping rows with no count for the first hopper."""
    numeric_cols = [name for name in CASH_LAYOUT.columns if name not in READING_KEY]
    # A single array transform keeps the generated code small enough for the JVM to compile.
    return (
        cells.filter(parse_number("nickle").isNotNull())
        .withColumn("numbers", transform(array(*numeric_cols), parse_number))
        .transform(
            with_sql, {name: f"numbers[{i}]" for i, name in enumerate(numeric_cols)}
        )
        .drop("numbers")
    )


def bills(denomination: int) -> Column:
    """Return the note count column for ``denomination`` in the output of ``parse_cash_amounts``."""
    return col(f"bills_{denomination}")


def clean_cash(
    cells: DataFrame,
    aliases: Aliases = STATION_ALIASES,
    denominations: Sequence[int] = COUNTED_DENOMINATIONS,
) -> DataFrame:
    """Return typed cash readings, dated by file, with note counts summed over ``denominations``."""
    typed_df = (
        parse_cash_amounts(cells)
        .withColumn("notes", note_count(map(bills, denominations)))
        .withColumnRenamed("file_date", "reading_date")
        .select(*FILE_ORDER, *READING_KEY, *names(CASH_CONTAINERS))
    )
    return standardise_stations(typed_df, aliases)


def clean_stock(raw_df: DataFrame, aliases: Aliases = STATION_ALIASES) -> DataFrame:
    """Return typed stock readings from validly named files, dated by the device's last sync."""
    typed_df = raw_df.select(
        *FILE_ORDER,
        date_from_filename("file_name", STACKER_FILES).alias("file_date"),
        col("locality").alias("station"),
        parse_us_date("synchronization").alias("reading_date"),
        col("dev_id").alias("device"),
        *(
            parse_count(source_col).alias(name)
            for name, source_col in STOCK_CELLS.items()
        ),
    )
    return standardise_stations(typed_df.filter("file_date IS NOT NULL"), aliases)


def union_feeds(cash: DataFrame, stock: DataFrame) -> DataFrame:
    """Union both typed feeds as ``FEED_KEY`` plus a struct per feed that sorts in file order."""

    def build_struct_sql(containers: Sequence[Container]) -> str:
        return f"struct({', '.join([*FILE_ORDER, *names(containers)])})"

    cash = cash.withColumn("file_date", col("reading_date"))
    return stock.selectExpr(
        *FEED_KEY, f"{build_struct_sql(STOCK_CONTAINERS)} AS stock"
    ).unionByName(
        cash.selectExpr(*FEED_KEY, f"{build_struct_sql(CASH_CONTAINERS)} AS cash"),
        allowMissingColumns=True,
    )


def build_readings_from_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten each key's ``stock`` and ``cash`` structs into a reading, dropping cash-only keys."""
    return (
        pairs.filter("stock IS NOT NULL")
        .select(*keys, "cash.*", "stock.*")
        .drop(*FILE_ORDER)
    )


def join_feeds(cash: DataFrame, stock: DataFrame) -> DataFrame:
    """Return one reading per file date and stock feed key, using the first row from each feed.

    Cash rows are dated by their file, so a device whose last sync is older gets null cash values.
    A single aggregation replaces two deduplications and an outer join, so duplicates can't fan out.
    """
    pairs = union_feeds(cash, stock).groupBy(*FEED_KEY).agg(*named_sql(FIRST_ROW_AGGS))
    return build_readings_from_pairs(pairs, FEED_KEY)


def get_latest_feed_readings(cash: DataFrame, stock: DataFrame) -> DataFrame:
    """Return one reading per stock feed key, using each feed's last row across all file dates."""
    pairs = (
        union_feeds(cash, stock).groupBy(*READING_KEY).agg(*named_sql(LAST_ROW_AGGS))
    )
    return build_readings_from_pairs(pairs, READING_KEY)
