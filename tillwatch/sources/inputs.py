"""The nine job inputs, read from a folder of Parquet tables or raw files."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.filesystem import list_files, literal_path
from tillwatch.fleet import (
    CASH_FILES,
    STACKER_FILES,
    STANDARD_SETTINGS,
    STATION_ALIASES,
    Container,
    FleetSettings,
)
from tillwatch.functions.dates import date_from_filename, period_labels
from tillwatch.operators import feeds
from tillwatch.operators.layouts import LIST_LAYOUTS
from tillwatch.operators.rows import cast_columns, require_columns
from tillwatch.operators.series import LevelSeries
from tillwatch.schemas import INPUT_TABLES
from tillwatch.session import literal_table, run_concurrently
from tillwatch.sources import folders


class Inputs(ABC):
    """The inputs under one folder, and the settings that jobs use to process them.

    ``days`` selects feed files by date; None selects all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FleetSettings = STANDARD_SETTINGS,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named input with its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def current(self, name: str) -> DataFrame:
        """Like ``table``, but may omit superseded exports."""
        return self.table(name)

    def check(self, names: Iterable[str]) -> None:
        """Open the named inputs to fail fast on missing columns."""
        run_concurrently(self.spark, (partial(self.current, name) for name in names))

    def series(
        self, containers: Sequence[Container], burn_rate_days: int
    ) -> LevelSeries:
        """Return the level series from the history, excluding pending feed files."""
        return LevelSeries(
            self.table("level_history"), containers, burn_rate_days=burn_rate_days
        )

    def has_merged(self, day: date) -> bool:
        """Return whether all feed files for ``day`` are known to be merged into the history."""
        return False

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read one input and validate its columns."""

    @abstractmethod
    def raw_cash(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the raw lines of the cash files."""

    @abstractmethod
    def raw_stock(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the raw rows of the stock files."""

    @abstractmethod
    def aliases(self) -> feeds.Aliases:
        """Return the mapping from station aliases to canonical names."""

    @abstractmethod
    def _feed_file_names(self, days: Sequence[date] | None) -> DataFrame:
        """Return cash and stock ``file_name`` values, which may include duplicates and invalid names."""

    def feed_files(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the ``file_name`` and ``file_date`` of each cash and stock file with a valid name."""
        date_exprs = (
            date_from_filename("file_name", prefix)
            for prefix in (CASH_FILES, STACKER_FILES)
        )
        files_df = self._feed_file_names(days).distinct()
        return files_df.withColumn("file_date", coalesce(*date_exprs)).dropna()

    def alias_table(self) -> DataFrame:
        """Return the aliases as a DataFrame, converting the built-in mapping if needed."""
        aliases = self.aliases()
        if isinstance(aliases, DataFrame):
            return aliases
        return literal_table(
            self.spark, aliases.items(), "alias_name string, station string"
        )

    def cash(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the cleaned, typed rows of the cash feed."""
        return feeds.clean_cash(feeds.cash_cells(self.raw_cash(days)), self.aliases())

    def stock(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the cleaned, typed rows of the stock feed."""
        return feeds.clean_stock(self.raw_stock(days), self.aliases())

    def feed_readings(self, days: Sequence[date] | None = None) -> DataFrame:
        """Join the cash and stock feeds into one reading per file date and key."""
        return feeds.join_feeds(self.cash(days), self.stock(days))


class TableInputs(Inputs):
    """Inputs that have been landed as one Parquet table each, named ``<input>.parquet``."""

    def _read(self, name: str) -> DataFrame:
        """Read a Parquet table, checking for missing columns that would otherwise silently read as null."""
        expected_schema = INPUT_TABLES[name]
        path = literal_path(f"{self.folder}/{name}.parquet")
        df = self.spark.read.parquet(path)
        require_columns(df.columns, expected_schema.names, f"table {name}")
        if any(
            df.schema[field.name].dataType != field.dataType
            for field in expected_schema
        ):
            return cast_columns(df, expected_schema)
        return self.spark.read.schema(expected_schema).parquet(path)

    def _of_days(
        self, name: str, prefix: str, days: Sequence[date] | None
    ) -> DataFrame:
        if days is None:
            return self.table(name)
        # Prefix predicates are pushed down to the Parquet scan, unlike comparisons of parsed dates.
        predicates = (
            col("file_name").startswith(f"{prefix}.{period_labels(d).stamp}")
            for d in days
        )
        return self.table(name).filter(reduce(operator.or_, predicates, lit(False)))

    def raw_cash(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._of_days("cash_lines", CASH_FILES, days)

    def raw_stock(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._of_days("stacker_rows", STACKER_FILES, days)

    def aliases(self) -> feeds.Aliases:
        return self.table("station_aliases")

    def _feed_file_names(self, days: Sequence[date] | None) -> DataFrame:
        cash_df, stock_df = (
            read_raw(days).select("file_name")
            for read_raw in (self.raw_cash, self.raw_stock)
        )
        return cash_df.union(stock_df)


class FileInputs(Inputs):
    """Inputs read from the CSV files delivered by source systems and planners.

    The folder contains ``inbox/`` with the cash and stock files, ``receipts/`` and ``work_orders/``
    with the exports, ``level_history.csv``, and one ``<name>.csv`` per manually maintained dimension.
    The built-in aliases are used if ``station_aliases.csv`` is missing.
    """

    @cached_property
    def _newest_receipts(self) -> DataFrame:
        return folders.scan_receipt_export(self.spark, f"{self.folder}/receipts")

    @cached_property
    def _newest_orders(self) -> DataFrame:
        return folders.scan_work_orders(self.spark, f"{self.folder}/work_orders")

    def current(self, name: str) -> DataFrame:
        if name == "receipt_events":
            return self._newest_receipts
        return self._newest_orders if name == "work_orders" else self.table(name)

    def check(self, names: Iterable[str]) -> None:
        # Feed file headers are validated when each day is read.
        super().check(set(names) - {"cash_lines", "stacker_rows", "station_aliases"})

    def _read(self, name: str) -> DataFrame:
        spark, folder = self.spark, self.folder
        if name == "cash_lines":
            return self.raw_cash()
        if name == "stacker_rows":
            return self.raw_stock()
        if name == "receipt_events":
            return folders.scan_receipt_export(
                spark, f"{folder}/receipts", newest_only=False
            )
        if name == "work_orders":
            return folders.scan_work_orders(
                spark, f"{folder}/work_orders", newest_only=False
            )
        if name == "level_history":
            return folders.scan_history(spark, f"{folder}/{name}.csv")
        return folders.scan_dimension(spark, folder, f"{name}.csv", LIST_LAYOUTS[name])

    def raw_cash(self, days: Sequence[date] | None = None) -> DataFrame:
        return folders.scan_cash_files(self.spark, f"{self.folder}/inbox", days)

    def raw_stock(self, days: Sequence[date] | None = None) -> DataFrame:
        return folders.scan_stacker_files(self.spark, f"{self.folder}/inbox", days)

    def aliases(self) -> feeds.Aliases:
        alias_files = list_files(self.spark, self.folder, "station_aliases.csv")
        return self.table("station_aliases") if alias_files else STATION_ALIASES

    def _feed_file_names(self, days: Sequence[date] | None) -> DataFrame:
        files = folders.dated_files(
            self.spark, f"{self.folder}/inbox", [CASH_FILES, STACKER_FILES], days
        )
        return files.listing().select("file_name")


# A job's source: an Inputs instance, or the path to a folder of Parquet tables (uses the standard settings).
Source = Inputs | str


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else TableInputs(spark, source)


def get_settings(source: Source) -> FleetSettings:
    return source.settings if isinstance(source, Inputs) else STANDARD_SETTINGS


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named input from ``source`` with its declared schema."""
    return open_inputs(spark, source).table(name)
