"""Inputs backed by the history store that pipeline runs maintain, so every job sees all merged days."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.fleet import Container
from tillwatch.operators import feeds
from tillwatch.operators.series import LevelSeries
from tillwatch.schemas import INPUT_TABLES
from tillwatch.sinks.history_store import HistoryStore
from tillwatch.sources.inputs import Inputs


class StoreInputs(Inputs):
    """Wraps ``delivered``, reading ``level_history`` from the store.

    The store's station renames are applied to dimensions and feeds. Series jobs use the store's
    buckets to avoid shuffling the history.
    """

    def __init__(self, delivered: Inputs, store: HistoryStore):
        if not store.loads():
            raise FileNotFoundError(f"no history has been stored in {store.path}")
        super().__init__(delivered.spark, delivered.folder, delivered.settings)
        self.delivered, self.store = delivered, store

    def series(
        self, containers: Sequence[Container], burn_rate_days: int
    ) -> LevelSeries:
        return self.store.series(containers, burn_rate_days)

    def has_merged(self, day: date) -> bool:
        return not self.store.waiting_days(self.feed_files([day]))

    def check(self, names: Iterable[str]) -> None:
        self.delivered.check(set(names) - {"level_history"})

    def current(self, name: str) -> DataFrame:
        is_export = "modified_at" in INPUT_TABLES[name].names
        return self.delivered.current(name) if is_export else self.table(name)

    def _read(self, name: str) -> DataFrame:
        columns = INPUT_TABLES[name].names
        if name == "level_history":
            return (
                self.store.ranked()
                .withColumn("service_day", lit(None).cast("string"))
                .select(*columns)
            )
        df = self.delivered.table(name)
        return self.store.renamed(df).select(*columns) if "station" in columns else df

    def raw_cash(self, days: Sequence[date] | None = None) -> DataFrame:
        return self.delivered.raw_cash(days)

    def raw_stock(self, days: Sequence[date] | None = None) -> DataFrame:
        return self.delivered.raw_stock(days)

    def aliases(self) -> feeds.Aliases:
        """Return a single mapping that applies the source aliases, then the store's renames."""
        aliases_df = self.store.renamed(self.delivered.alias_table()).select(
            "alias_name", "station"
        )
        renames_df = self.store.station_renames.read().toDF("alias_name", "station")
        return aliases_df.union(renames_df.join(aliases_df, "alias_name", "anti"))

    def _feed_file_names(self, days: Sequence[date] | None) -> DataFrame:
        return self.delivered.feed_files(days).select("file_name")
