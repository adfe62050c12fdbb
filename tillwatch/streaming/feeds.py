"""Streaming jobs for the cash and stock feeds. Feed files must be delivered atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, struct, when

from tillwatch.fleet import (
    CASH_CONTAINERS,
    FILE_ORDER,
    READING_KEY,
    SERIES_KEY,
    STATION_ALIASES,
    STOCK_CONTAINERS,
    names,
)
from tillwatch.functions.containers import container_constant
from tillwatch.operators.feeds import (
    FEED_KEY,
    FIRST_ROW_AGGS,
    Aliases,
    cash_cells,
    clean_cash,
    clean_stock,
    build_readings_from_pairs,
    union_feeds,
)
from tillwatch.operators.history import filter_dated_readings, new_readings
from tillwatch.operators.levels import unpivot_containers
from tillwatch.operators.rows import dedup_keep_first
from tillwatch.schemas import (
    DATE,
    DOUBLE,
    KEY_COLUMNS,
    LONG,
    STOCK_COLUMNS,
    TEXT,
    schema,
)
from tillwatch.session import checkpoint
from tillwatch.streaming.job import StreamJob, fold_into

ORIGIN_COLUMNS = {"file_name": TEXT, "line_no": LONG}
CASH_COLUMNS = dict.fromkeys(names(CASH_CONTAINERS), DOUBLE)


class HistoryIngest(StreamJob):
    """Appends the first stock reading for each key that is not already in the history."""

    sources = ("stacker_rows",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        history_df: DataFrame,
        aliases: Aliases = STATION_ALIASES,
    ):
        super().__init__(spark, job_dir)
        self.known_keys = history_df.select(*READING_KEY).distinct()
        self.aliases = aliases
        readings_schema = schema(**KEY_COLUMNS, **STOCK_COLUMNS, **ORIGIN_COLUMNS)
        self.readings = self._table("readings", readings_schema, READING_KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        return clean_stock(df, self.aliases)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested_keys_df = self.readings.read(before=batch_id).select(*READING_KEY)
        existing_keys_df = self.known_keys.unionByName(ingested_keys_df)
        self.readings.append(
            new_readings(batch_df, existing_keys_df, FILE_ORDER), batch_id
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class FeedJoin(StreamJob):
    """Joins the cash and stock feeds into readings, regardless of which daily file arrives first.

    A stream-stream outer join would buffer unmatched rows until the watermark passes. This job stores
    each feed's first row per key instead, so a partial reading is visible immediately and completed later.
    """

    sources = ("cash_lines", "stacker_rows")

    def __init__(
        self, spark: SparkSession, job_dir: str, aliases: Aliases = STATION_ALIASES
    ):
        super().__init__(spark, job_dir)
        self.aliases = aliases
        readings_schema = schema(
            file_date=DATE,
            **KEY_COLUMNS,
            cash=schema(**ORIGIN_COLUMNS, **CASH_COLUMNS),
            stock=schema(**ORIGIN_COLUMNS, **STOCK_COLUMNS),
        )
        self.readings = self._table("readings", readings_schema, FEED_KEY)

    def prepare(self, cash_df: DataFrame, stock_df: DataFrame) -> DataFrame:
        return cash_df.withColumn("is_cash", lit(True)).unionByName(
            stock_df.withColumn("is_cash", lit(False)), allowMissingColumns=True
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        cash_df = clean_cash(cash_cells(batch_df.filter("is_cash")), self.aliases)
        stock_df = clean_stock(batch_df.filter("NOT is_cash"), self.aliases)
        combined_df = checkpoint(union_feeds(cash_df, stock_df))
        fold_into(
            self.readings, batch_id, combined_df, FIRST_ROW_AGGS, dated_by="file_date"
        )

    def result(self) -> DataFrame:
        return build_readings_from_pairs(self.readings.read(), FEED_KEY)


class LatestStock(StreamJob):
    """Maintains the latest stock counts for each device. Rows may arrive out of order.

    The state is only one row per device, so it is managed by Spark's built-in streaming aggregation.
    """

    sources = ("stacker_rows",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, job_dir: str, aliases: Aliases = STATION_ALIASES
    ):
        super().__init__(spark, job_dir)
        self.aliases = aliases
        latest_schema = schema(
            device=TEXT,
            station=TEXT,
            reading_date=DATE,
            file_name=TEXT,
            **STOCK_COLUMNS,
            rows_seen=LONG,
        )
        self.latest = self._table("latest", latest_schema, ["device"])

    def prepare(self, df: DataFrame) -> DataFrame:
        latest_reading = F.max(
            struct("reading_date", *FILE_ORDER, "station", *STOCK_COLUMNS)
        )
        return (
            filter_dated_readings(clean_stock(df, self.aliases))
            .groupBy("device")
            .agg(latest_reading.alias("newest"), count("*").alias("rows_seen"))
            .select("device", "newest.*", "rows_seen")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is computed, so materialize it even if the upsert is a replay.
        self.latest.upsert(checkpoint(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class LowStockAlerts(StreamJob):
    """Emits ``low`` when a stock slot falls below its reserve and ``restocked`` when it recovers.

    Files must arrive in name order. A level is accepted only if it is within capacity and dated later
    than all previously accepted readings for the slot.
    """

    sources = ("stacker_rows",)

    def __init__(
        self, spark: SparkSession, job_dir: str, aliases: Aliases = STATION_ALIASES
    ):
        super().__init__(spark, job_dir)
        self.aliases = aliases
        key_fields = {"device": TEXT, "container": TEXT, "reading_date": DATE}
        self.slots = self._table(
            "slots", schema(**key_fields, level=DOUBLE), SERIES_KEY
        )
        alert_schema = schema(**key_fields, alert=TEXT, station=TEXT, level=DOUBLE)
        self.alerts = self._table("alerts", alert_schema, list(key_fields))

    def prepare(self, df: DataFrame) -> DataFrame:
        readings_df = filter_dated_readings(clean_stock(df, self.aliases))
        id_cols = [*READING_KEY, *FILE_ORDER]
        levels_df = unpivot_containers(readings_df, STOCK_CONTAINERS, id_cols)
        return levels_df.withColumnRenamed("level_raw", "level").filter(
            "level <= capacity"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only the first value per date can be accepted, so deduplicating bounds each slot's window by the date count.
        deduped_df = dedup_keep_first(
            batch_df, [*SERIES_KEY, "reading_date"], FILE_ORDER
        )
        # A slot's stored state has a null file name, so it sorts first.
        slot_window = Window.partitionBy(*SERIES_KEY).orderBy(*FILE_ORDER)
        preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
        is_low = col("level") < container_constant(lambda slot: slot.reserve)
        accepted_df = checkpoint(
            deduped_df.unionByName(
                self.slots.read(before=batch_id), allowMissingColumns=True
            )
            .withColumn("newest_before", F.max("reading_date").over(preceding_window))
            .filter("newest_before IS NULL OR reading_date > newest_before")
            .withColumn("alert", when(is_low, "low").otherwise("restocked"))
            .withColumn(
                "changed", is_low != lag(is_low, default=False).over(slot_window)
            )
            .withColumn("is_last", lead("reading_date").over(slot_window).isNull())
            .filter("file_name IS NOT NULL AND (changed OR is_last)")
        )
        self.alerts.append(accepted_df.filter("changed"), batch_id)
        self.slots.upsert(accepted_df.filter("is_last"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
