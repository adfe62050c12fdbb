"""Weekly aggregates of readings, which arrive in ``row_id`` order; the first row per key is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, year

from tillwatch.fleet import READING_KEY, STOCK_CONTAINERS
from tillwatch.functions.containers import container_constant
from tillwatch.functions.dates import week_of_year, week_start
from tillwatch.operators.history import (
    build_date_filter,
    first_readings_by_date,
    new_readings,
    prune_to_batch_dates,
)
from tillwatch.operators.levels import container_levels
from tillwatch.schemas import (
    DATE,
    DOUBLE,
    KEY_COLUMNS,
    LONG,
    STOCK_COLUMNS,
    TEXT,
    schema,
)
from tillwatch.streaming.job import StreamJob, fold_into


class WeeklyStockLevels(StreamJob):
    """Maintains the mean level, minimum level and low-stock count per station, container and week."""

    sources = ("level_history",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.readings = self._table(
            "readings", schema(**KEY_COLUMNS, **STOCK_COLUMNS), READING_KEY
        )
        key_fields = {"station": TEXT, "container": TEXT, "week_start": DATE}
        weekly_schema = schema(
            **key_fields,
            readings=LONG,
            low_readings=LONG,
            total=DOUBLE,
            min_level=DOUBLE,
        )
        self.weeks = self._table("weeks", weekly_schema, list(key_fields))

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter("reading_date IS NOT NULL").select(
            "row_id", *self.readings.schema.names
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        history = self.readings.read(before=batch_id)
        is_stored_date = build_date_filter(prune_to_batch_dates(history, batch))
        late_readings = new_readings(batch.filter(is_stored_date), history, ["row_id"])
        self.readings.append(
            late_readings.unionByName(
                first_readings_by_date(batch.filter(~is_stored_date))
            ),
            batch_id,
        )
        is_low = col("level") < container_constant(
            lambda container: container.reserve, STOCK_CONTAINERS
        )
        levels = container_levels(
            self.readings.written_by(batch_id), STOCK_CONTAINERS
        ).select(
            "station",
            "container",
            week_start("reading_date").alias("week_start"),
            lit(1).cast("long").alias("readings"),
            is_low.cast("long").alias("low_readings"),
            col("level").alias("total"),
            col("level").alias("min_level"),
        )
        sum_exprs = {
            name: f"sum({name})" for name in ("readings", "low_readings", "total")
        }
        agg_exprs = {**sum_exprs, "min_level": "min(min_level)"}
        fold_into(self.weeks, batch_id, levels, agg_exprs, dated_by="week_start")

    def result(self) -> DataFrame:
        return self.weeks.read().select(
            "station",
            "container",
            year("week_start").alias("year"),
            week_of_year("week_start").alias("week_num"),
            "readings",
            "low_readings",
            expr("total / readings AS mean_level"),
            "min_level",
        )
