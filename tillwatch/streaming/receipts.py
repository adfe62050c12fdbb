"""Streaming counts of receipt-printer errors from overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from tillwatch.operators.history import build_date_filter
from tillwatch.operators.receipts import filter_valid_events
from tillwatch.operators.rows import join_null_safe
from tillwatch.schemas import DATE, LONG, TEXT, TIME, schema
from tillwatch.streaming.job import StreamJob

EVENT = schema(
    station=TEXT, device=TEXT, occurred_at=TIME, description=TEXT, event_date=DATE
)
COUNT = schema(
    station=TEXT, hour_start=TIME, event_count=LONG, devices=LONG, event_date=DATE
)


class ReceiptErrorCounts(StreamJob):
    """Maintains exact distinct counts of events and devices per station and clock hour.

    Rows may arrive in any order. Each batch appends its new events and recomputes counts for its dates.
    """

    sources = ("receipt_events",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.events = self._table("events", EVENT, EVENT.names)
        self.counts = self._table("counts", COUNT, ["station", "hour_start"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_valid_events(df).withColumn(
            "event_date", col("occurred_at").cast("date")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_batch_date = build_date_filter(batch, "event_date")
        history = self.events.read(before=batch_id).filter(is_batch_date)
        self.events.append(
            join_null_safe(batch.distinct(), history, EVENT.names, "anti"), batch_id
        )
        # Avoid date_trunc, which would convert through the session time zone.
        hour_start = (
            "timestampadd(HOUR, hour(occurred_at), CAST(event_date AS timestamp_ntz))"
        )
        counts = (
            history.unionByName(self.events.written_by(batch_id))
            .groupBy("station", expr(hour_start).alias("hour_start"), "event_date")
            .agg(
                count("*").alias("event_count"),
                count_distinct("device").alias("devices"),
            )
        )
        self.counts.upsert(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("event_date")
