"""Forecast each container's daily usage from its recent rate and its device's weekly seasonality."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from tillwatch.filesystem import literal_path
from tillwatch.fleet import SERIES_KEY
from tillwatch.functions.containers import capacity, exhausted_at, is_finite
from tillwatch.functions.dates import iso_weekday
from tillwatch.operators.rows import broadcast_if_small, named_sql
from tillwatch.session import checkpoint, run_concurrently

# Half-life of the exponential decay that weights observations in a series' rate.
HALF_LIFE_DAYS = 10

# Days that end exhausted understate demand, so down-weight them; they matter only if there is no other data.
EXHAUSTED_DAY_WEIGHT = 0.02

# Shrinks weekday factors towards 1, like observing this fraction of capacity used at the baseline rate.
SEASONALITY_PRIOR = 0.05


@dataclass(frozen=True)
class UsageModel:
    """Models usage as a series' ``rate`` multiplied by its device's weekday ``factor``.

    Unseen series fall back to the fleet-wide ``typical`` usage for the container and weekday. The
    parameters scale with the fleet, so they are DataFrames, fitted by aggregation and applied by joins.
    """

    rates: DataFrame
    rhythms: DataFrame
    typical: DataFrame

    @classmethod
    def fit(cls, observations: DataFrame, as_of: Column) -> UsageModel:
        """Fit the model on the ``daily_use`` rows dated on or before ``as_of``."""
        weighted_sums = {
            "days": "sum(trust)",
            "use": "sum(trust * used)",
            "recent_days": f"sum(trust * pow(0.5, age / {HALF_LIFE_DAYS}))",
            "recent_use": f"sum(trust * pow(0.5, age / {HALF_LIFE_DAYS}) * used)",
        }
        weight = when(col("level") <= exhausted_at(), EXHAUSTED_DAY_WEIGHT).otherwise(
            1.0
        )
        weekday_totals = (
            observations.withColumns(
                {"age": datediff(as_of, "reading_date"), "trust": weight}
            )
            .filter("age >= 0")
            .groupBy(*SERIES_KEY, iso_weekday("reading_date").alias("weekday"))
            .agg(*named_sql(weighted_sums))
        )
        series_window = Window.partitionBy(*SERIES_KEY)
        device_weekday_window = Window.partitionBy("device", "weekday")
        baseline_usage = (
            col("days")
            * F.sum("use").over(series_window)
            / F.sum("days").over(series_window)
        )
        observed, expected = (
            SEASONALITY_PRIOR
            + F.sum(col(name) / capacity()).over(device_weekday_window)
            for name in ("use", "normal_use")
        )
        stats = checkpoint(
            weekday_totals.withColumn("normal_use", baseline_usage).withColumn(
                "factor", observed / expected
            )
        )
        rate_sql = "try_divide(sum(recent_use), sum(recent_days * factor)) AS rate"
        return cls(
            stats.groupBy(*SERIES_KEY).agg(expr(rate_sql)),
            stats.groupBy("device", "weekday").agg(F.max("factor").alias("factor")),
            stats.groupBy("container", "weekday").agg(
                expr("sum(use) / sum(days) AS typical")
            ),
        )

    def save(self, path: str) -> None:
        """Write the parameter tables under ``path``, which must not already contain a model."""
        write_tasks = [
            partial(getattr(self, field.name).write.parquet, f"{path}/{field.name}")
            for field in fields(self)
        ]
        run_concurrently(self.rates.sparkSession, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UsageModel:
        return cls(
            *(
                spark.read.parquet(f"{literal_path(path)}/{field.name}")
                for field in fields(cls)
            )
        )

    def predict(self, days: DataFrame) -> DataFrame:
        """Add ``predicted`` usage to rows with ``device``, ``container`` and ``reading_date``."""
        series_estimate = col("rate") * coalesce("factor", lit(1.0))
        estimates = (
            when(is_finite(estimate), estimate)
            for estimate in (series_estimate, col("typical"))
        )
        return (
            days.withColumn("weekday", iso_weekday("reading_date"))
            .join(self.rates, list(SERIES_KEY), "left")
            .join(self.rhythms, ["device", "weekday"], "left")
            .join(broadcast_if_small(self.typical), ["container", "weekday"], "left")
            .select(*days.columns, coalesce(*estimates, lit(0.0)).alias("predicted"))
        )
