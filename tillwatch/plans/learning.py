"""Jobs that train a model, save it, and score held-out data with the reloaded model."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from tillwatch.fleet import SERIES_KEY
from tillwatch.models import stockout_risk, symptoms, usage_clusters
from tillwatch.models.usage_forecast import UsageModel
from tillwatch.operators.series import daily_use
from tillwatch.plans.series import level_changes, stored_series
from tillwatch.session import checkpoint, scratch_folder
from tillwatch.sinks.reports import ParquetReport
from tillwatch.sources.inputs import Source, read_table

logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 14


def _new_model_folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return a unique path under ``models`` so that a run never overwrites an existing model."""
    model_dir = f"{output_dir or scratch_folder(spark, 'output')}/models/{label}-{uuid.uuid4().hex}"
    logger.info("saving the model in %s", model_dir)
    return model_dir


def usage_forecast_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted container usage for the last two weeks, training on earlier data."""
    model_dir = _new_model_folder(spark, output_dir, "usage-model")
    series = stored_series(spark, source)
    cutoff = date_sub(series.latest_date, HELD_OUT_DAYS)
    observations = daily_use(series.changes())
    UsageModel.fit(observations, cutoff).save(model_dir)
    held_out = observations.filter(col("reading_date") > cutoff)
    return UsageModel.load(spark, model_dir).predict(
        held_out.select(*SERIES_KEY, "reading_date", "used")
    )


def stockout_risk_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a stockout within three days, for each day of the last two weeks."""
    model_dir = _new_model_folder(spark, output_dir, "risk-model")
    series = stored_series(spark, source)
    cutoff = date_sub(series.latest_date, HELD_OUT_DAYS)
    # Avoid leakage: the label windows of later examples overlap the held-out period.
    in_training_period = col("reading_date") <= date_sub(
        cutoff, stockout_risk.HORIZON_DAYS
    )
    # The coarse-grained features take far less space as Parquet than in a second shuffle or a checkpoint.
    labelled = stockout_risk.build_risk_examples(series).filter("ran_out IS NOT NULL")
    examples = ParquetReport(scratch_folder(spark, "risk-cases")).publish(labelled)
    stockout_risk.fit_risk(examples.filter(in_training_period)).save(model_dir)
    held_out = examples.filter(col("reading_date") > cutoff)
    return stockout_risk.score_risk(LogisticRegressionModel.load(model_dir), held_out)


def device_usage_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group devices into four clusters by weekly usage profile, such as commuter or weekend usage."""
    profiles = usage_clusters.build_weekly_profiles(level_changes(spark, source))
    return usage_clusters.cluster_profiles(profiles)


def symptom_classifier(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train on closed work orders and predict a symptom code for each open or unlabelled one."""
    model_dir = _new_model_folder(spark, output_dir, "symptom-model")
    orders = checkpoint(
        symptoms.deduplicate_orders(read_table(spark, source, "work_orders"))
    )
    needs_prediction = col("held_out") | col("symptom_code").isNull()
    model = symptoms.fit_symptoms(orders.filter(~needs_prediction))
    if model is not None:
        model.save(model_dir)
        model = PipelineModel.load(model_dir)
    return symptoms.predict_symptoms(model, orders.filter(needs_prediction))
