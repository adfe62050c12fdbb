"""Text classifier that predicts symptom codes from work order descriptions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tillwatch.operators.rows import latest_file_name
from tillwatch.operators.work_orders import filter_work_order_exports

ORDER_KEY = ("device_id", "short_description", "detailed_description")

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**14


def deduplicate_orders(work_orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the minimum symptom code and flagging open orders as ``held_out``."""
    exports = filter_work_order_exports(work_orders)
    return (
        exports.withColumn("held_out", col("file_name") == latest_file_name(exports))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("symptom_code").alias("symptom_code"),
            bool_or("held_out").alias("held_out"),
        )
    )


def _with_terms(orders: DataFrame) -> DataFrame:
    """Tokenise both descriptions in full into a ``terms`` column.

    Tokens are prefixed with their section because the summary and opening sentence describe the
    actual fault, while later sentences often mention other faults.
    """
    sections = {
        "summary": "short_description",
        "opening": "substring_index(detailed_description, '.', 1)",
        "detail": "detailed_description",
    }
    tokens_template = (
        r"array_distinct(regexp_extract_all(lower(coalesce({}, '')), '\\p{{L}}+', 0))"
    )
    term_exprs = (
        f"transform({tokens_template.format(sections[name])}, w -> '{name}:' || w)"
        for name in sections
    )
    return orders.selectExpr("*", f"concat({', '.join(term_exprs)}) AS terms")


def fit_symptoms(labelled_orders: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes classifier on the descriptions, or return None if there are no labels."""
    label_indexer = StringIndexer(
        inputCol="symptom_code", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled_orders)
    if not label_indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    training_df = hashing_tf.transform(
        _with_terms(label_indexer.transform(labelled_orders))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=label_indexer.labels
    )
    return PipelineModel(
        [hashing_tf, NaiveBayes(smoothing=0.1).fit(training_df), label_decoder]
    )


def predict_symptoms(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Add ``predicted_code``, which is null only when ``model`` is None."""
    if model is None:
        return orders.withColumn("predicted_code", lit(None).cast("string"))
    return model.transform(_with_terms(orders)).select(
        *orders.columns, "predicted_code"
    )
