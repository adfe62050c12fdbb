"""Predict the probability that a container becomes empty or full within the next few days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, expr, least, lit, log2

from tillwatch.fleet import SERIES_KEY, ContainerKind
from tillwatch.functions.containers import capacity, exhausted_at, is_kind
from tillwatch.operators.groups import OrderedGroups
from tillwatch.operators.series import (
    LevelSeries,
    date_window_expr,
    aggregate_daily_levels,
)
from tillwatch.session import checkpoint

HORIZON_DAYS = 3
LOOKBACK_DAYS = 13

# Fallback daily usage, as a fraction of capacity, for series with no recent usage.
DEFAULT_DAILY_SHARE = 0.04

# Inputs are bucketed into coarse integers, so any number of examples aggregates to a few thousand rows.
INPUTS = ("time_left", "share_left", "visit_due", "is_stock", "is_vault")
FEATURES = (
    *INPUTS,
    "least(time_left, 8)",
    "greatest(time_left, 12)",
    "time_left * visit_due",
    "is_stock * visit_due",
)


def _build_daily_features(changes: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Return one row per series and day with its usage rate, visit flag and minimum upcoming level."""
    is_consecutive_day = "datediff(reading_date, previous_date) = 1"
    is_plausible_usage = (
        f"{is_consecutive_day} AND level_diff < 0 AND level_diff > -capacity / 2"
    )
    daily_aggs = {
        "used": ("max", f"IF({is_plausible_usage}, -level_diff, NULL)"),
        "refilled": ("bool_or", "level_diff > 0"),
    }
    # Every service cadence repeats within two weeks, so refills in this frame predict the next two days.
    prior_cycle_frame = (
        f"RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND {LOOKBACK_DAYS - 1} PRECEDING"
    )
    window_exprs = {
        # Only the first row of a date can follow the previous day, so this is a per-day average.
        "rate": date_window_expr("avg(used)", f"RANGE {LOOKBACK_DAYS} PRECEDING"),
        "visit_due": f"int({date_window_expr('bool_or(refilled)', prior_cycle_frame)} IS TRUE)",
        "lowest_ahead": date_window_expr(
            "min(level)", f"RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING"
        ),
    }
    return aggregate_daily_levels(changes, groups, daily_aggs, window_exprs)


def build_risk_examples(series: LevelSeries, after: Column | None = None) -> DataFrame:
    """Build the model inputs and ``ran_out`` label for each series and non-exhausted day.

    ``ran_out`` is null if the series has no reading within the horizon. To avoid data leakage,
    the inputs don't use the outlier masks, which depend on later readings. If ``after`` is
    given, only the days after that date are computed.
    """

    def build_features(changes: DataFrame, groups: OrderedGroups) -> DataFrame:
        if after is None:
            return _build_daily_features(changes, groups)
        recent_changes = changes.filter(
            col("reading_date") > date_sub(after, LOOKBACK_DAYS)
        )
        return _build_daily_features(recent_changes, groups).filter(
            col("reading_date") > after
        )

    containers = series.containers
    usable_level = col("level") - exhausted_at(containers)
    days_left = usable_level / coalesce(
        "rate", DEFAULT_DAILY_SHARE * capacity(containers)
    )
    return (
        series.apply(build_features)
        .filter(usable_level > 0)
        .select(
            *SERIES_KEY,
            "reading_date",
            (col("lowest_ahead") <= exhausted_at(containers)).alias("ran_out"),
            least(4 * log2(1 + days_left), lit(24.0)).cast("int").alias("time_left"),
            (10 * usable_level / capacity(containers)).cast("int").alias("share_left"),
            "visit_due",
            is_kind(ContainerKind.STOCK, containers).cast("int").alias("is_stock"),
            is_kind(ContainerKind.VAULT, containers).cast("int").alias("is_vault"),
        )
    )


def _feature_vector() -> Column:
    return array_to_vector(expr(f"CAST(array({', '.join(FEATURES)}) AS array<double>)"))


def fit_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled examples.

    The examples are scanned once and aggregated by inputs and label; the counts become weights.
    """
    counts = examples.filter("ran_out IS NOT NULL").groupBy(*INPUTS, "ran_out").count()
    # Add one neutral example per class so the fit is defined even if a class never occurs.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0 AS {name}" for name in INPUTS), "id = 1 AS ran_out", "1L AS count"
    )
    training_df = checkpoint(counts.unionByName(prior)).select(
        _feature_vector().alias("features"),
        col("ran_out").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
        training_df
    )


def score_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace the input columns with ``risk``, the predicted stockout probability."""
    scored_df = model.transform(examples.withColumn("features", _feature_vector()))
    risk = vector_to_array(col("probability"))[1]
    return scored_df.select(*examples.columns, risk.alias("risk")).drop(*INPUTS)
