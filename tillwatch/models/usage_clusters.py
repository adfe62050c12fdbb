"""Cluster devices by their weekly usage profile."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, struct, weekday

from tillwatch.functions.containers import capacity, is_finite
from tillwatch.operators.series import daily_use
from tillwatch.session import checkpoint

WEEKDAYS = range(7)

# Centroids have converged when each is within this tolerance of its cluster mean in every dimension.
CONVERGENCE_TOLERANCE = 1e-4

Centres = Sequence[Sequence[float]]


def build_weekly_profiles(changes: DataFrame) -> DataFrame:
    """Return normalised Monday-to-Sunday usage for each device observed on all seven weekdays."""
    means_sql = ", ".join(f"avg(IF(weekday = {day}, share, NULL))" for day in WEEKDAYS)
    return (
        daily_use(changes)
        .withColumns(
            {"weekday": weekday("reading_date"), "share": col("used") / capacity()}
        )
        .groupBy("device")
        .agg(expr(f"array({means_sql}) AS means"))
        .selectExpr("*", "aggregate(means, 0D, (total, mean) -> total + mean) AS total")
        .filter(is_finite("total") & (col("total") > 0))
        .selectExpr("device", "transform(means, mean -> mean / total) AS profile")
    )


def _assign_clusters(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add each profile's nearest ``cluster``, its ``centre`` and the squared ``distance`` to it."""
    distance_sql = " + ".join(
        f"pow(profile[{day}] - centre[{day}], 2)" for day in WEEKDAYS
    )
    candidates_sql = f"transform(centres, (centre, at) -> ({distance_sql} AS distance, at AS cluster))"
    return (
        profiles.withColumn("centres", lit(np.asarray(centroids).tolist()))
        .selectExpr("*", f"array_min({candidates_sql}) AS nearest")
        .selectExpr(
            *profiles.columns, "nearest.*", "centres[nearest.cluster] AS centre"
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add a k-means ``cluster`` and its ``centre`` to each ``profile``.

    MLlib may stop early or leave a cluster empty, so its centroids are refined until each matches
    its cluster mean. An empty cluster is reseeded with the profile farthest from its centroid.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster", "profile AS centre")
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE / 10
    )
    features_df = profiles.select(array_to_vector(col("profile")).alias("features"))
    centroids = kmeans.fit(features_df).clusterCenters()
    while True:
        assigned_df = _assign_clusters(profiles, centroids)
        cluster_stats = (
            assigned_df.groupBy("cluster")
            .agg(
                array(*(avg(col("profile")[day]) for day in WEEKDAYS)).alias("mean"),
                F.max(struct("distance", "profile")).alias("worst"),
                (F.min("profile") != F.max("profile")).alias("divisible"),
            )
            .collect()
        )
        means = [row.mean for row in sorted(cluster_stats)]
        farthest_points = [row.worst for row in cluster_stats if row.divisible]
        if len(means) < n_clusters and farthest_points:
            means.append(max(farthest_points).profile)
        elif (
            len(means) == len(centroids)
            and np.abs(np.subtract(means, centroids)).max() <= CONVERGENCE_TOLERANCE
        ):
            return assigned_df.drop("distance")
        centroids = means
