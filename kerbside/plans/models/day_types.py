"""Cluster days by their normalized hourly traffic profile, independent of total volume."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    transform,
    when,
    zip_with,
)

from kerbside.model import CARS
from kerbside.session import run_concurrently
from kerbside.workspace import materialize

_HOURS_OF_DAY = range(24)

# Below this squared distance, a profile differs from its centroid only by floating-point error.
_PROFILE_TOLERANCE = 1e-24


@dataclass(frozen=True)
class DayClusters:
    """Per-day `cluster` assignments and squared distances, plus cluster centroids (`mean_profile`)."""

    days: DataFrame
    clusters: DataFrame


def build_day_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute total cars and hourly shares (`profile`) for each site and day with all 24 hourly counts.

    Days with a total of zero are excluded.
    """
    hour_start = col("hour_start")
    daily_total = col("day_cars")
    hourly_counts = [
        F.max(when(col("hour") == hour, col(CARS))) for hour in _HOURS_OF_DAY
    ]
    daily_df = (
        hourly_df.withColumn("hour", F.hour(hour_start))
        .groupBy("site_id", hour_start.cast("date").alias("day"))
        .agg(
            count(CARS).alias("hours"),
            F.sum(CARS).alias("day_cars"),
            array(*hourly_counts).alias("cars"),
        )
        .where((col("hours") == len(_HOURS_OF_DAY)) & (daily_total > 0))
    )
    return daily_df.select(
        "site_id",
        "day",
        daily_total,
        transform("cars", lambda n: n / daily_total).alias("profile"),
    )


def cluster_days(
    hourly_df: DataFrame, num_clusters: int = 4, num_restarts: int = 4
) -> DayClusters:
    """Cluster day profiles with k-means, keeping the lowest-cost model across several seeds.

    Returns fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    profiles_df = materialize(build_day_profiles(hourly_df))
    if profiles_df.isEmpty():
        return _compute_cluster_stats(profiles_df.withColumn("cluster", lit(0)))
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    # Unlike the default solver, the row solver handles having fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-5, solver="row")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        hourly_df.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments_df = best_model.transform(features_df).withColumnRenamed(
        "prediction", "cluster"
    )
    return fill_empty_clusters(assignments_df, num_clusters)


def fill_empty_clusters(assignments_df: DataFrame, num_clusters: int) -> DayClusters:
    """Fill each empty cluster by reassigning the profile farthest from its current centroid."""
    while True:
        clustering = _compute_cluster_stats(assignments_df)
        empty_clusters = set(range(num_clusters)) - {
            row.cluster for row in clustering.clusters.take(num_clusters)
        }
        farthest_day = (
            clustering.days.orderBy(desc("squared_distance"), "profile").first()
            if empty_clusters
            else None
        )
        if farthest_day is None or farthest_day.squared_distance < _PROFILE_TOLERANCE:
            return clustering
        new_cluster = when(
            col("profile") == lit(farthest_day.profile), min(empty_clusters)
        )
        assignments_df = assignments_df.withColumn(
            "cluster", new_cluster.otherwise(col("cluster"))
        )


def _compute_cluster_stats(assignments_df: DataFrame) -> DayClusters:
    centroid = array(*[avg(col("profile")[hour]) for hour in _HOURS_OF_DAY])
    centroids_df = materialize(
        assignments_df.groupBy("cluster").agg(
            count("*").alias("days"), centroid.alias("mean_profile")
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one row per cluster.
    distances_df = assignments_df.join(broadcast(centroids_df), "cluster").select(
        "site_id",
        "day",
        "day_cars",
        "profile",
        "cluster",
        squared_distance.alias("squared_distance"),
    )
    return DayClusters(distances_df, centroids_df)
