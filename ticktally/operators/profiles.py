"""Per-series activity profiles and their k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    transform,
    try_element_at,
    unix_seconds,
    zeroifnull,
)

from ticktally.functions.clock import window_start
from ticktally.sources.storage import materialize

SEED = 1


def build_activity_profiles(
    samples_df: DataFrame, window_seconds: int, min_samples: int
) -> tuple[DataFrame, list[int]]:
    """Return ``samples`` and ``profile`` for each series with at least ``min_samples`` samples.

    A profile holds the fraction of the series' samples in each window. Also returns the window
    start, in epoch seconds, for each profile index. That list grows only with the time range.
    """
    start = unix_seconds(window_start("ts", window_seconds)).alias("start")
    active_series_df = materialize(
        samples_df.groupBy("series_id", start)
        .count()
        .groupBy("series_id")
        .agg(
            F.sum("count").alias("samples"),
            expr("map_from_entries(collect_list(struct(start, count))) as counts"),
        )
        .filter(col("samples") >= min_samples)
    )
    windows_df = active_series_df.select(explode(map_keys("counts"))).distinct()
    starts = sorted(row[0] for row in windows_df.collect())
    fractions = transform(
        lit(starts).cast("array<long>"),
        lambda start: zeroifnull(try_element_at("counts", start)) / col("samples"),
    )
    return (
        active_series_df.select("series_id", "samples", fractions.alias("profile")),
        starts,
    )


def assign_clusters(profiles_df: DataFrame, k: int) -> DataFrame:
    """Add each profile's k-means cluster as ``cluster_no``. Requires at least one profile."""
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=k, seed=SEED, maxIter=50, solver="row", predictionCol="cluster_no"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def mean_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's ``series`` count and its centroid, ``mean_profile``."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("series"), centroid.alias("mean_profile")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add the Euclidean ``distance`` from each profile to its cluster's centroid."""
    squares = "zip_with(profile, mean_profile, (share, mean) -> (share - mean) * (share - mean))"
    distance = expr(
        f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square))"
    )
    joined_df = clustered_df.join(
        centroids_df.select("cluster_no", "mean_profile"), "cluster_no"
    )
    return joined_df.withColumn("distance", distance).drop("mean_profile")
