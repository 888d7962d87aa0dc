"""Machine learning jobs: correlated metric grouping, traffic clustering and incident scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_seconds,
    transform,
    unix_seconds,
)

from ticktally.functions.clock import HOUR, MINUTE, window_start
from ticktally.functions.naming import variable
from ticktally.operators import incidents
from ticktally.operators.components import with_connected_components
from ticktally.operators.correlation import find_correlation_edges
from ticktally.operators.joins import with_group_aggregates
from ticktally.operators.profiles import (
    build_activity_profiles,
    assign_clusters,
    mean_profiles,
    with_centroid_distance,
)
from ticktally.operators.samples import get_valid_samples
from ticktally.sinks.files import write_table
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_table

CURVE_WINDOW = 10 * MINUTE


def correlated_series_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Group correlated counters and meters within each job to find redundant metrics."""
    step = unix_seconds(window_start("ts", CURVE_WINDOW)).alias("step")
    samples = read_table(spark, data_dir, "metric_samples")
    series = read_table(spark, data_dir, "metric_series").filter(
        "type in ('counter', 'meter')"
    )
    points = (
        get_valid_samples(
            samples, series.select("series_id", variable("job_id")).dropna()
        )
        .groupBy("job_id", "series_id", step)
        .agg(F.sum("value").alias("amount"))
    )
    edges = find_correlation_edges(
        points, "job_id", samples.select(step).distinct().count(), threshold
    )
    components = with_connected_components(
        series.select("series_id"), "series_id", edges, "group_id"
    )
    return with_group_aggregates(
        components, ["group_id"], count("*").alias("group_size")
    )


def series_activity_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    clusters: int = 6,
    min_samples: int = 100,
) -> DataFrame:
    """Cluster high-volume series by activity profile and write centroids to ``mean_profiles``."""
    samples = get_valid_samples(read_table(spark, data_dir, "metric_samples"))
    profiles, start_seconds = build_activity_profiles(
        samples, CURVE_WINDOW, min_samples
    )
    if start_seconds:
        clustered = assign_clusters(profiles, clusters)
    else:
        clustered = profiles.withColumn("cluster_no", lit(0))
    window_starts = transform(
        lit(start_seconds).cast("array<long>"), lambda start: timestamp_seconds(start)
    )
    centroids = write_table(
        mean_profiles(clustered).withColumn("window_starts", window_starts),
        f"{resolve_output_dir(spark, output)}/mean_profiles",
    )
    return with_centroid_distance(clustered, centroids).select(
        "series_id", "samples", "cluster_no", "distance"
    )


def incident_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an incident classifier on reviewed windows and score the latest hour as a holdout set.

    Writes the trained model to ``model`` and its holdout metrics to ``quality`` in the output
    directory.
    """
    output_dir = resolve_output_dir(spark, output)
    reviews = read_table(spark, data_dir, "incident_reviews")
    reviewed_series = reviews.select("series_id").distinct()
    samples = get_valid_samples(
        read_table(spark, data_dir, "metric_samples"), reviewed_series
    )
    holdout_start = reviews.agg(window_start(F.max("window_start"), HOUR)).scalar()
    flagged_reviews = reviews.withColumn(
        "held_out", col("window_start") >= holdout_start
    )
    examples = materialize(incidents.with_features(flagged_reviews, samples))

    model = incidents.train_classifier(
        examples.filter("not held_out and incident is not null")
    )
    model.write().overwrite().save(f"{output_dir}/model")
    predictions = incidents.score(model, examples.filter("held_out"))
    write_table(incidents.evaluate_predictions(predictions), f"{output_dir}/quality")
    return predictions.select("review_id", "series_id", "window_start", "score")
