"""Jobs that summarize and analyze histograms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from ticktally.functions.clock import HOUR, MINUTE, shift, window_start
from ticktally.functions.naming import variable
from ticktally.functions.statistics import QUANTILES
from ticktally.operators.joins import lookup_join
from ticktally.operators.metrics import histogram, get_latest_samples
from ticktally.operators.quantiles import quantile, with_rank
from ticktally.operators.samples import select_series_by_type, get_valid_samples
from ticktally.operators.totals import tumbling
from ticktally.sources.storage import materialize
from ticktally.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def histogram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each histogram's last 500 samples: count, min, max, mean, stddev and quantiles."""
    readings = histogram(_read_histogram_samples(spark, data_dir), ["series_id"])
    summaries = lookup_join(
        _read_histogram_series(spark, data_dir), readings, ["series_id"], "left"
    )
    return summaries.fillna({"count": 0})


def pooled_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles per operator by pooling the retained samples of its instances."""
    operator_keys = ["job_id", "operator_id", "metric_name"]
    series = _read_histogram_series(
        spark,
        data_dir,
        variable("job_id", ""),
        variable("operator_id", ""),
        "metric_name",
    )
    latest_samples = get_latest_samples(
        _read_histogram_samples(spark, data_dir), ["series_id"]
    )
    pooled = materialize(
        lookup_join(latest_samples, series, ["series_id"]).select(
            *operator_keys, "seq", "age", "value"
        )
    )
    return (
        with_rank(pooled, operator_keys, "value")
        .groupBy(operator_keys)
        .agg(
            expr("count_if(age = 1) as series"),
            expr("count(*) as count"),
            expr("avg(value) as mean"),
            *[
                quantile("value", QUANTILES[name]).alias(name)
                for name in ("p50", "p95", "p99")
            ],
        )
    )


def histogram_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples in power-of-two buckets per minute to show the distribution over time."""
    samples = _read_histogram_samples(spark, data_dir, "metric_name")
    bucketed = samples.withColumn(
        "bucket", expr("if(value < 1, 0, length(bin(value)))")
    )
    bucket_counts = tumbling(
        bucketed, ["metric_name", "bucket"], count("*").alias("samples"), size=MINUTE
    )
    minute_window = Window.partitionBy("metric_name", "window_start")
    share = F.sum("samples").over(minute_window.orderBy("bucket")) / F.sum(
        "samples"
    ).over(minute_window)
    return bucket_counts.select(
        "metric_name",
        "window_start",
        "bucket",
        "samples",
        share.alias("cumulative_share"),
    )


def approx_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each histogram's six quantiles over its full history using mergeable sketches."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    summaries = (
        _read_histogram_samples(spark, data_dir)
        .groupBy("series_id")
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            estimates.alias("estimates"),
        )
    )
    quantile_exprs = [
        f"double(estimates[{i}]) as {name}" for i, name in enumerate(QUANTILES)
    ]
    return summaries.selectExpr("series_id", "samples", "min", "max", *quantile_exprs)


def histogram_anomalies(
    spark: SparkSession, data_dir: str, *, min_samples: int = 30, spreads: float = 8
) -> DataFrame:
    """Find samples more than ``spreads`` MADs from their series' median for the previous hour.

    MAD is the median absolute deviation, returned as ``spread``. Both medians are exact.
    """
    hour_keys = ["series_id", "hour"]
    samples = materialize(
        _read_histogram_samples(spark, data_dir)
        .withColumn("hour", window_start("ts", HOUR))
        .drop("ts")
    )
    baselines = materialize(
        with_rank(samples, hour_keys, "value")
        .filter(col("ranks") >= min_samples)
        .groupBy(hour_keys)
        .agg(quantile("value", 0.5).alias("baseline"))
    )
    deviations = lookup_join(samples, baselines, hour_keys).withColumn(
        "off", expr("abs(value - baseline)")
    )
    previous_hour_stats = (
        with_rank(deviations, hour_keys, "off")
        .groupBy(hour_keys)
        .agg(F.max("baseline").alias("baseline"), quantile("off", 0.5).alias("spread"))
        .filter("spread > 0")
        .withColumn("hour", shift("hour", HOUR))
    )
    return (
        lookup_join(samples, previous_hour_stats, hour_keys)
        .filter(f"abs(value - baseline) > {spreads} * spread")
        .selectExpr(
            "seq",
            "series_id",
            "value",
            "baseline",
            "spread",
            "(value - baseline) / spread as score",
        )
    )


def _read_histogram_series(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return select_series_by_type(
        read_table(spark, data_dir, "metric_series"), "histogram", *columns
    )


def _read_histogram_samples(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    series = _read_histogram_series(spark, data_dir, *columns)
    return get_valid_samples(read_table(spark, data_dir, "metric_samples"), series)
