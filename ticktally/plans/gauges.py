"""Jobs that resample and analyze gauge readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from ticktally.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, shift
from ticktally.functions.json_text import parse_json_number
from ticktally.functions.naming import variable
from ticktally.operators.joins import lookup_join
from ticktally.operators.metrics import gauge
from ticktally.operators.ordered import Lead, as_of_join, ordered_scan
from ticktally.operators.ranges import explode_range
from ticktally.operators.samples import (
    parse_numeric_readings,
    select_series_by_type,
    get_valid_samples,
)
from ticktally.operators.segments import detect_level_segments
from ticktally.sources.storage import materialize
from ticktally.sources.tables import read_table

INSTANCE_KEYS = ["job_id", "operator_id", "subtask_index"]


def gauge_ticks(
    spark: SparkSession, data_dir: str, *, every: int = MINUTE
) -> DataFrame:
    """Resample gauges of any value type to a fixed interval, forward-filling the last reading."""
    readings = gauge(read_table(spark, data_dir, "gauge_samples"), ["series_id"], every)
    return readings.selectExpr(
        "series_id", "tick", "value", "ts as sampled_at", "changed"
    )


def gauge_time_weighted_mean(
    spark: SparkSession, data_dir: str, *, size: int = 10 * MINUTE
) -> DataFrame:
    """Compute the time-weighted mean of each gauge's numeric readings per window."""
    size_ms = size * 1000
    readings = read_table(spark, data_dir, "gauge_samples").select(
        "series_id",
        "seq",
        unix_millis("ts").alias("since"),
        parse_json_number(col("value")).alias("value"),
    )
    intervals = ordered_scan(
        readings.distinct(), ["series_id"], ["since", "seq"], until=Lead("since")
    )
    windows = explode_range(
        intervals.filter("value is not null and until > since"),
        "start",
        expr(f"since - pmod(since, {size_ms})"),
        col("until") - 1,
        size_ms,
    )
    overlap_ms = expr(f"least(until, start + {size_ms}) - greatest(since, start)")
    return (
        windows.withColumn("held", overlap_ms)
        .groupBy("series_id", timestamp_millis("start").alias("window_start"))
        .agg(
            expr("sum(held) as covered_ms"),
            expr("sum(value * held) / sum(held) as mean"),
        )
    )


def latency_with_queue_depth(
    spark: SparkSession, data_dir: str, *, max_age: int = 5 * MINUTE
) -> DataFrame:
    """As-of join each latency sample to the latest queue depth of its operator instance."""
    series = materialize(
        _select_latency_and_queue_series(read_table(spark, data_dir, "metric_series"))
    )
    latency_series, queue_series = (
        select_series_by_type(series, kind, "instance")
        for kind in ("histogram", "gauge")
    )
    latencies = get_valid_samples(
        read_table(spark, data_dir, "metric_samples"), latency_series
    )
    depths = parse_numeric_readings(
        read_table(spark, data_dir, "gauge_samples"), queue_series
    )
    joined = as_of_join(latencies, depths, ["instance"], struct("ts", "value"), "depth")
    fresh_depth = when(col("depth.ts") >= shift("ts", -max_age), col("depth"))
    return joined.select(
        "seq",
        "series_id",
        col("value").alias("latency"),
        fresh_depth["value"].alias("queue_depth"),
        fresh_depth["ts"].alias("depth_ts"),
    )


def gauge_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric gauge's history into stable segments at its level shifts."""
    return detect_level_segments(
        parse_numeric_readings(read_table(spark, data_dir, "gauge_samples"))
    )


def gauge_trend_forecast(
    spark: SparkSession, data_dir: str, *, min_readings: int = 10, ahead: int = HOUR
) -> DataFrame:
    """Forecast each numeric gauge ``ahead`` seconds past its last reading by linear regression.

    Time is relative to the earliest reading, and residuals are computed in a second pass. This
    avoids the precision loss that large epoch values and one-pass formulas cause on a close fit.
    """
    readings = materialize(
        parse_numeric_readings(read_table(spark, data_dir, "gauge_samples"))
    )
    origin_micros = readings.agg(unix_micros(F.min("ts"))).first()[0] or 0
    points = readings.withColumn(
        "hours", (unix_micros("ts") - origin_micros) / (HOUR * MICROS_PER_SECOND)
    )
    fits = (
        points.groupBy("series_id")
        .agg(
            expr(f"count(*) >= {min_readings} and min(ts) < max(ts) as enough"),
            expr("avg(hours) as mean_hours"),
            expr("if(min(value) = max(value), min(value), avg(value)) as mean_value"),
            expr("if(min(value) = max(value), 0D, regr_slope(value, hours)) as slope"),
        )
        .filter("enough")
    )
    return (
        lookup_join(points, fits, ["series_id"])
        .withColumn("fitted", expr("mean_value + slope * (hours - mean_hours)"))
        .groupBy("series_id")
        .agg(
            count("*").alias("readings"),
            F.max("slope").alias("slope_per_hour"),
            shift(F.max("ts"), ahead).alias("forecast_at"),
            expr(f"max_by(fitted, ts) + max(slope) * {ahead} / {HOUR} as forecast"),
            expr("sqrt(avg(pow(value - fitted, 2))) as rmse"),
        )
    )


def _select_latency_and_queue_series(series: DataFrame) -> DataFrame:
    """Select the latency and queue depth series and add a surrogate key, ``instance``.

    Samples then carry one numeric join key instead of three strings. A series missing any of the
    instance variables gets a unique key, so it matches no other series.
    """
    selected_series = series.filter(
        "type = 'histogram' and metric_name = 'latencyMicros' "
        "or type = 'gauge' and metric_name = 'queueDepth'"
    ).select("series_id", "type", *map(variable, INSTANCE_KEYS))
    instance_ids = (
        selected_series.dropna()
        .groupBy(INSTANCE_KEYS)
        .agg(F.min("series_id").alias("instance"))
    )
    keyed_series = lookup_join(selected_series, instance_ids, INSTANCE_KEYS, "left")
    return keyed_series.selectExpr(
        "series_id", "type", "coalesce(instance, series_id) as instance"
    )
