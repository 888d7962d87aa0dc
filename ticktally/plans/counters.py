"""Jobs that compute counter and meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from ticktally.functions.clock import MINUTE
from ticktally.functions.naming import variable
from ticktally.operators.joins import lookup_join, with_group_aggregates
from ticktally.operators.metrics import counter, meter, smoothed_rates
from ticktally.operators.samples import select_series_by_type, get_valid_samples
from ticktally.operators.totals import running_sum, tumbling
from ticktally.sources.tables import read_table

SMOOTHING_HORIZONS = {"rate_1m": MINUTE, "rate_5m": 5 * MINUTE, "rate_15m": 15 * MINUTE}


def running_sample_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' running sum at every sample, in time order."""
    samples = get_valid_samples(read_table(spark, data_dir, "metric_samples"))
    running_totals = running_sum(samples, ["series_id"], ["ts", "seq"], "value")
    return running_totals.select("seq", "series_id", "total")


def counter_ticks(spark: SparkSession, data_dir: str, *, every: int = 10) -> DataFrame:
    """Compute each counter's increase and cumulative count at every tick that follows an update."""
    return counter(
        _read_samples_by_kind(spark, data_dir, "counter"), ["series_id"], every=every
    )


def instance_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each operator's counters by parallel instance to show the load distribution."""
    operator_keys = ["job_id", "operator_id", "metric_name"]
    counts = _compute_counter_totals(
        spark, data_dir, "job_id", "operator_id", "subtask_index"
    )
    renamed_counts = counts.withColumnRenamed("subtask_index", "instance")
    instance_counts = counter(renamed_counts, [*operator_keys, "instance"], "count")
    with_totals = with_group_aggregates(
        instance_counts, operator_keys, F.sum("count").alias("operator_count")
    )
    return with_totals.withColumn("share", try_divide("count", "operator_count"))


def counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each counter by operator, by job, by host and overall."""
    group_cols = ["job_id", "operator_name", "host"]
    grouping_sets = [["job_id", "operator_name"], ["job_id"], ["host"], []]
    level_expr = """case when operator_name is not null then 'operator'
        when job_id is not null then 'job' when host is not null then 'host'
        else 'all' end as level"""
    return (
        _compute_counter_totals(spark, data_dir, *group_cols)
        .groupingSets(
            [["metric_name", *columns] for columns in grouping_sets],
            "metric_name",
            *group_cols,
        )
        .agg(count("*").alias("series"), F.sum("count").alias("total"))
        .selectExpr("metric_name", level_expr, *group_cols, "series", "total")
    )


def drop_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    received: str = "recordsIn",
    dropped: str = "recordsDropped",
) -> DataFrame:
    """Compute each job's ratio of dropped to received records per five-minute window."""
    metric_name = col("metric_name")
    series = read_table(spark, data_dir, "metric_series").filter(
        metric_name.isin(received, dropped)
    )
    counters = select_series_by_type(
        series,
        "counter",
        variable("job_id", ""),
        (metric_name == dropped).alias("drops"),
    )
    window_totals = tumbling(
        get_valid_samples(read_table(spark, data_dir, "metric_samples"), counters),
        ["job_id"],
        expr("sum(if(drops, 0, value)) as received"),
        expr("sum(if(drops, value, 0)) as dropped"),
        size=5 * MINUTE,
    )
    ratio = try_divide("dropped", "received").alias("ratio")
    return window_totals.select("job_id", "window_start", "received", "dropped", ratio)


def meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's cumulative count and trailing 10-second rate every 5 seconds."""
    return meter(_read_samples_by_kind(spark, data_dir, "meter"), ["series_id"])


def smoothed_meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's 1, 5 and 15-minute EWMA rates at the end of every minute with events."""
    samples = _read_samples_by_kind(spark, data_dir, "meter")
    rates = smoothed_rates(samples, ["series_id"], SMOOTHING_HORIZONS)
    return rates.filter("increase > 0").drop("increase")


def _read_samples_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    series = select_series_by_type(read_table(spark, data_dir, "metric_series"), kind)
    return get_valid_samples(read_table(spark, data_dir, "metric_samples"), series)


def _compute_counter_totals(
    spark: SparkSession, data_dir: str, *variables: str
) -> DataFrame:
    """Return each counter's name, variables and ``count``. Missing variables are empty strings."""
    variable_cols = [variable(name, "") for name in variables]
    series = select_series_by_type(
        read_table(spark, data_dir, "metric_series"),
        "counter",
        "metric_name",
        *variable_cols,
    )
    counts = counter(_read_samples_by_kind(spark, data_dir, "counter"), ["series_id"])
    return lookup_join(series, counts, ["series_id"], "left").fillna({"count": 0})
