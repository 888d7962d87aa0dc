"""Jobs that analyze the reports other clusters published to the metrics topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_seconds

from ticktally.functions.clock import HOUR, MINUTE, millis_window_start, window_start
from ticktally.functions.json_text import member
from ticktally.operators.joins import with_group_aggregates
from ticktally.operators.ordered import Lag, RunningSum, ordered_scan
from ticktally.operators.retention import RETENTION_HOURS, ReportHistory
from ticktally.operators.topic import SOURCE, reported_figure, valid_reports
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_for_parsing, read_table


def reported_counter_increase(
    spark: SparkSession, data_dir: str, *, size: int = 10 * MINUTE
) -> DataFrame:
    """Convert cumulative counters to per-window increases, treating a decrease as a reset to 0."""
    counts = reported_figure(
        read_for_parsing(spark, data_dir, "topic_messages"), "counter", "count"
    )
    return (
        ordered_scan(materialize(counts), SOURCE, ["time_stamp"], before=Lag("count"))
        .filter("before is not null")
        .groupBy(*SOURCE, millis_window_start("time_stamp", size).alias("window_start"))
        .agg(
            expr("sum(if(count < before, count, count - before)) as increase"),
            expr("count_if(count < before) as resets"),
        )
    )


def cluster_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each source's latest meter rate per minute by cluster, aligning unsynchronized hosts."""
    return (
        valid_reports(read_for_parsing(spark, data_dir, "topic_messages"), "meter")
        .filter("rate is not null")
        .groupBy(
            *SOURCE, millis_window_start("time_stamp", MINUTE).alias("window_start")
        )
        .agg(expr("max_by(rate, struct(time_stamp, seq)) as rate"))
        .groupBy("cluster", "name", "window_start")
        .agg(
            count("*").alias("sources"),
            F.sum("rate").alias("total_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def missed_report_rounds(
    spark: SparkSession, data_dir: str, *, every: int = MINUTE
) -> DataFrame:
    """Find senders that missed a reporting interval or sent fewer metrics than the time before."""
    sender_keys = ["cluster", "host", "worker_id"]
    interval_ms = every * 1000
    metric_counts = (
        valid_reports(read_for_parsing(spark, data_dir, "topic_messages"))
        .withColumn("worker_id", member(col("metric"), "worker_id").try_cast("string"))
        .groupBy(*sender_keys, "time_stamp")
        # Variants serialize with sorted keys, so label order does not affect the distinct count.
        .agg(
            expr(
                "count(distinct type, name, coalesce(to_json(metric), 'null')) as size"
            )
        )
    )
    lag_columns = {"previous_time": Lag("time_stamp"), "previous_size": Lag("size")}
    missed_expr = f"greatest((time_stamp - previous_time + {interval_ms // 2}) div {interval_ms} - 1, 0)"
    return (
        ordered_scan(
            materialize(metric_counts), sender_keys, ["time_stamp"], **lag_columns
        )
        .selectExpr(
            *sender_keys,
            "time_stamp",
            f"{missed_expr} as missed",
            "size",
            "previous_size",
        )
        .filter("missed > 0 or size < previous_size")
    )


def quantile_alerts(
    spark: SparkSession, data_dir: str, *, limit: float = 50_000, min_reports: int = 3
) -> DataFrame:
    """Alert when p99 exceeds ``limit`` in ``min_reports`` consecutive reports, with clear times."""
    reports = reported_figure(
        read_for_parsing(spark, data_dir, "topic_messages"), "histogram", "p99"
    )
    flagged_reports = materialize(reports).withColumn("high", col("p99") > limit)
    within_limit = expr("int(not high)")
    numbered_reports = ordered_scan(
        flagged_reports,
        SOURCE,
        ["time_stamp"],
        place=RunningSum(lit(1)),
        calm=RunningSum(within_limit),
    )
    # Bucket by row number modulo min_reports. The bucket minimums are a run's first min_reports
    # timestamps, so their maximum gives the firing time without collecting the whole run.
    min_timestamp_exprs = [
        f"min(time_stamp) filter (where pmod(place, {min_reports}) = {remainder})"
        for remainder in range(min_reports)
    ]
    return (
        # A run consists of consecutive reports above the limit plus the report that clears it.
        numbered_reports.groupBy(*SOURCE, (col("calm") - within_limit).alias("run"))
        .agg(
            expr("min(time_stamp) as started_ms"),
            expr(f"array_max(array({', '.join(min_timestamp_exprs)})) as fired_ms"),
            expr("max(time_stamp) filter (where not high) as cleared_ms"),
            expr("count_if(high) as reports"),
            expr("max(p99) as peak"),
        )
        .filter(col("reports") >= min_reports)
        .drop("run")
    )


def message_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key skew as each key's message count, payload bytes and share of topic messages."""
    key_stats = (
        read_table(spark, data_dir, "topic_messages")
        .selectExpr("seq", "topic", "key", "zeroifnull(octet_length(value)) as bytes")
        .distinct()
        .groupBy("topic", "key")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("value_bytes"))
    )
    with_topic_totals = with_group_aggregates(
        key_stats, ["topic"], F.sum("messages").alias("all_messages")
    )
    return with_topic_totals.selectExpr(
        *key_stats.columns, "messages / all_messages as share"
    )


def report_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Store the topic's reports in ``history`` and apply retention as of the latest message's hour.

    Reports from that hour onward keep full resolution, older reports are downsampled, and expired
    reports are deleted.
    """
    history = ReportHistory(spark, f"{resolve_output_dir(spark, output)}/history")
    latest_hour_expr = unix_seconds(window_start(F.max("ts"), HOUR))
    message_count, latest_hour = (
        read_table(spark, data_dir, "topic_messages")
        .agg(count("*"), latest_hour_expr)
        .first()
    )
    if message_count:
        history.store(
            read_for_parsing(spark, data_dir, "topic_messages"),
            {"messages": message_count},
        )
        history.age(datetime.fromtimestamp(latest_hour, UTC), retention_hours)
    return history.read().select("seq", "time_stamp", "tier", "rounds", "value")
