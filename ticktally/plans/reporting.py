"""Batch jobs for periodic JSON metric reports, message keys and routing."""

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, unix_seconds

from ticktally.functions.clock import MINUTE, hour_partition_value, hour_label_at
from ticktally.functions.messages import message_key
from ticktally.functions.naming import format_map_entries
from ticktally.functions.statistics import STATISTICS
from ticktally.operators.joins import lookup_join
from ticktally.operators.registry import is_supported, with_envelope
from ticktally.operators.reports import (
    MetricInputs,
    Schedule,
    explode_reports,
    build_reading_spans,
)
from ticktally.operators.routing import (
    CLUSTER,
    SERVERS,
    log_rejected_reporters,
    resolve_reporters,
    setting,
)
from ticktally.sinks.files import write_lines
from ticktally.sinks.tables import HourlyTable
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_table

# One key setting per case: no key, the label map, each envelope field, a label, a missing label.
KEY_SETTINGS = (
    "",
    "metric",
    "cluster",
    "type",
    "name",
    "host",
    "time_stamp",
    "job_name",
    "tenant",
)
PREVIEW_TICK = datetime(2024, 3, 5, 2, tzinfo=UTC)

REPORT_SCHEMA = (
    "series_id long, tick timestamp, cluster string, type string, name string, host string, "
    "time_stamp long, metric map<string,string>, value string, count long, reading string, "
    "hour long"
)


def report_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each metric's report envelope: cluster, type, name, host and other labels."""
    series = with_envelope(
        read_table(spark, data_dir, "metric_series").filter(is_supported())
    )
    configs = read_table(spark, data_dir, "reporter_configs")
    clusters = configs.select("reporter_id", setting(CLUSTER).alias("cluster"))
    joined = lookup_join(series, clusters, ["reporter_id"], "left")
    return joined.select("series_id", "cluster", "type", "name", "host", "metric")


def counter_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every live counter each minute, with its cumulative count."""
    return _write_reports_for_kind(
        spark, data_dir, output, "counter", ["name", "host", "count"]
    )


def gauge_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every live gauge each minute, preserving the reading's JSON type in the message."""
    return _write_reports_for_kind(
        spark, data_dir, output, "gauge", ["name", "host", "reading"]
    )


def meter_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every live meter each minute. Idle meters retain their count and have a rate of 0."""
    return _write_reports_for_kind(
        spark, data_dir, output, "meter", ["name", "host", "count", "rate"]
    )


def histogram_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every live histogram each minute, with the statistics of its last 500 samples."""
    return _write_reports_for_kind(
        spark, data_dir, output, "histogram", list(STATISTICS)
    )


def message_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    key_by: str | None = None,
    at: datetime = PREVIEW_TICK,
) -> DataFrame:
    """Preview each metric's routing key at one tick, for ``key_by`` or for all ``KEY_SETTINGS``.

    Samples are read only when ``key_by`` is ``value``, which uses the JSON reading as the key.
    """
    second = math.floor(at.timestamp())
    reports = report_envelope(spark, data_dir).withColumn(
        "time_stamp", lit(second * 1000)
    )
    if key_by == "value":
        reports = lookup_join(
            reports, _get_report_values_at(spark, data_dir, second), ["series_id"]
        )
    else:
        reports = reports.withColumn("value", lit(None).cast("string"))
    key_settings = list(KEY_SETTINGS) if key_by is None else [key_by]
    previews = reports.withColumn("key_by", explode(lit(key_settings)))
    return previews.select(
        "series_id", "key_by", message_key(col("key_by")).alias("key")
    )


def reporter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series' servers, topic and producer properties, and log rejected reporters."""
    valid, rejected = resolve_reporters(read_table(spark, data_dir, "reporter_configs"))
    log_rejected_reporters(rejected)
    routes = valid.select(
        "reporter_id",
        lit("ok").alias("status"),
        "topic",
        "key_by",
        col("properties")[SERVERS].alias("servers"),
        format_map_entries("properties", ";").alias("properties"),
    ).unionByName(rejected.selectExpr("reporter_id", "'no_servers' as status"), True)
    series = read_table(spark, data_dir, "metric_series").select(
        "series_id", "reporter_id"
    )
    series_routes = lookup_join(series, routes, ["reporter_id"], "left")
    return series_routes.fillna({"status": "no_reporter"}).drop("reporter_id")


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    every: int = MINUTE,
    cluster: str | None = None,
) -> DataFrame:
    """Backfill reports from ``start`` through ``end`` and return the table's control totals.

    The range defaults to the whole input, and its first tick reflects all earlier samples. The
    range is overwritten in the hourly ``reports`` table in a single commit; ticks outside it are
    preserved.
    """
    inputs = MetricInputs.read(spark, data_dir)
    end_epoch = (
        Schedule.covering(inputs, every).last
        if end is None
        else math.floor(end.timestamp())
    )
    start_epoch = None if start is None else math.ceil(start.timestamp())
    if start_epoch is not None and start_epoch > end_epoch:
        raise ValueError("the range of a backfill must not start after its end")
    schedule = Schedule.within(start_epoch, end_epoch, every)
    reports = explode_reports(build_reading_spans(inputs, schedule), schedule, cluster)

    table = HourlyTable(
        spark, f"{resolve_output_dir(spark, output)}/reports", REPORT_SCHEMA
    )
    first_hour = 0 if start_epoch is None else hour_label_at(start_epoch)
    last_hour = hour_label_at(end_epoch)
    tick_epoch = unix_seconds("tick")
    boundary_rows = table.read(lambda hour: hour in (first_hour, last_hour))
    out_of_range = boundary_rows.filter(
        (tick_epoch < lit(start_epoch)) | (tick_epoch > end_epoch)
    )
    backfilled = reports.withColumn("hour", hour_partition_value("tick")).select(
        out_of_range.columns
    )
    table.replace(
        lambda hour: first_hour <= hour <= last_hour, backfilled.union(out_of_range)
    )
    return (
        table.read()
        .groupBy("tick", "type")
        .agg(
            expr("count(*) as reports"),
            expr("sum(count) as count_sum"),
            expr("count_if(type = 'gauge' and reading is null) as null_readings"),
        )
    )


def _write_reports_for_kind(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: str,
    columns: list[str],
) -> DataFrame:
    """Write reports for ``kind`` to ``messages`` as JSON lines and return them with ``columns``."""
    unused_input = "samples" if kind == "gauge" else "gauges"
    inputs = replace(MetricInputs.read(spark, data_dir), **{unused_input: None})
    schedule = Schedule.covering(inputs)
    reports = explode_reports(
        materialize(build_reading_spans(inputs, schedule, [kind])), schedule
    )
    write_lines(reports, "message", f"{resolve_output_dir(spark, output)}/messages")
    return reports.select("series_id", "tick", *columns, "message")


def _get_report_values_at(spark: SparkSession, data_dir: str, second: int) -> DataFrame:
    """Return each series' report ``value`` at the given epoch second, assuming it is live."""
    synthetic_adds = read_table(spark, data_dir, "metric_series").selectExpr(
        "*",
        "series_id as seq",
        f"timestamp_seconds({second - 1}) as ts",
        "'add' as action",
    )
    inputs = replace(MetricInputs.read(spark, data_dir), lifecycle=synthetic_adds)
    return build_reading_spans(inputs, Schedule(second, second, every=1)).select(
        "series_id", "value"
    )
