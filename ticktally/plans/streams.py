"""Streaming jobs that run over stored tables until all available input is processed.

Each function reads its tables as streams and returns the job's final result. Rerunning a job on
the same output resumes from its checkpoint and processes only new files.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticktally.functions.naming import format_map_entries
from ticktally.plans.hooks import TOTAL_AND_SPREAD
from ticktally.sinks.broker import read_spool, write_kafka
from ticktally.sources.storage import resolve_output_dir
from ticktally.sources.tables import read_table, stream_table
from ticktally.streaming import (
    counts,
    hosts,
    ingest,
    readings,
    registrations,
    relay,
    reporter,
    windowed,
)
from ticktally.streaming.copies import samples_once
from ticktally.streaming.run import StreamRun

# Example settings for a relay dry run. prop.bootstrap.servers overrides bootstrap.servers.
RELAY_SETTINGS = {
    "bootstrap.servers": "bus-0.example:9400",
    "prop.bootstrap.servers": "bus-9.example:9400",
    "prop.acks": "all",
    "topic": "central.metrics",
    "keyBy": "job_name",
}


def word_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print the updated running total for each incoming word."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.count_words(lines, _run(spark, output))


def email_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print running totals per email address and count rejected tokens."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.count_addresses(lines, _run(spark, output))


def parallel_email_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count addresses on two instances, each with its own reject counter of the same name."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.count_addresses_in_parallel(lines, _run(spark, output))


def email_meter_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count addresses and measure the rate of rejected tokens per second."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.meter_rejects(lines, _run(spark, output))


def windowed_word_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print word counts per 10-second arrival-time window, with a gauge of the running maximum."""
    lines = stream_table(spark, data_dir, "text_lines")
    return windowed.count_words_in_windows(lines, _run(spark, output))


def token_histogram_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print tokens sharded by word and update a histogram for each line."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.route_tokens(lines, _run(spark, output))


def windowed_histogram_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the 10-second word count with per-window metrics and a histogram of lines."""
    lines = stream_table(spark, data_dir, "text_lines")
    return windowed.watch_windows(lines, _run(spark, output))


def wall_clock_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in 10-second processing-time windows and wait for the windows to close."""
    lines = stream_table(spark, data_dir, "text_lines")
    run = StreamRun(
        resolve_output_dir(spark, output), interval=1, until=windowed.wall_clock_is_idle
    )
    return windowed.count_words_by_wall_clock(lines, run)


def metric_reporter_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit a keyed JSON message per live metric each minute, routed to its reporter's topic."""
    return reporter.report_metrics(
        *_read_reporter_inputs(spark, data_dir), _run(spark, output)
    )


def publish_to_broker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    sink_format: str = "parquet",
) -> DataFrame:
    """Publish reports for the current processing-time tick to each reporter's broker.

    The ``kafka`` format sends the messages. A file format performs a dry run, which writes them to
    ``spool`` and returns them.
    """
    run = _run(spark, output)
    sink_options = {"sink_format": sink_format, "path": run.folder("spool")}
    reporter.publish_metrics(
        *_read_reporter_inputs(spark, data_dir),
        run,
        partial(write_kafka, **sink_options),
    )
    return read_spool(spark, **sink_options).drop("properties")


def topic_relay_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Mapping[str, str] = RELAY_SETTINGS,
    *,
    sink_format: str = "parquet",
) -> DataFrame:
    """Rekey a topic's reports and forward them through the broker sink.

    The ``kafka`` format sends them. A file format performs a dry run, which returns the records
    and producer properties passed to the sink.
    """
    run = _run(spark, output)
    sink_options = {"sink_format": sink_format, "path": run.folder("spool")}
    messages = stream_table(spark, data_dir, "topic_messages")
    relay.relay_reports(messages, settings, run, partial(write_kafka, **sink_options))
    records = read_spool(spark, **sink_options).withColumnRenamed("message", "value")
    return records.withColumn("properties", format_map_entries("properties", ";"))


def report_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the metrics topic, store valid reports and quarantine invalid messages."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return ingest.ingest_reports(messages, _run(spark, output))


def latest_report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest report for each metric into a table."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return ingest.keep_latest_reports(messages, _run(spark, output))


def stream_word_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of word totals, writing only the totals that change."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.keep_word_totals(lines, _run(spark, output))


def stream_event_time_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in 10-second event-time windows, quarantining lines that are not on time."""
    lines = stream_table(spark, data_dir, "text_lines")
    return windowed.count_words_by_sender_time(lines, _run(spark, output))


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each feed's activity to detect stalled feeds."""
    lines = stream_table(spark, data_dir, "text_lines")
    return windowed.cut_feed_sessions(lines, _run(spark, output))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of all tokens) in bounded memory."""
    lines = stream_table(spark, data_dir, "text_lines")
    return counts.find_frequent_words(lines, _run(spark, output))


def stream_counter_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain exact counter totals under at-least-once sample delivery."""
    return readings.keep_counter_totals(
        *_read_samples_and_series(spark, data_dir), _run(spark, output)
    )


def stream_meter_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain trailing meter rates, correcting earlier ticks when late samples arrive."""
    return readings.keep_meter_rates(
        *_read_samples_and_series(spark, data_dir), _run(spark, output)
    )


def stream_gauge_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each gauge's latest reading, handling out-of-order updates."""
    gauges = stream_table(spark, data_dir, "gauge_samples")
    return readings.keep_gauge_readings(gauges, _run(spark, output))


def stream_histogram_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each histogram's statistics, retaining only its last 500 samples in state."""
    return readings.keep_histograms(
        *_read_samples_and_series(spark, data_dir), _run(spark, output)
    )


def stream_live_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the set of live metrics and their current labels."""
    lifecycle = stream_table(spark, data_dir, "metric_lifecycle")
    return registrations.keep_live_series(lifecycle, _run(spark, output))


def stream_first_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure each added metric's time to first sample, with a five-minute timeout."""
    lifecycle = stream_table(spark, data_dir, "metric_lifecycle")
    samples = stream_table(spark, data_dir, "metric_samples")
    return registrations.match_first_samples(lifecycle, samples, _run(spark, output))


def host_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attribute counter and meter samples to their series' host as of the sample timestamp."""
    lifecycle = stream_table(spark, data_dir, "metric_lifecycle")
    samples = stream_table(spark, data_dir, "metric_samples")
    return hosts.keep_host_loads(lifecycle, samples, _run(spark, output))


def stream_running_sample_sum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming sample with its series' running sum, in arrival order."""
    samples = stream_table(spark, data_dir, "metric_samples")
    return readings.append_running_sums(samples, _run(spark, output))


def stream_window_fold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain Python fold aggregates per series and 10-second window, including late samples."""
    return fold_samples(
        stream_table(spark, data_dir, "metric_samples"), _run(spark, output)
    )


def fold_samples(samples: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the total and spread per series and 10-second window using Python folds."""
    return readings.run_window_folds(samples_once(samples), run, TOTAL_AND_SPREAD)


def _run(spark: SparkSession, output: str | None) -> StreamRun:
    return StreamRun(resolve_output_dir(spark, output))


def _read_samples_and_series(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, "metric_samples"),
        read_table(spark, data_dir, "metric_series"),
    ]


def _read_reporter_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("metric_lifecycle", "metric_samples", "gauge_samples")
    streams = [stream_table(spark, data_dir, name) for name in table_names]
    return [*streams, read_table(spark, data_dir, "reporter_configs")]
