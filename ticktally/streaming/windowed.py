"""Streaming jobs that aggregate lines over tumbling or session windows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    length,
    session_window,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ticktally.functions.clock import MICROS_PER_SECOND, MINUTE, shift, window_start
from ticktally.functions.naming import LINE_HISTOGRAM, WINDOW_GAUGE
from ticktally.functions.statistics import STATISTICS_SCHEMA, unit_histogram
from ticktally.functions.text import format_count_record
from ticktally.operators.hooks import instrument
from ticktally.operators.joins import lookup_join
from ticktally.operators.tokens import tokenize
from ticktally.operators.totals import WINDOW_SECONDS, tumbling_sum
from ticktally.sinks.files import BatchLog, format_record, overwrite_text_partitions
from ticktally.sources.lines import with_heartbeat
from ticktally.streaming.arrivals import ArrivalWindowCounts
from ticktally.streaming.run import StreamRun
from ticktally.streaming.windows import emit_windows, session_state

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, total long"

# Time span of one text output partition. Its windows are rewritten together.
RECORD_PERIOD = 10 * MINUTE


def count_words_in_windows(
    lines: DataFrame, run: StreamRun, *, size: int = WINDOW_SECONDS
) -> DataFrame:
    """Print word counts per arrival-time window and publish a gauge of the running maximum.

    Records go to ``records/period=<epoch seconds>``, where each closed window appears exactly once;
    a late line causes its partition to be overwritten. Each batch publishes new or possibly changed
    gauge values, timestamped at the window end. The initial value is 0 with a null timestamp.
    """
    spark = lines.sparkSession
    window_counts = ArrivalWindowCounts(spark, run, size)
    schema = "window_end timestamp, value long"
    gauge_log = BatchLog(spark, run.folder(WINDOW_GAUGE), schema, file_format="json")
    end = shift("window_start", size).alias("window_end")
    period = unix_seconds(window_start("window_start", RECORD_PERIOD)).alias("period")

    def publish_batch(
        closed_starts: list[int], first_open_start: int, batch_id: int
    ) -> None:
        if closed_starts:
            periods = {start - start % RECORD_PERIOD for start in closed_starts}
            start = unix_seconds("window_start")
            words = window_counts.totals.read_hours(periods).filter("word is not null")
            words = words.filter(period.isin(periods) & (start < first_open_start))
            overwrite_text_partitions(
                words.select(format_record(), period), run.folder("records")
            )
            run.echo(words.filter(start >= closed_starts[0]).select(format_record()))
        metrics = window_counts.changed_figures(closed_starts, first_open_start)
        gauge_log.append(metrics.select(end, col("peak").alias("value")), batch_id)

    gauge_log.append(spark.sql("select timestamp(null) as window_end, 0L as value"), -1)
    window_counts.consume(lines, publish_batch)
    counts = window_counts.totals.read().filter("word is not null")
    max_counts = window_counts.figures().selectExpr(
        "window_start", "peak as max_window_size"
    )
    records = counts.select(
        "window_start", end, "word", "total", format_count_record().alias("record")
    )
    return lookup_join(records, max_counts, ["window_start"])


def watch_windows(
    lines: DataFrame, run: StreamRun, *, size: int = WINDOW_SECONDS
) -> DataFrame:
    """Count words per window and publish window metrics without printing the counts.

    The metrics include statistics from a histogram of all lines, as of the window end.
    A late line causes its window and all later windows to be republished.
    """
    window_counts = ArrivalWindowCounts(lines.sparkSession, run, size)
    schema = f"window_start timestamp, words long, tokens long, {STATISTICS_SCHEMA}"
    metrics_log = BatchLog(
        lines.sparkSession, run.folder(LINE_HISTOGRAM), schema, file_format="json"
    )

    def publish_batch(
        closed_starts: list[int], first_open_start: int, batch_id: int
    ) -> None:
        metrics = window_counts.changed_figures(closed_starts, first_open_start)
        metrics_log.append(metrics.select("*", *unit_histogram("lines")), batch_id)

    window_counts.consume(lines, publish_batch)
    return (
        window_counts.figures()
        .select("*", *unit_histogram("lines"))
        .selectExpr(
            "window_start",
            "words",
            "tokens",
            "count as retained",
            "mean",
            "stddev",
            "p99",
        )
    )


def count_words_by_sender_time(
    lines: DataFrame, run: StreamRun, *, size: int = WINDOW_SECONDS, tolerance: int = 30
) -> DataFrame:
    """Count words per ``sent_at`` window, quarantining lines with missing or skewed timestamps.

    A line is valid if ``sent_at`` is within ``tolerance`` seconds of its arrival time. Valid lines
    can therefore be out of order by at most twice the tolerance, which is the watermark delay.
    """
    spark = lines.sparkSession
    run.pin(spark, size=size, tolerance=tolerance)
    window_log = BatchLog(spark, run.folder("windows"), WINDOW_SCHEMA)
    classified = lines.withColumn(
        "reason",
        when(isnull("sent_at"), "untimed")
        .when(col("sent_at") < shift("ts", -tolerance), "late")
        .when(col("sent_at") > shift("ts", tolerance), "early"),
    )
    quarantine_log = BatchLog(
        spark, run.folder("set_aside"), classified.schema.toNullable().toDDL()
    )
    valid_lines = classified.filter("reason is null").withWatermark(
        "sent_at", f"{2 * tolerance} seconds"
    )
    counts = tumbling_sum(tokenize(valid_lines), ["word"], ts="sent_at", size=size)
    side_streams = {
        "set_aside": (classified.filter("reason is not null"), quarantine_log.append)
    }
    emit_windows(counts, run, window_log.append, alongside=side_streams)
    return window_log.read().drop("window_end")


def count_words_by_wall_clock(
    lines: DataFrame, run: StreamRun, *, size: int = WINDOW_SECONDS
) -> DataFrame:
    """Count words per processing-time window. Windows close on time even when input stops.

    Lines are timestamped as they are read. Each trigger adds one heartbeat row, which has no
    tokens but advances the watermark. The run should therefore have a trigger interval.
    """
    run.pin(lines.sparkSession, size=size)
    window_log = BatchLog(lines.sparkSession, run.folder("windows"), WINDOW_SCHEMA)
    timestamped_lines, _ = instrument(
        with_heartbeat(lines.select("line")).withColumn("ts", current_timestamp()),
        "arrivals",
        last_line=expr("max(if(line is not null, unix_seconds(ts), null))"),
    )
    tokens = tokenize(timestamped_lines.withWatermark("ts", "0 seconds"))
    emit_windows(tumbling_sum(tokens, ["word"], size=size), run, window_log.append)
    return window_log.read()


def wall_clock_is_idle(query: StreamingQuery, size: int = WINDOW_SECONDS) -> bool:
    """Return whether ``count_words_by_wall_clock`` has closed the window of the last line read."""
    batches = [
        progress for progress in query.recentProgress if progress.observedMetrics
    ]
    if not batches:
        return False
    arrival_times = [
        progress.observedMetrics["arrivals"].last_line for progress in batches
    ]
    window_ends = [(ts // size + 1) * size for ts in arrival_times if ts is not None]
    watermark = datetime.fromisoformat(batches[-1].eventTime["watermark"]).timestamp()
    return watermark >= max(window_ends, default=0)


def cut_feed_sessions(
    lines: DataFrame, run: StreamRun, *, gap: int = MINUTE
) -> DataFrame:
    """Append each feed's sessions, which close after at least ``gap`` seconds of inactivity."""
    run.pin(lines.sparkSession, gap=gap)
    schema = "feed_id long, first_ts timestamp, last_ts timestamp, line_count long, characters long"
    session_log = BatchLog(lines.sparkSession, run.folder("sessions"), schema)
    # Spark merges adjacent sessions, so subtract 1 microsecond to split lines exactly `gap` apart.
    session = session_window("ts", f"{gap * MICROS_PER_SECOND - 1} microseconds")
    sessions = (
        lines.withWatermark("ts", "1 second")
        .groupBy("feed_id", session)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("line_count"),
            F.sum(zeroifnull(length("line"))).alias("characters"),
        )
        .drop("session_window")
    )
    emit_windows(sessions, run, session_log.append, session_state)
    return session_log.read()
