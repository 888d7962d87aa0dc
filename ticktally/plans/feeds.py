"""Jobs that monitor text feeds: arrival delays, bursts, rejected tokens and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, unix_seconds, when

from ticktally.functions.clock import MINUTE, next_tick
from ticktally.functions.messages import (
    message_prefix,
    message_json,
    message_suffix,
    value_json,
)
from ticktally.functions.naming import (
    LINE_HISTOGRAM,
    REJECT_COUNTER,
    REJECT_METER,
    WINDOW_GAUGE,
)
from ticktally.functions.statistics import HISTOGRAM_SIZE, unit_histogram
from ticktally.functions.text import is_address
from ticktally.operators.joins import lookup_join
from ticktally.operators.metrics import METER_SPAN, METER_STEP, meter, tick_window_spec
from ticktally.operators.quantiles import with_rank, value_at_rank
from ticktally.operators.tokens import (
    line_count,
    extract_addresses_and_reject_counts,
    tokenize,
)
from ticktally.operators.totals import tumbling, tumbling_sum
from ticktally.sinks.files import write_lines, write_table
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_for_parsing, read_table


def arrival_delay_profile(
    spark: SparkSession, data_dir: str, *, late_ms: int = 30_000
) -> DataFrame:
    """Profile the arrival delay of each feed's lines to help choose a watermark delay."""
    delays = read_table(spark, data_dir, "text_lines").selectExpr(
        "feed_id", "seq", "unix_millis(ts) - unix_millis(sent_at) as delay"
    )
    return (
        with_rank(delays, ["feed_id"], "delay")
        .groupBy("feed_id")
        .agg(
            expr("count(*) as line_count"),
            expr("count_if(delay is null) as untimed"),
            expr("count_if(delay < 0) as early"),
            expr(f"count_if(delay > {late_ms}) as late"),
            value_at_rank("delay", "(ranks + 1) div 2").alias("p50_ms"),
            value_at_rank("delay", "(99 * ranks + 99) div 100").alias("p99_ms"),
            expr("max(delay) as max_ms"),
        )
    )


def max_window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's highest count for a single word in a 10-second window."""
    tokens = tokenize(read_for_parsing(spark, data_dir, "text_lines"), keep_blank=True)
    zero_totals = read_table(spark, data_dir, "text_feeds").selectExpr(
        "feed_id", "0L as total"
    )
    return (
        tumbling_sum(tokens, ["feed_id", "word"])
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(expr("min(struct(-total as negated, window_start, word)) as peak"))
        .selectExpr(
            "feed_id",
            "-peak.negated as max_window_size",
            "if(peak.word is null, null, peak.window_start) as window_start",
            "peak.word",
        )
    )


def reject_rate_alerts(
    spark: SparkSession, data_dir: str, *, limit: float = 4, min_ticks: int = 3
) -> DataFrame:
    """Find the periods in which a feed's rejected tokens per second stayed above ``limit``."""
    lines = extract_addresses_and_reject_counts(
        read_for_parsing(spark, data_dir, "text_lines")
    )
    breaches = meter(lines, ["feed_id"], "rejected").filter(col("rate") > limit)
    # Gaps and islands: time and row number advance together, so consecutive ticks share an ID.
    run_id = (
        unix_seconds("tick")
        - row_number().over(tick_window_spec(["feed_id"])) * METER_STEP
    )
    return (
        breaches.withColumn("run", run_id)
        .groupBy("feed_id", "run")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            F.max("rate").alias("peak_rate"),
            count("*").alias("ticks"),
        )
        .filter(col("ticks") >= min_ticks)
        .drop("run", "ticks")
    )


def feed_metric_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cluster: str | None = None,
) -> DataFrame:
    """Report each feed's counter, meter, gauge and histogram for every minute it was active.

    Writes JSON to ``messages``, and unknown feeds or those with an invalid host or port to ``refused_feeds``.
    """
    output_dir = resolve_output_dir(spark, output)
    lines = read_for_parsing(spark, data_dir, "text_lines")
    reject_reason_expr = """case when host is null then 'no_host'
        when port is null or port not between 1 and 65535 then 'bad_port' end as problem"""
    feeds = read_table(spark, data_dir, "text_feeds").selectExpr(
        "*", reject_reason_expr
    )
    unknown_feeds = lookup_join(
        lines.select("feed_id").distinct(), feeds, ["feed_id"], "left_anti"
    )
    invalid_feeds = feeds.filter("problem is not null").select("feed_id", "problem")
    write_table(
        invalid_feeds.union(unknown_feeds.selectExpr("*", "'unknown'")),
        f"{output_dir}/refused_feeds",
    )

    readings = lookup_join(
        _compute_feed_readings(lines), feeds.filter("problem is null"), ["feed_id"]
    )
    reports = _build_feed_reports(materialize(readings), cluster)
    write_lines(reports, "message", f"{output_dir}/messages")
    return reports


def _compute_feed_readings(lines: DataFrame) -> DataFrame:
    """Compute each feed's cumulative metrics at the end of every minute in which it sent a line."""
    tokens = tokenize(lines.filter("line is not null"), keep_blank=True)
    word_counts = tumbling(
        tokens, ["feed_id", "word"], F.sum("n").alias("n"), line_count().alias("lines")
    )
    in_meter_span = expr(
        f"unix_seconds(tick) - unix_seconds(window_start) <= {METER_SPAN}"
    )
    minute_stats = (
        word_counts.withColumn("tick", next_tick("window_start", MINUTE))
        .withColumn("rejects", when(is_address(col("word")), 0).otherwise(col("n")))
        .groupBy("feed_id", "tick")
        .agg(
            F.sum("rejects").alias("rejects"),
            (
                F.sum(when(in_meter_span, col("rejects")).otherwise(0)) / METER_SPAN
            ).alias("rate"),
            F.max("n").alias("peak"),
            F.sum("lines").alias("lines"),
        )
    )
    cumulative_window = tick_window_spec(["feed_id"])
    return minute_stats.withColumns(
        {
            "rejects": F.sum("rejects").over(cumulative_window),
            "peak": F.max("peak").over(cumulative_window),
            "lines": F.sum("lines").over(cumulative_window),
        }
    )


def _build_feed_reports(readings: DataFrame, cluster: str | None) -> DataFrame:
    metrics = readings.selectExpr(
        "feed_id",
        "tick",
        "host",
        "unix_millis(tick) as time_stamp",
        "map('feed_id', string(feed_id), 'job_name', job_name) as metric",
        f"""stack(4,
            '{REJECT_COUNTER}', 'counter', rejects, null,
            '{REJECT_METER}', 'meter', rejects, rate,
            '{WINDOW_GAUGE}', 'gauge', peak, null,
            '{LINE_HISTOGRAM}', 'histogram', least(lines, {HISTOGRAM_SIZE}), null
        ) as (name, type, figure, rate)""",
    )
    metric_values = metrics.select("*", *unit_histogram("figure")).withColumns(
        {
            "count": col("figure"),
            "reading": col("figure").cast("string"),
            "cluster": lit(cluster).cast("string"),
        }
    )
    return metric_values.withColumn("value", value_json()).select(
        "feed_id",
        "tick",
        "name",
        col("figure").alias("reading"),
        "rate",
        message_json(message_prefix(), message_suffix()).alias("message"),
    )
