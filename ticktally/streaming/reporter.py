"""Reporter jobs that emit a keyed JSON message for each live metric at every tick."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, timestamp_seconds

from ticktally.functions.clock import MINUTE, next_tick
from ticktally.functions.messages import message_key
from ticktally.operators.joins import lookup_join
from ticktally.operators.ranges import explode_ticks
from ticktally.operators.registry import is_supported
from ticktally.operators.reports import (
    MetricInputs,
    Schedule,
    explode_reports,
    build_reading_spans,
)
from ticktally.operators.routing import log_rejected_reporters, resolve_reporters
from ticktally.sinks.broker import Transport, write_kafka
from ticktally.sinks.files import BatchLog, write_table
from ticktally.sinks.tables import CommitLog
from ticktally.sources.lines import with_heartbeat
from ticktally.sources.storage import cached
from ticktally.streaming.journal import MetricJournal, merge_inputs, split_inputs
from ticktally.streaming.run import StreamRun


def report_metrics(
    lifecycle: DataFrame,
    samples: DataFrame,
    gauges: DataFrame,
    configs: DataFrame,
    run: StreamRun,
    *,
    every: int = MINUTE,
) -> DataFrame:
    """Write the reports for each event-time tick, partitioned by topic.

    Each batch reports the new ticks it covers. For each series with a late row, it also re-emits
    that series' reports starting from the first affected tick.
    """
    reporter = _ReporterJob(configs, run, every)
    message_store = TopicMessageStore(lifecycle.sparkSession, run.output)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        if batch_id <= reporter.progress.latest.get("batch", -1):
            return
        last_reported = reporter.reported
        time_range = reporter.take_in(events, batch_id)
        if time_range is None:
            return
        min_tick, max_tick = ((ts // every + 1) * every for ts in time_range)
        if last_reported is not None:
            min_tick = min(min_tick, last_reported + every)
            max_tick = max(max_tick, last_reported)
        schedule = Schedule(max_tick, min_tick, every)
        history = reporter.journal.read()
        spans = build_reading_spans(split_inputs(history), schedule)
        if last_reported is not None:
            revised = message_store.withdraw(events, last_reported, batch_id)
            start_tick = expr(
                f"coalesce(since, timestamp_seconds({last_reported + every}))"
            )
            spans = lookup_join(
                spans, revised.select("series_id", "since"), ["series_id"], "left"
            )
            spans = spans.withColumn("first_tick", greatest("first_tick", start_tick))
        message_store.append(reporter.messages(spans, schedule), batch_id)
        reporter.progress.commit(batch=batch_id, reported=max_tick)
        # The first batch may be a one-off backfill, so defer compaction until the second.
        if last_reported is not None:
            reporter.journal.settle(history, max_tick - every)

    run.consume(merge_inputs(MetricInputs(lifecycle, samples, gauges)), process_batch)
    return message_store.read()


def publish_metrics(
    lifecycle: DataFrame,
    samples: DataFrame,
    gauges: DataFrame,
    configs: DataFrame,
    run: StreamRun,
    send: Transport = write_kafka,
    clock: Callable[[], float] = time.time,
    *,
    every: int = MINUTE,
) -> None:
    """Send the reports for each processing-time tick to each reporter's broker.

    Delivery is at least once: the last delivered tick is tracked per reporter, and all later ticks
    are sent after a failure or pause. A broker failure fails the job, but only after delivery has
    been attempted for all other reporters.
    """
    reporter = _ReporterJob(configs, run, every)
    producers = reporter.routes.select("reporter_id", "properties")

    def deliver_messages(outgoing: DataFrame, now: int) -> None:
        delivered = reporter.progress.latest.get("delivered", {})
        errors = []
        for reporter_id, properties in producers.toLocalIterator():
            last_tick = delivered.get(str(reporter_id), reporter.reported)
            pending = outgoing.filter(
                f"reporter_id = {reporter_id} and unix_seconds(tick) > {last_tick}"
            )
            try:
                send(pending, properties)
            except Exception as exc:
                errors.append(exc)
            else:
                delivered = {**delivered, str(reporter_id): max(last_tick, now)}
                reporter.progress.commit(delivered=delivered)
        if errors:
            raise ExceptionGroup("not all reporters could be served", errors)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        now = int(clock()) // every * every
        reporter.take_in(events.filter("origin is not null"), batch_id)
        if reporter.reported is None:
            reporter.progress.commit(reported=now - every)
        if now <= reporter.reported:
            return
        schedule = Schedule(now, reporter.reported + every, every)
        history = reporter.journal.read()
        messages = reporter.messages(
            build_reading_spans(split_inputs(history), schedule), schedule
        )
        with cached(
            messages.select("reporter_id", "tick", "topic", "key", "message")
        ) as outgoing:
            deliver_messages(outgoing, now)
        reporter.progress.commit(reported=now)
        if batch_id:
            reporter.journal.settle(history, now)

    events = merge_inputs(MetricInputs(lifecycle, samples, gauges))
    run.consume(with_heartbeat(events), process_batch)


class TopicMessageStore:
    """Messages partitioned by topic, with a log of the retractions caused by late rows."""

    SCHEMA = (
        "series_id long, tick timestamp, type string, cluster string, topic string, count long, "
        "rate double, reading string, key string, message string"
    )

    def __init__(self, spark: SparkSession, output: str):
        self._messages = BatchLog(spark, f"{output}/messages", self.SCHEMA, ["topic"])
        schema = "series_id long, since timestamp, through timestamp"
        self._withdrawals = BatchLog(spark, f"{output}/withdrawals", schema)
        self._every = StreamRun(output).pinned(spark)["every"]

    def append(self, messages: DataFrame, batch_id: int) -> None:
        self._messages.append(messages, batch_id)

    def withdraw(
        self, events: DataFrame, last_reported: int, batch_id: int
    ) -> DataFrame:
        """Retract the stored reports affected by these events and return their tick ranges."""
        ranges = (
            events.filter(f"ts < timestamp_seconds({last_reported})")
            .groupBy("series_id")
            .agg(F.min(next_tick("ts", self._every)).alias("since"))
            .withColumn("through", timestamp_seconds(lit(last_reported)))
        )
        self._withdrawals.append(ranges, batch_id)
        return self._withdrawals.read_batch(batch_id)

    def read(self) -> DataFrame:
        """Return the messages that have not been retracted: one per live series at each tick."""
        messages = self._messages.read(numbered=True).fillna({"topic": ""})
        retractions = (
            explode_ticks(
                self._withdrawals.read(numbered=True), "since", "through", self._every
            )
            .groupBy("series_id", "tick")
            .agg(F.max("batch").alias("valid_from"))
        )
        joined = lookup_join(messages, retractions, ["series_id", "tick"], "left")
        return joined.filter("batch >= zeroifnull(valid_from)").drop(
            "batch", "valid_from"
        )


class _ReporterJob:
    """Common logic for both jobs. Reporters without servers are logged and rejected at startup."""

    def __init__(self, configs: DataFrame, run: StreamRun, every: int):
        spark = configs.sparkSession
        if every < 1:
            raise ValueError(
                f"the reporting interval must be at least one second, not {every}"
            )
        run.pin(spark, every=every)
        self.progress = CommitLog(spark, run.folder("progress"))
        self.routes, rejected = resolve_reporters(configs)
        log_rejected_reporters(write_table(rejected, run.folder("refused_reporters")))
        self.journal = MetricJournal(spark, run.folder("journal"))
        schema = (
            "seq long, series_id long, ts timestamp, type string, metric_name string"
        )
        self._unknown = BatchLog(spark, run.folder("unknown_types"), schema)

    @property
    def reported(self) -> int | None:
        """The last completed tick, in epoch seconds."""
        return self.progress.latest.get("reported")

    def take_in(self, events: DataFrame, batch_id: int) -> tuple[int, int] | None:
        """Append a batch to the journal and record its add events with unsupported types.

        Return the batch's time range, or None if it is empty.
        """
        time_range = self.journal.append(events, batch_id)
        if time_range is not None:
            adds = self.journal.read_batch(batch_id, time_range).lifecycle.filter(
                "action = 'add'"
            )
            self._unknown.append(adds.filter(~is_supported()), batch_id)
        return time_range

    def messages(self, spans: DataFrame, schedule: Schedule) -> DataFrame:
        """Expand the spans of valid reporters into reports with a ``topic`` and ``key``."""
        routed = lookup_join(spans, self.routes.drop("properties"), ["reporter_id"])
        reports = explode_reports(routed, schedule, col("cluster"))
        return reports.withColumn("key", message_key(col("key_by")))
