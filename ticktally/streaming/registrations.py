"""Jobs that consume the lifecycle stream of add and remove events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, unix_seconds, when

from ticktally.functions.clock import (
    HOUR,
    MINUTE,
    hour_partition_value,
    shift,
    window_start,
)
from ticktally.functions.naming import labels, variable
from ticktally.operators.joins import lookup_join
from ticktally.operators.ordered import as_of_join
from ticktally.operators.ranges import explode_ticks
from ticktally.operators.registry import is_add_event, get_latest_events
from ticktally.sinks.files import BatchLog
from ticktally.sinks.tables import KeyedTable
from ticktally.sources.storage import cached
from ticktally.streaming.run import StreamRun

SAMPLED_KINDS = ("counter", "meter", "histogram")


def keep_live_series(lifecycle: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the table of live series and their current labels.

    Remove events stay in state as tombstones, so a late, older add cannot restore a series.
    """
    schema = (
        "series_id long, type string, metric_name string, added_at timestamp, host string, "
        "job_name string, labels map<string,string>"
    )
    table = KeyedTable(
        lifecycle.sparkSession, run.folder("live"), schema, ["series_id"]
    )
    latest = get_latest_events(lifecycle, ["type", "metric_name", "variables"]).select(
        "*",
        col("ts").alias("added_at"),
        variable("host"),
        variable("job_name"),
        labels().alias("labels"),
    )
    run.upsert(latest, table, delete=~is_add_event())
    return table.read().drop("labels")


def match_first_samples(
    lifecycle: DataFrame,
    samples: DataFrame,
    run: StreamRun,
    *,
    patience: int = 5 * MINUTE
) -> DataFrame:
    """Track the time of each add event's first sample within ``patience`` seconds, or null.

    Either side can be arbitrarily late, so a stream-stream join would keep every sample in state
    and send all rows of a hot series to one task. Instead, sample times are stored in hourly
    partitions. New adds read the partitions they overlap, and new samples are matched against the
    stored adds.
    """
    spark = lifecycle.sparkSession
    run.pin(spark, patience=patience)
    schema = "seq long, series_id long, added_at timestamp, first_sample timestamp"
    table = KeyedTable(
        spark, run.folder("registrations"), schema, ["seq", "added_at"], "added_at"
    )
    sample_log = BatchLog(
        spark,
        run.folder("sample_times"),
        "series_id long, ts timestamp, hour long",
        ["hour"],
    )

    def read_stored_times(new_adds: DataFrame, batch_id: int) -> DataFrame:
        hours_df = (
            _explode_time_slots(new_adds, patience, HOUR)
            .select(hour_partition_value("slot"))
            .distinct()
        )
        hours = {row[0] for row in hours_df.collect()}
        times = sample_log.read(lambda hour: int(hour) in hours, numbered=True)
        return times.filter(col("batch") < batch_id).select("series_id", "ts")

    def upsert_matches(
        new_adds: DataFrame, new_times: DataFrame, batch_id: int
    ) -> None:
        slots = (
            new_times.select(unix_seconds(window_start("ts", patience)))
            .distinct()
            .collect()
        )
        spans = (range(slot - patience, slot + patience) for (slot,) in slots)
        adds_in_range = table.read_hours(
            ts for span in spans for ts in (*span[::HOUR], span[-1])
        )
        stored_adds = adds_in_range.withColumnRenamed("added_at", "ts")
        with cached(
            new_adds.unionByName(stored_adds, allowMissingColumns=True)
        ) as adds:
            times = new_times.union(read_stored_times(adds.filter("is_add"), batch_id))
            with cached(
                _get_candidate_sample_times(times, adds, patience)
            ) as candidates:
                table.upsert(
                    _get_match_upserts(adds, candidates, patience), {"batch": batch_id}
                )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        if not table.has_applied({"batch": batch_id}):
            new_times = events.filter("not is_add").select("series_id", "ts")
            sample_log.append(
                new_times.withColumn("hour", hour_partition_value("ts")), batch_id
            )
            upsert_matches(events.filter("is_add").distinct(), new_times, batch_id)

    add_events = lifecycle.filter(is_add_event(SAMPLED_KINDS)).selectExpr(
        "seq", "series_id", "ts", "true as is_add"
    )
    sample_events = samples.filter("value is not null").selectExpr(
        "seq", "series_id", "ts", "false"
    )
    run.consume(add_events.union(sample_events), process_batch)
    return table.read()


def _get_match_upserts(adds: DataFrame, times: DataFrame, timeout: int) -> DataFrame:
    """Return the rows to upsert: all new adds, and stored adds that now have an earlier match."""
    joined = as_of_join(adds, times, ["series_id"], col("ts"), "found", forward=True)
    is_earlier = col("found") < least("first_sample", shift("ts", timeout))
    return joined.filter(col("is_add") | is_earlier).select(
        "seq",
        "series_id",
        col("ts").alias("added_at"),
        when(is_earlier, col("found")).alias("first_sample"),
    )


def _explode_time_slots(events: DataFrame, timeout: int, size: int) -> DataFrame:
    """Explode each event into one row per ``size``-second ``slot`` its timeout window overlaps."""
    return explode_ticks(
        events, window_start("ts", size), shift("ts", timeout), size, "slot"
    )


def _get_candidate_sample_times(
    times: DataFrame, events: DataFrame, timeout: int
) -> DataFrame:
    """Return the distinct sample times that share a slot with an event of the same series."""
    join_keys = ["series_id", "slot"]
    event_slots = (
        _explode_time_slots(events, timeout, timeout).select(join_keys).distinct()
    )
    sample_slots = times.withColumn("slot", window_start("ts", timeout))
    candidates = lookup_join(sample_slots, event_slots, join_keys, "left_semi")
    return candidates.select("series_id", "ts").distinct().withColumn("seq", lit(0))
