"""Tables maintained by idempotent merges of incremental batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, unix_seconds

from ticktally.functions.clock import (
    HOUR,
    MINUTE,
    hour_partition_value,
    hour_label_at,
    window_start,
)
from ticktally.functions.naming import variable
from ticktally.operators.registry import filter_registry_events
from ticktally.operators.samples import get_valid_samples
from ticktally.operators.tokens import extract_email_tokens
from ticktally.sinks.tables import HourlyTable, KeyedTable


def get_max_seq_by_hour(df: DataFrame) -> dict[int, int]:
    """Return the maximum ``seq`` per UTC hour of ``ts``, keyed by ascending epoch seconds."""
    hourly_df = df.groupBy(unix_seconds(window_start("ts", HOUR))).agg(F.max("seq"))
    return dict(sorted(hourly_df.collect()))


def split_incremental_batches(
    df: DataFrame, num_batches: int, after_seq: int | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Split rows above ``after_seq`` into ``seq`` ranges, yielding each with its upper bound."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one load, not {num_batches}")
    min_seq, max_seq = (
        _filter_after_seq(df, after_seq).agg(F.min("seq"), F.max("seq")).first()
    )
    if min_seq is None:
        return
    for batch_number in range(1, num_batches + 1):
        upper_bound = min_seq + (max_seq - min_seq) * batch_number // num_batches
        yield _filter_after_seq(df, after_seq).filter(
            col("seq") <= upper_bound
        ), upper_bound
        after_seq = upper_bound


class AddressTotals:
    """Occurrence counts and first-seen and last-seen timestamps per email address."""

    SCHEMA = "address string, total long, first_seen timestamp, last_seen timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["address"])

    def merge_hour(self, lines_df: DataFrame, hour_start: int, through: int) -> None:
        """Merge lines with ``seq <= through`` for the hour at ``hour_start`` (epoch seconds).

        Hours may be merged in any order. Merging an hour again adds only its new lines.
        """
        hour_label = str(hour_label_at(hour_start))
        batch_df = _filter_after_seq(lines_df, self.table.mark(hour_label)).filter(
            f"ts >= timestamp_seconds({hour_start}) and ts < timestamp_seconds({hour_start + HOUR}) "
            f"and seq <= {through}"
        )
        occurrences_df = extract_email_tokens(batch_df).selectExpr(
            "word as address", "n as total", "ts as first_seen", "ts as last_seen"
        )
        self.table.merge(
            self._combine(occurrences_df), self._combine, {hour_label: through}
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            F.sum("total").alias("total"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class SeriesRegistry:
    """Current state of every series that has had an event. Removals are soft deletes via ``live``.

    Each row stores the ``(ts, seq)`` of its latest event and latest add. Merging keeps the maximum,
    so late, duplicate and out-of-order events are handled correctly.
    """

    SCHEMA = (
        "series_id long, changed_at timestamp, changed_seq long, live boolean, "
        "first_added timestamp, added_at timestamp, added_seq long, metric_name string, host string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["series_id"])

    def merge(self, lifecycle_df: DataFrame, through: int | None = None) -> None:
        """Upsert lifecycle events, recording ``through`` (if given) as the ``seq`` high-water mark."""
        add_event_cols = {
            "first_added": "ts",
            "added_at": "ts",
            "added_seq": "seq",
            "metric_name": "metric_name",
            "host": "host",
        }
        updates_df = (
            filter_registry_events(lifecycle_df)
            .withColumn("host", variable("host"))
            .selectExpr(
                "series_id",
                "ts as changed_at",
                "seq as changed_seq",
                "action = 'add' as live",
                *[
                    f"if(action = 'add', {source_col}, null) as {target_col}"
                    for target_col, source_col in add_event_cols.items()
                ],
            )
        )
        high_water_marks = None if through is None else {"seq": through}
        self.table.merge(self._combine(updates_df), self._combine, high_water_marks)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("series_id").agg(
            expr("max(struct(changed_at, changed_seq, live)) as last_event"),
            F.min("first_added").alias("first_added"),
            expr("max(struct(added_at, added_seq, metric_name, host)) as last_add"),
        )
        return merged_df.select(
            "series_id", "last_event.*", "first_added", "last_add.*"
        )


class SampleRollups:
    """Minute and hour rollups of every series, partitioned by grain and hour."""

    GRAINS = {"minute": MINUTE, "hour": HOUR}
    SCHEMA = (
        "series_id long, grain string, bucket_start timestamp, samples long, total long, "
        "min long, max long, last_ts timestamp, last_seq long, last long, hour long"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = HourlyTable(spark, path, self.SCHEMA, outer=["grain"])

    def merge(self, samples_df: DataFrame, through: int) -> None:
        """Merge samples with ``seq <= through``, overwriting only the affected hour partitions.

        Batches must arrive in ascending ``seq`` order. Samples at or below the stored high-water
        mark are skipped as duplicates.
        """
        batch_df = _filter_after_seq(samples_df, self.table.mark("seq")).filter(
            col("seq") <= through
        )
        affected_hours = {
            hour_label_at(hour)
            for hour in get_max_seq_by_hour(batch_df.filter("value is not null"))
        }
        buckets = [
            struct(
                lit(grain).alias("grain"),
                window_start("ts", size).alias("bucket_start"),
            )
            for grain, size in self.GRAINS.items()
        ]
        updates_df = (
            get_valid_samples(batch_df)
            .select("*", inline(array(buckets)))
            .selectExpr(
                "series_id",
                "grain",
                "bucket_start",
                "1L as samples",
                *[f"value as {name}" for name in ("total", "min", "max", "last")],
                "ts as last_ts",
                "seq as last_seq",
            )
        )
        existing_df = self.table.read(affected_hours.__contains__).drop("hour")
        merged_df = self._combine(updates_df.unionByName(existing_df))
        self.table.replace(affected_hours.__contains__, merged_df, {"seq": through})

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("series_id", "grain", "bucket_start").agg(
            F.sum("samples").alias("samples"),
            F.sum("total").alias("total"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            expr("max(struct(last_ts, last_seq, last)) as newest"),
        )
        return merged_df.select(
            "*", "newest.*", hour_partition_value("bucket_start").alias("hour")
        )


def _filter_after_seq(df: DataFrame, seq: int | None) -> DataFrame:
    return df if seq is None else df.filter(col("seq") > seq)
