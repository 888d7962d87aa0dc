"""Report history, bounded by downsampling and a retention period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_entries,
    map_filter,
    max_by,
    sort_array,
    struct,
)

from ticktally.functions.clock import (
    HOUR,
    MAX_EPOCH_MILLIS,
    MINUTE,
    hour_partition_value,
    hour_label_at,
)
from ticktally.operators.topic import label_map, valid_reports
from ticktally.sinks.tables import HourlyTable, HighWaterMarks

RETENTION_HOURS = 2
DOWNSAMPLE_WINDOW = 10 * MINUTE

_SOURCE_COLUMNS = ("cluster", "host", "type", "name", "labels")
_SCHEMA = (
    "cluster string, host string, type string, name string, "
    "labels array<struct<key:string,value:string>>, "
    "seq long, time_stamp long, rounds long, value string, tier string, hour long"
)


class ReportHistory:
    """Reports partitioned by ``tier`` and hour.

    The ``full`` tier is at full resolution. The ``thinned`` tier is downsampled, and each of its
    rows represents ``rounds`` reports. Every change is a single commit, so an interrupted job
    leaves the last committed state readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = HourlyTable(spark, path, _SCHEMA, outer=["tier"])

    def read(self) -> DataFrame:
        return self._table.read()

    def store(
        self, messages_df: DataFrame, high_water_marks: HighWaterMarks | None = None
    ) -> None:
        """Overwrite the history with the valid reports, deduplicating resends by latest arrival."""
        labels = map_filter(label_map(), lambda _, value: value.isNotNull())
        reports_df = valid_reports(messages_df).withColumns(
            {
                "labels": coalesce(sort_array(map_entries(labels)), array()),
                "value": col("raw"),
            }
        )
        latest_df = _newest(reports_df, col("time_stamp"), lit(1), "full")
        self._table.replace(lambda hour: True, latest_df, high_water_marks)

    def age(self, hour: datetime, retention_hours: int = RETENTION_HOURS) -> list[str]:
        """Downsample reports before ``hour`` to one per source per ten minutes; drop expired ones.

        Only partitions still in the ``full`` tier are read, and unaffected ones are not rewritten.
        Superseded files are deleted immediately if this instance wrote them. It does not own files
        from earlier runs, so their directories, which readers no longer need, are returned instead.
        """
        if hour.timestamp() % HOUR or retention_hours < 0:
            raise ValueError(
                "ageing needs the start of an hour, and a retention of 0 or more"
            )
        start = int(hour.timestamp())
        oldest_hour = hour_label_at(start - retention_hours * HOUR)
        current_hour = hour_label_at(start)
        expired = {label for label in self._table.hours() if label < oldest_hour}
        to_downsample = {
            label
            for label in self._table.hours(tier="full")
            if oldest_hour <= label < current_hour
        }
        if affected_hours := expired | to_downsample:
            window_start = expr(
                f"time_stamp - pmod(time_stamp, {DOWNSAMPLE_WINDOW * 1000})"
            )
            full_df = self._table.read(lambda label: label in to_downsample)
            downsampled_df = _newest(full_df, window_start, count("*"), "thinned")
            self._table.replace(lambda label: label in affected_hours, downsampled_df)
        return self._table.purge()


def _newest(
    reports_df: DataFrame, period: Column, report_count: Column, tier: str
) -> DataFrame:
    """Return the latest report per source and period, clamping ``hour`` to years 1970 to 9999."""
    latest = max_by(struct("seq", "time_stamp", "value"), struct("time_stamp", "seq"))
    clamped_ts = f"timestamp_millis(least(greatest(time_stamp, 0), {MAX_EPOCH_MILLIS}))"
    return (
        reports_df.groupBy(*_SOURCE_COLUMNS, period.alias("period"))
        .agg(latest.alias("last"), report_count.cast("long").alias("rounds"))
        .select(*_SOURCE_COLUMNS, "last.*", "rounds")
        .withColumns({"tier": lit(tier), "hour": hour_partition_value(clamped_ts)})
    )
