"""Event log and snapshots of the reporter's registrations and samples.

A late row can change any past reading, so all rows are stored, partitioned by hour. To avoid a full
scan, each reporting cycle starts from the *current* snapshot, which holds the few rows per series
that later readings depend on, and adds the rows received since. A series is replayed only if it has
a row too old for that snapshot: from an *older* snapshot if possible, otherwise from its first row.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ticktally.functions.clock import HOUR, MINUTE, hour_partition_value, hour_label_at
from ticktally.functions.statistics import HISTOGRAM_SIZE
from ticktally.operators.joins import lookup_join
from ticktally.operators.metrics import METER_SPAN, get_latest_samples
from ticktally.operators.registry import REGISTRATION_COLUMNS, filter_registry_events
from ticktally.operators.reports import MetricInputs
from ticktally.operators.samples import get_valid_samples
from ticktally.sinks.files import BatchLog
from ticktally.sinks.tables import CommitLog, HourlyTable
from ticktally.sources.storage import Scratch
from ticktally.sources.tables import SCHEMAS

# Allowed lateness for the current and older snapshots, respectively.
SLIGHT_LATENESS = MINUTE
USUAL_LATENESS = 2 * HOUR

# The ``action`` value of a snapshot row that holds the sum of its series' samples.
_SUM_ORIGIN = "sum"

_SCHEMA = f"{SCHEMAS['metric_lifecycle']}, value long, reading string, origin string, hour long"


def merge_inputs(inputs: MetricInputs) -> DataFrame:
    """Union the three inputs into one DataFrame of events, tagged by ``origin``."""
    events = inputs.lifecycle.withColumn("origin", lit("lifecycle"))
    gauges = inputs.gauges.withColumnRenamed("value", "reading")
    for origin, df in (("samples", inputs.samples), ("gauges", gauges)):
        events = events.unionByName(df.withColumn("origin", lit(origin)), True)
    return events


def split_inputs(events: DataFrame) -> MetricInputs:
    """Split events by ``origin``; the inverse of ``merge_inputs``."""
    base_cols = ("seq", "series_id", "ts")
    return MetricInputs(
        events.filter("origin = 'lifecycle'").select(
            *base_cols, "action", *REGISTRATION_COLUMNS
        ),
        events.filter("origin = 'samples'").select(*base_cols, "value"),
        events.filter("origin = 'gauges'").selectExpr(*base_cols, "reading as value"),
    )


class MetricJournal:
    """Full event log. Snapshots record their compaction cutoff (``before``) and last ``batch``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._events = BatchLog(spark, f"{path}/events", _SCHEMA, ["hour", "origin"])
        self._current = HourlyTable(spark, f"{path}/current", _SCHEMA, outer=["origin"])
        self._older = HourlyTable(spark, f"{path}/older", _SCHEMA, outer=["origin"])
        self._filed = CommitLog(spark, f"{path}/filed")

    def append(self, events: DataFrame, batch_id: int) -> tuple[int, int] | None:
        """Append a batch and return its min and max time in epoch seconds, or None if empty."""
        earliest, latest, has_histograms = events.selectExpr(
            "unix_seconds(min(ts))",
            "unix_seconds(max(ts))",
            "bool_or(type <=> 'histogram')",
        ).first()
        if earliest is None:
            return None
        self._events.append(
            events.withColumn("hour", hour_partition_value("ts")), batch_id
        )
        pending = self._pending
        self._filed.commit(
            batch=batch_id,
            earliest=min(earliest, pending.get("earliest", earliest)),
            histograms=has_histograms or pending.get("histograms", False),
        )
        return earliest, latest

    def read_batch(self, batch_id: int, time_range: tuple[int, int]) -> MetricInputs:
        """Read one batch using the time range from ``append``. Each input is scanned separately."""
        min_hour, max_hour = map(hour_label_at, time_range)
        events = self._events.read(
            lambda hour: min_hour <= int(hour) <= max_hour, numbered=True
        )
        return split_inputs(events.filter(col("batch") == batch_id))

    def read(self) -> DataFrame:
        """Return events equivalent to the full history for every pending or revised tick."""
        if self._current.mark("batch") is None:
            return self._events.read()
        if not self._pending:
            return self._current.read()
        events = self._current.read().unionByName(self._arrivals())
        late = self._unfit_for(self._current)
        very_late = self._unfit_for(self._older)
        if late is None and very_late is None:
            return events
        events = _replace_series_events(events, late, self._from_older())
        return self._scratch.replace(
            _replace_series_events(events, very_late, self._events.read())
        )

    def settle(self, events: DataFrame, watermark: int) -> None:
        """Advance the snapshots using the output of ``read``.

        All ticks up to ``watermark`` must already have been reported.
        """
        batch_id = self._filed.latest.get("batch")
        if batch_id is None:
            return
        cutoff = (watermark - USUAL_LATENESS) // HOUR * HOUR
        very_late = self._unfit_for(self._older)
        if very_late is not None or cutoff != self._older.mark("before"):
            history = _replace_series_events(
                self._from_older(), very_late, self._events.read()
            )
            _write_snapshot(
                self._older, _compact_events(history, cutoff), cutoff, batch_id
            )
        cutoff = watermark - SLIGHT_LATENESS - METER_SPAN
        recent = events.filter(f"ts >= timestamp_seconds({cutoff})")
        current = recent.unionByName(
            _compact_events(events, cutoff), allowMissingColumns=True
        )
        _write_snapshot(self._current, current, cutoff, batch_id)

    @cached_property
    def _scratch(self) -> Scratch:
        return Scratch(self._spark)

    @property
    def _pending(self) -> dict:
        """Commit metadata for batches not yet in the current snapshot; empty if there are none."""
        last_commit = self._filed.latest
        return (
            {}
            if last_commit.get("batch") == self._current.mark("batch")
            else last_commit
        )

    def _arrivals(self) -> DataFrame:
        min_hour = hour_label_at(self._pending["earliest"])
        events = self._events.read(lambda hour: int(hour) >= min_hour, numbered=True)
        batch_id = self._current.mark("batch")
        return events.filter(
            col("batch") > (-1 if batch_id is None else batch_id)
        ).drop("batch")

    def _from_older(self) -> DataFrame:
        if self._older.mark("before") is None:
            return self._events.read()
        min_hour = hour_label_at(self._older.mark("before"))
        return self._events.read(lambda hour: int(hour) >= min_hour).unionByName(
            self._older.read()
        )

    def _unfit_for(self, snapshot: HourlyTable) -> DataFrame | None:
        """Return the series whose pending rows invalidate the snapshot, or None if there are none.

        These series have a row that is too old, or became a histogram after their samples were
        compacted to a sum.
        """
        if not self._pending or snapshot.mark("before") is None:
            return None
        late_cutoff = snapshot.mark("before") + METER_SPAN
        has_old_rows = self._pending["earliest"] < late_cutoff
        if not has_old_rows and not self._pending["histograms"]:
            return None
        pending_events = self._arrivals()
        summed = snapshot.read().filter(
            f"origin = 'samples' and action = '{_SUM_ORIGIN}'"
        )
        histograms = pending_events.filter(
            "origin = 'lifecycle' and type = 'histogram'"
        )
        stale = _filter_by_series(histograms, summed).union(
            pending_events.filter(f"ts < timestamp_seconds({late_cutoff})")
        )
        return (
            stale.select("series_id").distinct()
            if has_old_rows or not stale.isEmpty()
            else None
        )


def _filter_by_series(
    events: DataFrame, series: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(events, series.select("series_id"), ["series_id"], how)


def _replace_series_events(
    events: DataFrame, series: DataFrame | None, history: DataFrame
) -> DataFrame:
    """Replace the events of the given ``series`` with their rows from ``history``."""
    if series is None:
        return events
    return _filter_by_series(events, series, "left_anti").unionByName(
        _filter_by_series(history, series)
    )


def _write_snapshot(
    snapshot: HourlyTable, events: DataFrame, cutoff: int, batch_id: int
) -> None:
    snapshot_df = events.withColumn("hour", lit(hour_label_at(cutoff)))
    snapshot.replace(
        lambda hour: True, snapshot_df, {"before": cutoff, "batch": batch_id}
    )


def _compact_events(events: DataFrame, cutoff: int) -> DataFrame:
    """Compact the events before ``cutoff``.

    Each series keeps its latest lifecycle event, its latest gauge sample and its compacted samples.
    A series registered only with non-histogram types keeps just the sum of its samples.
    """
    past = split_inputs(events.filter(f"ts < timestamp_seconds({cutoff})"))
    registered = filter_registry_events(split_inputs(events).lifecycle).groupBy(
        "series_id"
    )
    non_histograms = registered.agg(
        expr("bool_and(type != 'histogram') as plain")
    ).filter("plain")
    sums = (
        get_valid_samples(_filter_by_series(past.samples, non_histograms))
        .groupBy("series_id")
        .agg(
            F.max("seq").alias("seq"),
            F.max("ts").alias("ts"),
            F.sum("value").alias("value"),
        )
        .withColumn("action", lit(_SUM_ORIGIN))
    )
    histogram_samples = _compact_histogram_samples(
        get_valid_samples(_filter_by_series(past.samples, non_histograms, "left_anti"))
    )
    return merge_inputs(
        MetricInputs(
            get_latest_samples(
                filter_registry_events(past.lifecycle), ["series_id"], 1
            ).drop("age"),
            sums.unionByName(histogram_samples, allowMissingColumns=True),
            get_latest_samples(past.gauges, ["series_id"], 1).drop("age"),
        )
    )


def _compact_histogram_samples(samples: DataFrame) -> DataFrame:
    """Return the samples each histogram retains, plus one row with the sum of the evicted samples.

    The sum row replaces the latest evicted sample, so counts stay correct and the row never enters
    the histogram.
    """
    latest = get_latest_samples(samples, ["series_id"], HISTOGRAM_SIZE + 1)
    totals = samples.groupBy("series_id").agg(F.sum("value").alias("total"))
    subtotal = expr("sum(value) over (partition by series_id)")
    compacted = lookup_join(
        latest.withColumn("kept", subtotal), totals, ["series_id"]
    ).withColumn(
        "value", expr(f"if(age > {HISTOGRAM_SIZE}, value + total - kept, value)")
    )
    return compacted.select(samples.columns)
