"""Attribute each sample to the host its series was registered on at the sample's timestamp.

A late add or remove event can reassign any past sample, so samples are stored partitioned by
window. A *cell* is a (series, window) pair. Each batch recomputes only the affected cells and
applies the delta from their stored contributions to the host totals. Duplicate samples fall in the
same cell, so deduplication needs no streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_seconds, when

from ticktally.functions.clock import MINUTE, window_start
from ticktally.functions.naming import variable
from ticktally.operators.joins import lookup_join
from ticktally.operators.ordered import as_of_join
from ticktally.operators.registry import is_add_event, filter_registry_events
from ticktally.sinks.files import BatchLog
from ticktally.sinks.tables import KeyedTable, HighWaterMarks
from ticktally.sources.storage import cached
from ticktally.sources.tables import SCHEMAS
from ticktally.streaming.run import StreamRun

LOAD_KINDS = ("counter", "meter")

_CELL_KEYS = ["series_id", "window_start"]
_LOAD_KEYS = ["host", "metric_name", "window_start"]
_CONTRIBUTION_KEYS = ["series_id", *_LOAD_KEYS]
_MEASURE_COLUMNS = ["series", "samples", "total"]
_LOAD_SCHEMA = "host string, metric_name string, window_start timestamp, series long, samples long, total long"
_EVENT_SCHEMA = (
    "seq long, series_id long, ts timestamp, host string, metric_name string"
)


def keep_host_loads(
    lifecycle: DataFrame, samples: DataFrame, run: StreamRun, *, size: int = 10 * MINUTE
) -> DataFrame:
    """Maintain counter and meter totals per host and window, correcting for late registrations."""
    run.pin(lifecycle.sparkSession, size=size)
    state = _HostLoadState(lifecycle.sparkSession, run, size)
    # Samples that follow an event with a null host are left unattributed.
    host = when(is_add_event(LOAD_KINDS), variable("host", "")).alias("host")
    events_df = filter_registry_events(lifecycle).select(
        "seq", "series_id", "ts", host, "metric_name"
    )
    valid_samples_df = samples.filter("value is not null")
    run.consume(
        events_df.unionByName(valid_samples_df, allowMissingColumns=True), state.apply
    )
    return state.loads.read()


class _HostLoadState:
    """Stores event and sample history, per-cell contributions, and the aggregated ``loads``."""

    def __init__(self, spark: SparkSession, run: StreamRun, size: int):
        self._window = window_start("ts", size)
        self._events = BatchLog(spark, run.folder("events"), _EVENT_SCHEMA)
        sample_schema = f"{SCHEMAS['metric_samples']}, slot long"
        self._samples = BatchLog(spark, run.folder("samples"), sample_schema, ["slot"])
        contribution_schema = f"series_id long, {_LOAD_SCHEMA}"
        self._shares = KeyedTable(
            spark,
            run.folder("shares"),
            contribution_schema,
            _CONTRIBUTION_KEYS,
            "window_start",
        )
        self.loads = KeyedTable(
            spark, run.folder("loads"), _LOAD_SCHEMA, _LOAD_KEYS, "window_start"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        marks = {"batch": batch_id}
        if self._shares.has_applied(marks):
            return
        samples = batch_df.filter("value is not null")
        self._samples.append(
            samples.withColumn("slot", unix_seconds(self._window)), batch_id
        )
        self._events.append(batch_df.filter("value is null"), batch_id)
        with cached(
            self._touched(samples, self._events.read_batch(batch_id))
        ) as cells_df:
            window_starts = (
                cells_df.select(unix_seconds("window_start")).distinct().collect()
            )
            slots = {slot for (slot,) in window_starts}
            previous_df = lookup_join(
                self._shares.read_hours(slots), cells_df, _CELL_KEYS, "left_semi"
            )
            stored_samples_df = self._samples.read(
                lambda slot: int(slot) in slots
            ).drop("slot")
            affected_samples_df = lookup_join(
                stored_samples_df.withColumn("window_start", self._window),
                cells_df,
                _CELL_KEYS,
                "left_semi",
            )
            with cached(affected_samples_df.distinct()) as deduped_df, cached(
                self._credit(deduped_df, cells_df)
            ) as current_df:
                self._settle(previous_df, current_df, marks)

    def _touched(self, samples: DataFrame, events_df: DataFrame) -> DataFrame:
        """Return the cells to recompute.

        These are cells with new samples, plus each series' stored cells from the window of its
        earliest new event onward.
        """
        cells_df = samples.select("series_id", self._window.alias("window_start"))
        min_start = events_df.agg(unix_seconds(F.min(self._window))).first()[0]
        if min_start is not None:
            changed_series_df = events_df.groupBy("series_id").agg(
                F.min(self._window).alias("since")
            )
            contributions_df = lookup_join(
                self._shares.read_from(min_start), changed_series_df, ["series_id"]
            )
            cells_df = cells_df.union(
                contributions_df.filter("window_start >= since").select(_CELL_KEYS)
            )
        return cells_df.distinct()

    def _credit(self, samples: DataFrame, cells_df: DataFrame) -> DataFrame:
        events_df = lookup_join(
            self._events.read(),
            cells_df.select("series_id"),
            ["series_id"],
            "left_semi",
        )
        owner = struct("host", "metric_name")
        return (
            as_of_join(samples, events_df.distinct(), ["series_id"], owner, "owner")
            .select(*_CELL_KEYS, "owner.*", "value")
            .groupBy(_CONTRIBUTION_KEYS)
            .agg(
                *map(
                    expr, ("1L as series", "count(*) as samples", "sum(value) as total")
                )
            )
        )

    def _settle(
        self, previous_df: DataFrame, current_df: DataFrame, marks: HighWaterMarks
    ) -> None:
        """Apply contribution deltas to the host totals, then upsert the new contributions.

        Contributions are committed last so that a replayed batch computes the same deltas.
        """
        retractions_df = previous_df.withColumns(
            {name: -col(name) for name in _MEASURE_COLUMNS}
        )
        deltas_df = _sum_measures(
            current_df.unionByName(retractions_df).filter("host is not null"),
            _LOAD_KEYS,
        )
        is_empty = col("samples") == 0
        with cached(
            deltas_df.filter("series != 0 or samples != 0 or total != 0")
        ) as changes_df:
            totals_df = _sum_measures(
                changes_df.unionByName(self.loads.read(changes_df)), _LOAD_KEYS
            )
            self.loads.upsert(totals_df, marks, is_empty)
        zeroed_df = previous_df.withColumns(dict.fromkeys(_MEASURE_COLUMNS, lit(0)))
        self._shares.upsert(
            _sum_measures(current_df.unionByName(zeroed_df), _CONTRIBUTION_KEYS),
            marks,
            is_empty,
        )


def _sum_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
