"""Periodic reports: one message per live series per tick, whether or not the series changed.

Most reports repeat the previous one, so readings and JSON are computed once per *span*, a range of
ticks over which a series is unchanged. Only the final step explodes spans into one row per tick.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_millis,
    unix_seconds,
)

from ticktally.functions.clock import MINUTE, next_tick, shift
from ticktally.functions.json_text import allow_duplicate_json_keys
from ticktally.functions.messages import (
    METRIC_KINDS,
    message_prefix,
    message_json,
    message_suffix,
    value_json,
)
from ticktally.functions.statistics import STATISTICS
from ticktally.operators.metrics import METER_SPAN, histogram_at_ticks, last_sample
from ticktally.operators.ranges import explode_ticks, spread_by
from ticktally.operators.registry import is_add_event, get_latest_events, with_envelope
from ticktally.operators.samples import get_valid_samples
from ticktally.sources.tables import read_table


@dataclass(frozen=True)
class MetricInputs:
    """The lifecycle log and sample tables. Tables that no requested kind needs may be omitted."""

    lifecycle: DataFrame
    samples: DataFrame | None = None
    gauges: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> MetricInputs:
        table_names = ("metric_lifecycle", "metric_samples", "gauge_samples")
        return cls(*[read_table(spark, data_dir, name) for name in table_names])

    def latest_time(self) -> DataFrame:
        """Return a single row with the maximum ``ts`` across all tables."""
        tables = (self.lifecycle, self.samples, self.gauges)
        timestamp_dfs = [table.select("ts") for table in tables if table is not None]
        return reduce(DataFrame.union, timestamp_dfs).agg(F.max("ts").alias("ts"))


@dataclass(frozen=True)
class Schedule:
    """The ticks to report: the multiples of ``every`` from ``first`` through ``last``.

    ``first`` and ``last`` are epoch seconds, and ``every`` is in seconds. Without ``first``,
    reports begin with the first registration.
    """

    last: int
    first: int | None = None
    every: int = MINUTE

    def __post_init__(self):
        if self.every < 1 or self.last % self.every or (self.first or 0) % self.every:
            raise ValueError(f"ticks must be multiples of a positive interval: {self}")

    @classmethod
    def covering(cls, inputs: MetricInputs, every: int = MINUTE) -> Schedule:
        """Create a schedule that ends at the first tick after the latest input timestamp."""
        last_tick = (
            inputs.latest_time().select(unix_seconds(next_tick("ts", every))).first()[0]
        )
        return cls(last_tick or 0, every=every)

    @classmethod
    def within(cls, start: int | None, end: int, every: int = MINUTE) -> Schedule:
        """Create a schedule from ``start`` through ``end``, which need not be tick-aligned."""
        first_tick = None if start is None else start + -start % every
        return cls(end - end % every, first_tick, every)

    def due(self, ts: Column | str) -> Column:
        """Return the first tick whose report includes an event at ``ts``."""
        tick = next_tick(ts, self.every)
        return tick if self.first is None else greatest(tick, _to_timestamp(self.first))

    def assign(self, df: DataFrame) -> DataFrame:
        """Keep rows before the last tick and add the first ``tick`` that reports each one."""
        return df.filter(col("ts") < _to_timestamp(self.last)).withColumn(
            "tick", self.due("ts")
        )


def build_reading_spans(
    inputs: MetricInputs, schedule: Schedule, kinds: Sequence[str] = METRIC_KINDS
) -> DataFrame:
    """Return one row per live series and range of ticks over which its report is unchanged.

    A row has ``series_id``, ``first_tick``, ``last_tick``, the active registration
    (``reporter_id``, ``type``, ``name``, ``host``, ``metric``), the metric values of the requested
    kinds, and those of its own kind as JSON in ``value``. Readings cover all earlier samples:
    removing and re-adding a series does not reset its state.
    """
    change_dfs = [_registration_changes(inputs.lifecycle, schedule)]
    state_aggs = {"registration": F.last("registration", True)}
    if sum_kinds := [kind for kind in kinds if kind in ("counter", "meter")]:
        change_dfs.append(
            _sum_changes(
                _filter_samples_by_kind(inputs, sum_kinds), schedule, "meter" in kinds
            )
        )
        state_aggs |= {"total": F.sum("total"), "recent": F.sum("recent")}
    if "gauge" in kinds:
        allow_duplicate_json_keys(inputs.lifecycle.sparkSession)
        change_dfs.append(_gauge_changes(inputs.gauges, schedule))
        state_aggs["gauge"] = F.last("gauge", True)
    if "histogram" in kinds:
        change_dfs.append(
            _histogram_changes(_filter_samples_by_kind(inputs, ["histogram"]), schedule)
        )
        state_aggs["histogram"] = F.last("histogram", True)

    timeline_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), change_dfs
    )
    series_window = Window.partitionBy("series_id").orderBy("tick")
    span_end = shift(lead("tick").over(series_window), -schedule.every)
    spans_df = (
        spread_by(timeline_df, ["series_id"])
        .select(
            "series_id",
            col("tick").alias("first_tick"),
            least(span_end, _to_timestamp(schedule.last)).alias("last_tick"),
            *[agg.over(series_window).alias(name) for name, agg in state_aggs.items()],
        )
        .select(
            "series_id", "first_tick", "last_tick", "registration.*", *_figures(kinds)
        )
        .filter(is_add_event(kinds) & expr("first_tick <= last_tick"))
    )
    return spans_df.drop("action").withColumn("value", value_json(kinds))


def explode_reports(
    spans_df: DataFrame, schedule: Schedule, cluster: Column | str | None = None
) -> DataFrame:
    """Explode spans by ``tick``, adding ``cluster``, ``time_stamp`` and the JSON ``message``."""
    rendered_df = spans_df.withColumn(
        "cluster", lit(cluster).cast("string")
    ).withColumns({"_head": message_prefix(), "_tail": message_suffix()})
    return (
        explode_ticks(rendered_df, "first_tick", "last_tick", schedule.every)
        .withColumn("time_stamp", unix_millis("tick"))
        .withColumn("message", message_json(col("_head"), col("_tail")))
        .drop("first_tick", "last_tick", "_head", "_tail")
    )


def _to_timestamp(epoch_seconds: int) -> Column:
    return expr(f"timestamp_seconds({epoch_seconds})")


def _filter_samples_by_kind(inputs: MetricInputs, kinds: Sequence[str]) -> DataFrame:
    """Return the valid samples of series that were ever registered as one of ``kinds``."""
    series_df = (
        inputs.lifecycle.filter(is_add_event(kinds)).select("series_id").distinct()
    )
    return get_valid_samples(inputs.samples, series_df)


def _registration_changes(lifecycle_df: DataFrame, schedule: Schedule) -> DataFrame:
    events_df = with_envelope(
        get_latest_events(schedule.assign(lifecycle_df), by=["series_id", "tick"])
    )
    registration = struct("action", "reporter_id", "type", "name", "host", "metric")
    return events_df.select("series_id", "tick", registration.alias("registration"))


def _sum_changes(
    samples_df: DataFrame, schedule: Schedule, with_rate: bool
) -> DataFrame:
    """Return deltas to the cumulative ``total`` and to the sliding-window sum ``recent``."""
    expiry_tick = schedule.due(shift("ts", METER_SPAN)) if with_rate else col("tick")
    sums_df = (
        schedule.assign(samples_df)
        .groupBy("series_id", col("tick").alias("enters"), expiry_tick.alias("leaves"))
        .agg(F.sum("value").alias("amount"))
        .withColumn("metered", expr("if(enters < leaves, amount, 0)"))
    )
    deltas_sql = "stack(2, enters, amount, metered, leaves, 0L, -metered) as (tick, total, recent)"
    return sums_df.selectExpr("series_id", deltas_sql).filter(
        "total != 0 or recent != 0"
    )


def _gauge_changes(gauges_df: DataFrame, schedule: Schedule) -> DataFrame:
    return (
        schedule.assign(gauges_df)
        .groupBy("series_id", "tick")
        .agg(last_sample().alias("gauge"))
    )


def _histogram_changes(samples_df: DataFrame, schedule: Schedule) -> DataFrame:
    readings_df = histogram_at_ticks(schedule.assign(samples_df), ["series_id"])
    return readings_df.select(
        "series_id", "tick", struct(*STATISTICS).alias("histogram")
    )


# SQL that derives each kind's values from the series state, which is null before the first sample.
_VALUE_EXPRS_BY_KIND = {
    "counter": {"count": "coalesce(total, 0)"},
    "meter": {
        "count": "coalesce(total, 0)",
        "rate": f"coalesce(recent, 0) / {METER_SPAN}",
    },
    "gauge": {"reading": "gauge.value"},
    "histogram": {name: f"histogram.{name}" for name in STATISTICS}
    | {"count": "coalesce(histogram.count, 0)"},
}


def _figures(kinds: Sequence[str]) -> list[Column]:
    """Return one column per metric value, null for kinds to which it does not apply."""
    cases: dict[str, str] = {}
    for kind in kinds:
        for name, value_sql in _VALUE_EXPRS_BY_KIND[kind].items():
            cases[name] = f"{cases.get(name, '')} when '{kind}' then {value_sql}"
    return [
        expr(f"case registration.type {case} end as {name}")
        for name, case in cases.items()
    ]
