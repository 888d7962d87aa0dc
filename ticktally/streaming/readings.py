"""Jobs that maintain tables of current metric readings from sample streams.

Samples can be arbitrarily late, out of order or duplicated, so sums keep every ``seq`` in state for
deduplication. Latest values and histograms do not need that state.

A series may be registered after its first samples arrive, so the stored tables also include
unregistered series and are filtered by metric type on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from ticktally.functions.json_text import parse_json_number
from ticktally.functions.statistics import HISTOGRAM_SIZE, STATISTICS_SCHEMA
from ticktally.operators.hooks import WindowAggregators
from ticktally.operators.joins import lookup_join
from ticktally.operators.metrics import (
    METER_SPAN,
    METER_STEP,
    gauge,
    histogram_with_samples,
)
from ticktally.operators.samples import select_series_by_type, get_valid_samples
from ticktally.sinks.tables import KeyedTable
from ticktally.streaming.copies import samples_once
from ticktally.streaming.run import StreamRun, drain_batch
from ticktally.streaming.running import running_sums


def keep_counter_totals(
    samples: DataFrame, series: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain each counter's exact total, sample count and latest sample time."""
    schema = "series_id long, count long, samples long, updated_at timestamp"
    table = KeyedTable(
        samples.sparkSession, run.folder("totals"), schema, ["series_id"]
    )
    totals = (
        samples_once(samples)
        .groupBy("series_id")
        .agg(
            F.sum("value").alias("count"),
            count("*").alias("samples"),
            F.max("ts").alias("updated_at"),
        )
    )
    run.upsert(totals, table)
    return _filter_by_kind(table.read(), series, "counter")


def keep_meter_rates(
    samples: DataFrame, series: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain each meter's trailing rate per tick. Late samples update the affected ticks."""
    schema = "series_id long, tick timestamp, rate double"
    keys = ["series_id", "tick"]
    table = KeyedTable(
        samples.sparkSession, run.folder("rates"), schema, keys, time="tick"
    )
    window = F.window("ts", f"{METER_SPAN} seconds", f"{METER_STEP} seconds")
    sums = (
        samples_once(samples)
        .groupBy("series_id", window)
        .agg(F.sum("value").alias("events"))
    )
    rate_expr = f"events / {METER_SPAN} as rate"
    run.upsert(sums.selectExpr("series_id", "window.end as tick", rate_expr), table)
    return _filter_by_kind(table.read(), series, "meter")


def append_running_sums(samples: DataFrame, run: StreamRun) -> DataFrame:
    """Append each sample with its series' running sum, in arrival order."""
    totals = running_sums(samples_once(samples), run, ["series_id"], ["seq"], "value")
    return totals.select("seq", "series_id", "total")


def keep_gauge_readings(gauges: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain each gauge's latest sample, of any value type. Older samples never overwrite it."""
    schema = "series_id long, ts timestamp, seq long, value string, number double"
    table = KeyedTable(
        gauges.sparkSession, run.folder("readings"), schema, ["series_id"]
    )
    latest = gauge(gauges, ["series_id"])
    run.upsert(latest.withColumn("number", parse_json_number(col("value"))), table)
    return table.read()


def keep_histograms(
    samples: DataFrame, series: DataFrame, run: StreamRun, *, size: int = HISTOGRAM_SIZE
) -> DataFrame:
    """Maintain each histogram's latest ``size`` samples and their statistics.

    A duplicate either matches a retained sample and is dropped, or is too old to affect the result.
    """
    run.pin(samples.sparkSession, size=size)
    samples_field = "samples array<struct<ts timestamp, seq long, value long>>"
    schema = f"series_id long, {samples_field}, {STATISTICS_SCHEMA}"
    table = KeyedTable(
        samples.sparkSession, run.folder("histograms"), schema, ["series_id"]
    )
    non_histograms = series.filter("type != 'histogram'").select("series_id")

    def merge_histograms(partials: DataFrame) -> DataFrame:
        exploded = partials.repartition("series_id").select(
            "series_id", inline("samples")
        )
        return histogram_with_samples(exploded.distinct(), ["series_id"], size)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        eligible = get_valid_samples(
            lookup_join(batch, non_histograms, ["series_id"], "left_anti")
        )
        updates = histogram_with_samples(eligible, ["series_id"], size)
        table.merge(
            updates.select("series_id", "samples"),
            merge_histograms,
            {"batch": batch_id},
        )

    run.consume(samples, process_batch)
    return _filter_by_kind(table.read().drop("samples"), series, "histogram")


def run_window_folds(
    stream: DataFrame, run: StreamRun, aggs: WindowAggregators
) -> DataFrame:
    """Run custom window aggregators on a stream, persisting accumulators to include late rows."""
    run.pin(stream.sparkSession, **aggs.settings)
    key_schema = stream.select(aggs.keys).schema.toNullable().toDDL()
    schema = f"{key_schema}, window_micros long, accumulators binary"
    start = "timestamp_micros(window_micros)"
    table = KeyedTable(
        stream.sparkSession, run.folder("accumulators"), schema, aggs.group, start
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        if table.has_applied(commit_metadata):
            drain_batch(batch)
        else:
            table.merge(aggs.partials(batch), aggs.merged, commit_metadata)

    run.consume(stream, process_batch)
    return aggs.results(table.read())


def _filter_by_kind(df: DataFrame, series: DataFrame, metric_type: str) -> DataFrame:
    return lookup_join(
        df, select_series_by_type(series, metric_type), ["series_id"], "left_semi"
    )
