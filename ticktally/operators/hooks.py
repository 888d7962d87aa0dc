"""Hooks for user-defined Python functions.

Rows are transferred in Arrow batches and passed to the functions as dicts. Built-in expressions
are much faster, so use these hooks only for logic that built-ins cannot express.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticktally.functions.clock import window_start
from ticktally.operators.totals import WINDOW_SECONDS

OUTPUT_BATCH_ROWS = 10_000


class TimeWindow(NamedTuple):
    start: datetime
    end: datetime


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregate function. ``merge`` must be associative and commutative.

    An accumulator is any object that can be pickled. ``result_type`` is a Spark type name.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: str


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Map each row of a batch or streaming DataFrame to the tuples returned by ``func(row)``.

    If provided, ``setup`` runs once per task, before the first row, and its return value is passed
    as a second argument: ``func(row, setup_result)``.
    """
    column_names = df.columns

    def map_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        setup_args = (setup(),) if setup else ()
        for record in records:
            yield from func(dict(zip(column_names, record)), *setup_args)

    return _map_records(df, map_partition, StructType.fromDDL(schema))


def window_apply(
    windows_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Any, TimeWindow, Any], Iterable[tuple]],
    schema: str,
    value_col: str = "total",
) -> DataFrame:
    """Map each finalized window to the tuples returned by ``func(key, window, value)``.

    With multiple key columns the key is a tuple. Each window is one row, so no shuffle is needed.
    """

    def map_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for start, end, value, *key in records:
            key = key[0] if len(key) == 1 else tuple(key)
            yield from func(key, TimeWindow(start, end), value)

    input_df = windows_df.select("window_start", "window_end", value_col, *keys)
    return _map_records(input_df, map_partition, StructType.fromDDL(schema))


class WindowAggregators:
    """A set of named aggregators applied per key and tumbling window.

    Each task pre-aggregates its rows (map-side combine), so a group shuffles one accumulator per
    task regardless of its row count. Only one group is held in memory at a time.
    """

    def __init__(
        self,
        keys: Sequence[str],
        folds: dict[str, Aggregator],
        size: int = WINDOW_SECONDS,
    ):
        self.keys = list(keys)
        self.group = [*keys, "window_micros"]
        self._folds = dict(folds)
        self._size = size

    @property
    def settings(self) -> dict:
        """Settings that stored accumulators depend on. Rename an aggregator if its logic changes."""
        signatures = [f"{name} {agg.result_type}" for name, agg in self._folds.items()]
        return {"keys": self.keys, "size": self._size, "folds": signatures}

    def aggregate(self, df: DataFrame, value_col: str = "value") -> DataFrame:
        """Return the key columns, ``window_start`` and one result column per aggregator."""
        return self.results(self.partials(df, value_col))

    def partials(self, df: DataFrame, value_col: str = "value") -> DataFrame:
        """Compute partial aggregates per partition and group, as pickled ``accumulators``."""
        aggregators = list(self._folds.values())

        def accumulate(values: Iterator) -> tuple:
            state = [agg.create() for agg in aggregators]
            for value in values:
                state = [agg.add(acc, value) for agg, acc in zip(aggregators, state)]
            return (pickle.dumps(state),)

        window_micros = unix_micros(window_start("ts", self._size)).alias(
            "window_micros"
        )
        values_df = df.select(*self.keys, window_micros, value_col)
        return self._reduce(values_df, accumulate, "accumulators binary")

    def merged(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group, which can be stored and merged again."""
        aggregators = list(self._folds.values())
        return self._reduce(
            partials_df.repartition(*self.group),
            lambda states: (pickle.dumps(_merge_accumulators(aggregators, states)),),
            "accumulators binary",
        )

    def results(self, partials_df: DataFrame) -> DataFrame:
        """Merge each group's accumulators and compute the final results."""
        aggregators = list(self._folds.values())

        def finalize(states: Iterator[bytes]) -> tuple:
            return tuple(
                agg.result(acc)
                for agg, acc in zip(
                    aggregators, _merge_accumulators(aggregators, states)
                )
            )

        schema = ", ".join(
            f"`{name}` {agg.result_type}" for name, agg in self._folds.items()
        )
        results_df = self._reduce(
            partials_df.repartition(*self.group), finalize, schema
        )
        start = timestamp_micros("window_micros").alias("window_start")
        return results_df.select(*self.keys, start, *self._folds)

    def _reduce(
        self, df: DataFrame, reducer: Callable[[Iterator], tuple], schema: str
    ) -> DataFrame:
        """Reduce the last column of each group with ``reducer``, within each partition."""

        def reduce_partition(records: Iterator[tuple]) -> Iterator[tuple]:
            get_value = itemgetter(-1)
            for group_key, group_records in groupby(records, key=itemgetter(slice(-1))):
                yield group_key + reducer(map(get_value, group_records))

        fields = df.schema.fields[:-1] + StructType.fromDDL(schema).fields
        return _map_records(
            df.sortWithinPartitions(*self.group), reduce_partition, StructType(fields)
        )


def instrument(
    df: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, Observation | None]:
    """Attach named aggregate metrics to a DataFrame, leaving its rows unchanged.

    In batch mode, the returned observation holds the metrics once an action has run. In streaming
    mode, they appear under ``name`` in each batch's progress. Spark counts tasks exactly once only
    in a job's final stage, so metrics observed before a shuffle double-count work redone on failure.
    """
    metric_exprs = [expr.alias(metric_name) for metric_name, expr in metrics.items()]
    if df.isStreaming:
        return df.observe(name, *metric_exprs), None
    observation = Observation(name)
    return df.observe(observation, *metric_exprs), observation


def _merge_accumulators(aggregators: list[Aggregator], states: Iterator[bytes]) -> list:
    merged = pickle.loads(next(states))
    for state in states:
        merged = [
            agg.merge(a, b)
            for agg, a, b in zip(aggregators, merged, pickle.loads(state))
        ]
    return merged


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply a generator to each partition's rows as tuples, with one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python, batch.columns))
        )
        results = transform(records)
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _to_python(column: pa.Array) -> list:
    """Convert an Arrow array to a list, avoiding slow per-value conversion for common types."""
    dtype = column.type
    if pa.types.is_timestamp(dtype):
        encoded = column.dictionary_encode(null_encoding="encode")
        distinct_values = encoded.dictionary.to_pylist()
        return [distinct_values[index] for index in encoded.indices.to_numpy().tolist()]
    is_numeric = pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    if dtype in (pa.string(), pa.binary()) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
