"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ticktally.llm.arrays import find_run_offsets, chunk_texts
from ticktally.session import set_if_unset

# Broadcast threshold for rows with a few numeric columns, about 64 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000

# Bytes of text converted to arrays per chunk, sized so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Maximum batch size sent to a Python worker. The executor and worker each buffer a few batches.
MAX_ARROW_BATCH_BYTES = 5 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit."""
    set_if_unset(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_ARROW_BATCH_BYTES)},
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls and invalid UTF-8 replaced, so it is safe to pass to Python."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of whole texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, CHUNK_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer cannot inline it into filters and run it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitized_text()
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and their group offsets.

    Unlike ``applyInArrow``, this has no per-group overhead. Keys must be numeric and non-null, and
    the caller must limit the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame to avoid a shuffle if its row count allows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def nest_columns(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten ``row`` and append ``result_columns``, which replace any columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(*[col("row")[name].alias(name) for name in names], *result_columns)
