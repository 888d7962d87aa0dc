"""Explode ranges into one row per integer or tick."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, timestamp_seconds, unix_seconds

# Ranges are exploded in chunks of this many elements to limit array size.
CHUNK_SIZE = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions ahead of an explode, by ``keys`` if any.

    Without an explicit count, Spark would coalesce into a few partitions based on pre-explode size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def explode_range(
    rows: DataFrame,
    name: str,
    first: Column,
    last: Column,
    step: int = 1,
    spread: bool = False,
) -> DataFrame:
    """Explode the inclusive range from ``first`` to ``last`` into column ``name``.

    Empty ranges produce no rows. With ``spread``, a long range's chunks are repartitioned across
    tasks.
    """
    chunks_df = (
        rows.withColumns({"_first": first, "_last": last})
        .filter("_first <= _last")
        .withColumn(
            "_first", expr(f"explode(sequence(_first, _last, {CHUNK_SIZE * step}L))")
        )
    )
    if spread:
        chunks_df = spread_by(chunks_df, [])
    sequence_sql = (
        f"sequence(_first, least(_first + {(CHUNK_SIZE - 1) * step}L, _last), {step}L)"
    )
    return chunks_df.withColumn(name, explode(expr(sequence_sql))).drop(
        "_first", "_last"
    )


def explode_ticks(
    rows: DataFrame,
    first: Column | str,
    last: Column | str,
    every: int,
    name: str = "tick",
) -> DataFrame:
    """Explode each row into one row per tick from ``first`` to ``last``, inclusive."""
    seconds_df = explode_range(
        rows, name, unix_seconds(first), unix_seconds(last), every
    )
    return seconds_df.withColumn(name, timestamp_seconds(name))
