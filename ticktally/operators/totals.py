"""Sums per key: overall, running, and per tumbling window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from ticktally.functions.clock import shift, window_start
from ticktally.operators.ordered import RunningSum, ordered_scan

WINDOW_SECONDS = 10


def keyed_sum(df: DataFrame, keys: Sequence[str], value_col: str = "n") -> DataFrame:
    """Return the ``total`` for each key of a batch or streaming DataFrame."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias("total"))


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str = "n"
) -> DataFrame:
    """Add the per-key running ``total``, including the current row. Batch only."""
    return ordered_scan(df, keys, order_by, total=RunningSum(value_col))


def tumbling(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    ts: str = "ts",
    size: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return ``window_start``, ``window_end``, keys and aggregates for each non-empty window.

    Streaming input needs a watermark on ``ts`` for its windows to be finalized.
    """
    if df.isStreaming:
        windows_df = df.groupBy(window(ts, f"{size} seconds"), *keys).agg(*aggregates)
        bounds = [col("window.start"), col("window.end")]
    else:
        windows_df = df.groupBy(window_start(ts, size).alias("window"), *keys).agg(
            *aggregates
        )
        bounds = [col("window"), shift("window", size)]
    return windows_df.select(
        bounds[0].alias("window_start"),
        bounds[1].alias("window_end"),
        *windows_df.columns[1:],
    )


def tumbling_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "n",
    ts: str = "ts",
    size: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the ``total`` per key and tumbling window. Totals reset with each window."""
    return tumbling(df, keys, F.sum(value_col).alias("total"), ts=ts, size=size)
