"""Compute uptime periods from intervals that may overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from ticktally.operators.ordered import Lead, RunningSum, ordered_scan
from ticktally.sources.storage import materialize


def merge_uptime_intervals(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into periods ``[up_at, down_at)``.

    Intervals are ``[valid_from, valid_to)``, open-ended if ``valid_to`` is null. Empty ones are
    ignored. A period takes ``value_col`` from the interval with the highest ``seq`` among those
    starting at ``up_at``. A sweep line counts active intervals, which avoids a self-join.
    """
    endpoints = "stack(2, valid_from, 1, valid_to, -1) as (at, change)"
    start_value = max_by(value_col, when(col("change") > 0, col("seq"))).alias(
        value_col
    )
    changes = (
        intervals.filter("valid_to is null or valid_to > valid_from")
        .selectExpr(*keys, "seq", value_col, endpoints)
        .filter("at is not null")
        .groupBy(*keys, "at")
        .agg(start_value, F.sum("change").alias("net"))
    )
    active_counts = ordered_scan(
        materialize(changes), keys, ["at"], holding=RunningSum("net")
    )
    # Keep only state transitions, which alternate between up and down.
    transitions = materialize(active_counts.filter("holding = net or holding = 0"))
    periods = ordered_scan(transitions, keys, ["at"], down_at=Lead("at"))
    return periods.filter("holding > 0").selectExpr(
        *keys, "at as up_at", "down_at", value_col
    )
