"""Exact quantiles for groups of any size: rank the rows, then select ranks in an aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ticktally.functions.statistics import quantile_position
from ticktally.operators.ordered import RunningSum, PartitionSum, ordered_scan


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's 1-based ``rank`` in its group, and the group's value count as ``ranks``.

    Ties are broken by ``seq``. Null values get rank 0 and are not counted.
    """
    non_null = col(value_col).isNotNull().cast("long")
    return ordered_scan(
        df,
        keys,
        [value_col, "seq"],
        rank=RunningSum(non_null),
        ranks=PartitionSum(non_null),
    )


def value_at_rank(value_sql: str, rank_sql: str) -> Column:
    """Return an aggregate over ranked rows that selects the value at rank ``rank_sql``."""
    return expr(f"max(if(rank = {rank_sql}, {value_sql}, null))")


def quantile(value_sql: str, p: float) -> Column:
    """Return an aggregate over ranked rows for quantile ``p``, interpolated as for histograms."""
    position = quantile_position(p, "ranks")
    lower = value_at_rank(f"double({value_sql})", f"floor({position})")
    upper = value_at_rank(f"double({value_sql})", f"ceil({position})")
    return lower + expr(f"max({position} - floor({position}))") * (upper - lower)
