"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts small tables automatically, and otherwise splits
    skewed partitions at run time. It only does the latter if no adjacent aggregation or window
    shares the join's partitioning. A null-safe join partitions by derived expressions that no
    other operator shares, so its partitions can always be split.
    """
    aliases = {key: f"_match_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group to one partition, as a window would."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)
