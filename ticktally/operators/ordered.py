"""Skew-tolerant running sums, lag/lead and as-of joins over ordered rows per key.

A window partitioned by key sends all rows of a key to one task. ``ordered_scan`` instead
range-partitions each large key into slices of about equal size and runs the window per slice. The
carry, which is the contribution of the other slices, is computed from one summary row per slice.
Slice boundaries are sampled, but they only affect load balancing: the result is always exact.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from ticktally.operators.joins import lookup_join
from ticktally.operators.ranges import get_shuffle_partitions
from ticktally.sources.storage import cached

# Session config: keys with fewer rows than this approximate threshold are not sliced.
SLICE_ROWS_SETTING = "spark.ticktally.minSliceRows"
DEFAULT_SLICE_ROWS = 65_536

SAMPLES_PER_SLICE = 32
MIN_SLICE_LIMIT = 1024


class ScanFunction(ABC):
    """A window function that can be evaluated per slice and combined across a key's slices."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    def matters(self) -> Column:
        """Return whether a row can affect other slices. Summaries may skip rows that cannot."""
        return lit(True)

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the partial result from the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate from which carries are computed."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the partial result from the other slices."""

    @abstractmethod
    def combine(self, local_result: Column, carry: Column) -> Column:
        """Merge the partial results. ``carry`` is null if other slices contribute nothing."""


class RunningSum(ScanFunction):
    """The cumulative sum up to and including the current row. Nulls count as 0."""

    def within(self, row_window):
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_result, carry):
        return zeroifnull(local_result) + zeroifnull(carry)


class PartitionSum(RunningSum):
    """The sum over all rows of the key."""

    def within(self, row_window):
        return self.carry(self.value, row_window)

    def carry(self, summary, slice_window):
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(full_frame)

    def combine(self, local_result, carry):
        # This carry covers all slices, including the row's own.
        return zeroifnull(coalesce(carry, local_result))


class LastNonNull(ScanFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def matters(self):
        return self.value.isNotNull()

    def within(self, row_window):
        return last(self.value, True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_window):
        return last(summary, True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_result, carry):
        return coalesce(local_result, carry)


class Lag(LastNonNull):
    """The previous row's value, or null for the first row."""

    def __init__(self, value: Column | str):
        super().__init__(value)
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        self.value = struct(self.value.alias("value"))

    def within(self, row_window):
        return lag(self.value).over(row_window)

    def combine(self, local_result, carry):
        return coalesce(local_result, carry)["value"]


class Lead(Lag):
    """The next row's value, or null for the last row."""

    def within(self, row_window):
        return lead(self.value).over(row_window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carry(self, summary, slice_window):
        return super().carry(summary, slice_window.orderBy(desc("_slice")))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **columns: ScanFunction,
) -> DataFrame:
    """Add ``columns`` to ``df``, evaluated per key in ascending ``order_by`` order.

    ``order_by`` must be unique within a key. One sampling job runs eagerly, and if it finds a
    large key ``df`` is read twice more, so input that is expensive to compute should be
    materialized first.
    """
    sliced_df = _slice(df, keys, order_by)
    if sliced_df is None:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: fn.combine(fn.within(key_window), lit(None))
                for name, fn in columns.items()
            }
        )

    carry_columns = {f"_carry_{name}": fn for name, fn in columns.items()}
    carries_df = _compute_slice_carries(sliced_df, keys, order_by, carry_columns)
    row_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    result_columns = {
        name: fn.combine(fn.within(row_window), col(f"_carry_{name}"))
        for name, fn in columns.items()
    }
    # A key with n boundaries has n + 1 slices, so at most two carries per boundary are broadcast.
    joined_df = lookup_join(sliced_df, broadcast(carries_df), [*keys, "_slice"], "left")
    return joined_df.withColumns(result_columns).drop(
        "_slice", "_last_slice", *carry_columns
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its timestamp.

    The match's ``value`` is added as ``output_col``. With ``forward``, match the earliest row at
    or after the timestamp instead. Both DataFrames need ``ts`` and ``seq``; ties on ``ts`` resolve
    to the highest ``seq``. The inputs are unioned and scanned, so no candidate pairs are generated.
    """
    sort_time = unix_micros("ts") * (-1 if forward else 1)
    values_df = right_df.select(
        *keys, "ts", "seq", value.alias(output_col), lit(False).alias("_probe")
    )
    union_df = (
        left_df.withColumn("_probe", lit(True))
        .unionByName(values_df, allowMissingColumns=True)
        .withColumn("_time", sort_time)
    )
    matched_df = ordered_scan(
        union_df,
        keys,
        ["_time", "_probe", "seq"],
        **{output_col: LastNonNull(output_col)},
    )
    return matched_df.filter("_probe").drop("_probe", "_time")


def _compute_slice_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, ScanFunction],
) -> DataFrame:
    """Compute the carry for each slice of every key that was sliced."""
    affects_carry = reduce(operator.or_, [fn.matters() for fn in columns.values()])
    summaries_df = (
        df.filter(col("_last_slice").isNotNull() & affects_carry)
        .groupBy(*keys, "_slice", "_last_slice")
        .agg(
            *[fn.summary(struct(*order_by)).alias(name) for name, fn in columns.items()]
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    # Fill in null summaries for slices with no contributing rows, so they also receive a carry.
    fill_end = coalesce(lead("_slice").over(slice_window) - 1, "_last_slice")
    all_slices_df = (
        summaries_df.withColumn("_covered", sequence("_slice", fill_end))
        .select(*keys, *columns, posexplode("_covered").alias("_offset", "_slice"))
        .withColumns(
            {name: expr(f"if(_offset = 0, `{name}`, null)") for name in columns}
        )
    )
    carries = [
        fn.carry(col(name), slice_window).alias(name) for name, fn in columns.items()
    ]
    return all_slices_df.select(*keys, "_slice", *carries)


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add each row's slice index within its key, or return None if no key needs slicing."""
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(*order_by)
    boundaries = _sample_slice_boundaries(
        df.select(key_hash.alias("_key"), sort_key.alias("_position"))
    )
    if not boundaries:
        return None
    sliced_df = (
        df.withColumns({"_key": key_hash, "_slice": lit(0)})
        .join(broadcast(df.sparkSession.createDataFrame(boundaries)), "_key", "left")
        .withColumn("_last_slice", array_size("_cuts"))
    )
    # Binary search over the key's boundaries, unrolled so that it stays in generated code.
    max_boundaries = max(len(key_boundaries) for key_boundaries in boundaries["_cuts"])
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = col("_slice") + 2**power
        can_advance = get("_cuts", candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", when(can_advance, candidate).otherwise(col("_slice"))
        )
    return sliced_df.drop("_key", "_cuts")


def _sample_slice_boundaries(df: DataFrame) -> pa.Table | None:
    """Return the sorted slice start positions for each large key.

    A fixed-rate sample is cached without a shuffle. It is counted and downsampled to a size limit
    before being shuffled. Beyond that limit, slices grow with the data while their count stays
    fixed: about four per shuffle partition, or ``MIN_SLICE_LIMIT`` if that is larger.
    """
    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    stride = max(slice_rows // SAMPLES_PER_SLICE, 1)
    samples_per_slice = min(slice_rows, SAMPLES_PER_SLICE)
    sample_limit = (
        max(4 * get_shuffle_partitions(df), MIN_SLICE_LIMIT) * samples_per_slice
    )

    def is_sampled(modulus: int) -> Column:
        return pmod(xxhash64("_key", "_position"), lit(modulus)) == 0

    with cached(df.filter(is_sampled(stride))) as sample_df:
        count = sample_df.agg(
            approx_count_distinct(xxhash64("_key", "_position"))
        ).first()[0]
        if count < samples_per_slice:
            return None
        downsampled_df = sample_df.filter(
            is_sampled(stride * -(-count // sample_limit))
        ).distinct()
        rank = row_number().over(Window.partitionBy("_key").orderBy("_position"))
        return (
            downsampled_df.withColumn("_rank", rank)
            .filter(f"pmod(_rank, {samples_per_slice}) = 0")
            .groupBy("_key")
            .agg(expr("sort_array(collect_list(_position)) as _cuts"))
            .toArrow()
        )
