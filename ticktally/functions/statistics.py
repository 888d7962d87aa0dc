"""Histogram summary statistics and distinct-count sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

# The number of recent samples a histogram retains, and the quantiles it reports.
HISTOGRAM_SIZE = 500
QUANTILES = {
    "p50": 0.50,
    "p75": 0.75,
    "p95": 0.95,
    "p98": 0.98,
    "p99": 0.99,
    "p999": 0.999,
}
STATISTICS = ("count", "min", "max", "mean", "stddev", *QUANTILES)
STATISTICS_SCHEMA = "count long, min long, max long, " + ", ".join(
    f"{name} double" for name in ("mean", "stddev", *QUANTILES)
)

# HyperLogLog sketches use 2^14 buckets: about 16 kB, with a standard error below 1%.
SKETCH_BITS = 14


def quantile_position(p: float, count_sql: str) -> str:
    """Return SQL for the 1-based position of quantile ``p`` among ``count_sql`` sorted values.

    This is type 6 of Hyndman and Fan (1996), which differs from Spark's ``percentile`` (type 7).
    """
    return f"least(greatest({p}D * ({count_sql} + 1), 1D), {count_sql})"


def moments(value_col: str) -> list[Column]:
    """Return count, min, max, mean and sample stddev aggregates. The stddev of one value is 0."""
    return [
        expr(f"count({value_col}) as count"),
        expr(f"min({value_col}) as min"),
        expr(f"max({value_col}) as max"),
        expr(f"avg({value_col}) as mean"),
        expr(f"if(count({value_col}) = 1, 0D, stddev_samp({value_col})) as stddev"),
    ]


def quantiles(array_col: str) -> list[Column]:
    """Compute ``QUANTILES`` from a column of sorted arrays using linear interpolation."""

    def interpolate(position: str) -> str:
        lower = f"double(get({array_col}, int(floor({position})) - 1))"
        upper = f"double(get({array_col}, int(ceil({position})) - 1))"
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    positions = {
        name: quantile_position(p, f"size({array_col})")
        for name, p in QUANTILES.items()
    }
    return [
        expr(f"{interpolate(position)} as {name}")
        for name, position in positions.items()
    ]


def unit_histogram(update_count: str) -> list[Column]:
    """Return the ``STATISTICS`` of a histogram that recorded the value 1 ``update_count`` times.

    All samples are identical, so only their count needs to be stored.
    """
    stats = {"min": "1L", "max": "1L", "mean": "1D", "stddev": "0D"}
    stats |= dict.fromkeys(QUANTILES, "1D")
    return [
        expr(f"least({update_count}, {HISTOGRAM_SIZE}L) as count"),
        *[
            expr(f"if({update_count} > 0, {value}, null) as {name}")
            for name, value in stats.items()
        ],
    ]


def distinct_sketch(value_col: str) -> Column:
    """Aggregate values into a mergeable HLL sketch, hashing first so empty strings are counted."""
    return hll_sketch_agg(xxhash64(value_col), SKETCH_BITS)
