"""Latency SLOs: error budget burn rates and attribution of slow samples to labels."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lead,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    try_divide,
    when,
)

from ticktally.functions.clock import HOUR, MINUTE, next_tick, shift
from ticktally.functions.naming import format_map_entries
from ticktally.operators.joins import lookup_join
from ticktally.operators.ranges import explode_ticks
from ticktally.sources.storage import materialize

# Burn rate windows. The short window is also the tick interval.
SHORT_WINDOW = 5 * MINUTE
LONG_WINDOW = HOUR

MAX_LABELS = 3

_COUNT_COLUMNS = ("samples", "slow")


def count_slow_samples(
    samples_df: DataFrame, keys: Sequence[Column | str], threshold: int
) -> DataFrame:
    """Count total ``samples`` and ``slow`` samples (those above ``threshold``) per group."""
    slow_count = count_if(col("value") > threshold).alias("slow")
    return samples_df.groupBy(*keys).agg(count("*").alias("samples"), slow_count)


def compute_error_budget_history(
    samples_df: DataFrame,
    keys: Sequence[str],
    threshold: int,
    error_budget: float,
    alert_one_in: int,
) -> DataFrame:
    """Compute each key's budget usage at every tick from its first to last sample, filling gaps.

    ``budget_used`` is the cumulative ratio of slow samples divided by ``error_budget``. Burn rates
    are the same measure over the last five minutes and the last hour, or null without samples.
    ``alert`` is true while the slow ratio is at least ``1 / alert_one_in`` in both windows.
    """
    if not 0 < error_budget <= 1:
        raise ValueError(
            f"the allowed share must be above 0 and at most 1, not {error_budget}"
        )
    counts_df = count_slow_samples(
        samples_df, [*keys, next_tick("ts", SHORT_WINDOW).alias("busy")], threshold
    )
    next_active_tick = lead("busy").over(Window.partitionBy(*keys).orderBy("busy"))
    intervals_df = counts_df.withColumn(
        "until", coalesce(shift(next_active_tick, -SHORT_WINDOW), "busy")
    )
    ticks_df = explode_ticks(intervals_df, "busy", "until", SHORT_WINDOW).withColumns(
        {name: expr(f"if(tick = busy, {name}, 0)") for name in _COUNT_COLUMNS}
    )

    def sum_trailing_counts(frame_start: int) -> list[Column]:
        trailing_window = (
            Window.partitionBy(*keys).orderBy("tick").rowsBetween(frame_start, 0)
        )
        return [F.sum(name).over(trailing_window) for name in _COUNT_COLUMNS]

    def compute_burn_rate(sample_count: Column, slow_count: Column) -> Column:
        return try_divide(slow_count, sample_count) / error_budget

    def meets_alert_threshold(sample_count: Column, slow_count: Column) -> Column:
        return (sample_count > 0) & (slow_count * alert_one_in >= sample_count)

    cumulative_counts, short_counts, long_counts = map(
        sum_trailing_counts,
        (Window.unboundedPreceding, 0, 1 - LONG_WINDOW // SHORT_WINDOW),
    )
    return ticks_df.select(
        *keys,
        "tick",
        *(total.alias(name) for name, total in zip(_COUNT_COLUMNS, cumulative_counts)),
        compute_burn_rate(*cumulative_counts).alias("budget_used"),
        compute_burn_rate(*short_counts).alias("burn_5m"),
        compute_burn_rate(*long_counts).alias("burn_1h"),
        (
            meets_alert_threshold(*short_counts) & meets_alert_threshold(*long_counts)
        ).alias("alert"),
    )


def rank_slow_labels(series_df: DataFrame, top_n: int) -> DataFrame:
    """Rank combinations of up to three ``variables`` by their ``excess`` of slow samples.

    ``series_df`` also needs the columns from ``count_slow_samples``. The excess is the slow count
    above that expected from the overall slow ratio. To exclude redundant labels, a combination is
    ranked only if its ratio exceeds every proper subset's. Ratios are compared as exact fractions.
    """
    series_df = materialize(series_df)
    overall_counts = [
        lit(total or 0) for total in series_df.agg(*_sum_counts()).first()
    ]
    counts_df = (
        _explode_label_combinations(series_df).groupBy("chosen").agg(*_sum_counts())
    )
    # A combination with no slow samples can be neither ranked nor a subset of a ranked one.
    counts_df = materialize(counts_df.filter("slow > 0"))
    candidates_df = counts_df.filter(
        _scaled_slow_ratio_diff(*overall_counts) > 0
    ).withColumn("part", _explode_proper_subsets())
    subsets_df = counts_df.toDF("part", "part_samples", "part_slow")
    is_redundant = _scaled_slow_ratio_diff(col("part_samples"), col("part_slow")) <= 0
    non_redundant_df = (
        lookup_join(candidates_df, subsets_df, ["part"], "left")
        .groupBy("chosen", *_COUNT_COLUMNS)
        .agg(count_if(is_redundant).alias("explained"))
        .filter("explained = 0")
        .withColumn("labels", format_map_entries(map_from_entries("chosen"), ","))
        .withColumn("lead", _scaled_slow_ratio_diff(*overall_counts))
    )
    sort_cols = [desc("lead"), "labels", "samples"]
    return (
        non_redundant_df.orderBy(sort_cols)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(sort_cols)).alias("place"),
            "labels",
            *_COUNT_COLUMNS,
            (col("lead").cast("double") / overall_counts[0]).alias("excess"),
        )
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _scaled_slow_ratio_diff(baseline_samples: Column, baseline_slow: Column) -> Column:
    """Return the row's slow ratio minus the baseline ratio, multiplied by both denominators."""
    decimal_type = "decimal(19,0)"
    return (
        col("slow").cast(decimal_type) * baseline_samples
        - col("samples").cast(decimal_type) * baseline_slow
    )


def _explode_label_combinations(series_df: DataFrame) -> DataFrame:
    """Emit a row per sorted combination of up to ``MAX_LABELS`` non-null variables, as ``chosen``."""
    entries_expr = (
        "sort_array(filter(map_entries(variables), entry -> entry.value is not null))"
    )
    df = series_df.selectExpr(*_COUNT_COLUMNS, f"{entries_expr} as entries")
    df = df.select("*", posexplode("entries").alias("last", "entry"))
    df = df.withColumn("chosen", array("entry"))
    for _ in range(MAX_LABELS - 1):
        # The index past the last entry is a sentinel for adding no more labels.
        next_index_expr = (
            "explode(sequence(least(last + 1, size(entries)), size(entries)))"
        )
        df = df.withColumn("last", expr(next_index_expr))
        df = df.withColumn(
            "chosen", expr("concat(chosen, slice(entries, last + 1, 1))")
        )
    return df.select("chosen", *_COUNT_COLUMNS)


def _explode_proper_subsets() -> Column:
    """Explode ``chosen`` into its non-empty proper subsets, or a single null if there are none."""
    labels = col("chosen")

    def build_subsets(size: int) -> Column:
        index_sets = (
            indices
            for subset_size in range(1, size)
            for indices in combinations(range(size), subset_size)
        )
        return array(*(array(*(labels[i] for i in indices)) for indices in index_sets))

    subsets_by_size = (
        when(F.size(labels) == size, build_subsets(size))
        for size in range(2, MAX_LABELS + 1)
    )
    return explode_outer(coalesce(*subsets_by_size))
