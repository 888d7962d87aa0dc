"""Counters, meters, gauges and histograms over DataFrames of samples.

``keys`` names the columns that identify a series. Samples are ordered by ``(ts, seq)`` and must be
deduplicated and, except for gauges, non-null. Every operator pre-aggregates before partitioning by
series, so the data a task holds per series is bounded by time span rather than sample volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode_outer,
    expr,
    flatten,
    lag,
    lead,
    least,
    lit,
    row_number,
    unix_seconds,
    zeroifnull,
)

from ticktally.functions.clock import MINUTE, next_tick, shift
from ticktally.functions.statistics import HISTOGRAM_SIZE, QUANTILES, moments, quantiles
from ticktally.operators.ranges import explode_ticks, spread_by

# A meter's rate is the mean over this many trailing seconds, refreshed at every step.
METER_SPAN = 10
METER_STEP = 5

# Exponential weights are rescaled after this many horizons, long before a double overflows.
_HORIZONS_PER_ERA = 300


def tick_window_spec(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by tick. Range frames are in seconds."""
    return Window.partitionBy(*keys).orderBy(unix_seconds("tick"))


def counter(
    df: DataFrame,
    keys: Sequence[str],
    delta_col: Column | str = "value",
    every: int | None = None,
) -> DataFrame:
    """Compute the cumulative ``count`` of each series.

    If ``every`` is set, emit the count and its ``increase`` at each tick that follows an update.
    """
    total = zeroifnull(F.sum(delta_col))
    if every is None:
        return df.groupBy(*keys).agg(total.alias("count"))
    increases_df = df.groupBy(*keys, next_tick("ts", every).alias("tick")).agg(
        total.alias("increase")
    )
    return increases_df.withColumn(
        "count", F.sum("increase").over(tick_window_spec(keys))
    )


def meter(
    df: DataFrame,
    keys: Sequence[str],
    count_col: Column | str = "value",
    span: int = METER_SPAN,
    step: int = METER_STEP,
) -> DataFrame:
    """Compute ``count`` and per-second ``rate`` at each tick whose trailing span has a sample."""
    steps_df = df.groupBy(*keys, next_tick("ts", step).alias("tick")).agg(
        F.sum(count_col).alias("count")
    )
    return meter_readings(steps_df, keys, "count", span, step)


def meter_readings(
    steps_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    span: int = METER_SPAN,
    step: int = METER_STEP,
) -> DataFrame:
    """Convert per-step sums to cumulative counts and add the ``rate`` of ``count_col``.

    ``steps_df`` has one row per series and ``tick``; all its other columns are sums. The rate is
    always divided by the full span, even at the start of a series.
    """
    if span < step or span % step:
        raise ValueError(
            f"the span ({span} s) must be a multiple of the step ({step} s)"
        )
    sum_cols = [name for name in steps_df.columns if name not in (*keys, "tick")]
    tick_window = tick_window_spec(keys)
    fill_until = least(
        shift("tick", span - step), shift(lead("tick").over(tick_window), -step)
    )
    intervals_df = steps_df.withColumn("_until", fill_until).withColumnRenamed(
        "tick", "_updated"
    )
    ticks_df = explode_ticks(intervals_df, "_updated", "_until", step).selectExpr(
        *keys,
        "tick",
        *[f"if(tick = _updated, `{name}`, 0) as `{name}`" for name in sum_cols],
    )
    return ticks_df.select(
        *keys,
        "tick",
        *[F.sum(name).over(tick_window).alias(name) for name in sum_cols],
        (F.sum(count_col).over(tick_window.rangeBetween(step - span, 0)) / span).alias(
            "rate"
        ),
    )


def smoothed_rates(
    df: DataFrame,
    keys: Sequence[str],
    horizons: Mapping[str, int],
    every: int = MINUTE,
    step: int = METER_STEP,
) -> DataFrame:
    """Compute exponentially weighted (EWMA) rates and ``increase`` at each tick following a sample.

    ``horizons`` maps column names to time constants in seconds. Rates are updated at every step,
    including idle ones, with a smoothing factor of ``1 - exp(-step / horizon)``. The recurrence
    unrolls to an age-weighted sum of samples, so idle steps need no rows.
    """
    tick = next_tick("ts", every)
    with_age_df = df.withColumns(
        {"tick": tick, "_age": unix_seconds(tick) - unix_seconds(next_tick("ts", step))}
    )
    rate_contributions = [
        expr(f"sum(value * exp(-_age / {h})) * -expm1(-{step} / {h}) / {step}").alias(
            name
        )
        for name, h in horizons.items()
    ]
    ticks_df = with_age_df.groupBy(*keys, "tick").agg(
        F.sum("value").alias("increase"), *rate_contributions
    )
    for name, horizon in horizons.items():
        ticks_df = ticks_df.withColumn(name, _decayed_sum(keys, name, horizon))
    return ticks_df


def _decayed_sum(keys: Sequence[str], value_col: str, horizon: int) -> Column:
    """Return the running sum of ``value_col * exp(-age / horizon)`` over each series' ticks.

    To avoid overflow, weights are relative to the start of a fixed-length period (an era). Values
    older than the previous era have decayed far below double precision and are ignored.
    """
    era_seconds = _HORIZONS_PER_ERA * horizon
    era = expr(f"floor(unix_seconds(tick) / {era_seconds})")
    weight = expr(f"exp(pmod(unix_seconds(tick), {era_seconds}) / {horizon})")
    weighted_sum = F.sum(col(value_col) * weight)
    prev_era_sum = weighted_sum.over(
        Window.partitionBy(*keys).orderBy(era).rangeBetween(-1, -1)
    )
    current_era_sum = weighted_sum.over(Window.partitionBy(*keys, era).orderBy("tick"))
    return (
        zeroifnull(prev_era_sum) * exp(lit(-_HORIZONS_PER_ERA)) + current_era_sum
    ) / weight


def last_sample() -> Column:
    """Return an aggregate expression for a group's latest ``(ts, seq, value)`` struct."""
    return expr("max_by(struct(ts, seq, value), struct(ts, seq))")


def gauge(df: DataFrame, keys: Sequence[str], every: int | None = None) -> DataFrame:
    """Return the latest sample per series, of any value type, in batch or streaming mode.

    Null values are valid readings. If ``every`` is set (batch only), forward-fill the reading over
    every tick from the series' first to its last, and flag value changes in ``changed``.
    """
    latest_sample = last_sample().alias("last")
    if every is None:
        return df.groupBy(*keys).agg(latest_sample).select(*keys, "last.*")
    updates_df = df.groupBy(*keys, next_tick("ts", every).alias("tick")).agg(
        latest_sample
    )
    tick_window = tick_window_spec(keys)
    prev_sample = lag("last").over(tick_window)
    intervals_df = updates_df.select(
        *keys,
        "last.*",
        col("tick").alias("_updated"),
        coalesce(shift(lead("tick").over(tick_window), -every), "tick").alias("_until"),
        (
            prev_sample.isNull() | ~prev_sample["value"].eqNullSafe(col("last.value"))
        ).alias("changed"),
    )
    return explode_ticks(intervals_df, "_updated", "_until", every).selectExpr(
        *keys, "tick", "ts", "seq", "value", "changed and tick = _updated as changed"
    )


def get_latest_samples(
    df: DataFrame, keys: Sequence[str], size: int = HISTOGRAM_SIZE
) -> DataFrame:
    """Return the latest ``size`` samples per series, ranked by ``age`` (1 is the newest).

    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies this
    limit in every task before the shuffle.
    """
    recency_window = Window.partitionBy(*keys).orderBy(desc("ts"), desc("seq"))
    return df.withColumn("age", row_number().over(recency_window)).filter(
        f"age <= {size}"
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    size: int = HISTOGRAM_SIZE,
    every: int | None = None,
) -> DataFrame:
    """Compute the eleven summary statistics over the latest ``size`` samples of each series.

    If ``every`` is set, emit a reading at each tick that follows an update.
    """
    if every is not None:
        return histogram_at_ticks(
            df.withColumn("tick", next_tick("ts", every)), keys, size
        )
    return histogram_with_samples(df, keys, size).drop("samples")


def histogram_with_samples(
    df: DataFrame, keys: Sequence[str], size: int = HISTOGRAM_SIZE
) -> DataFrame:
    """Return each series' latest histogram, with the retained ``(ts, seq, value)`` in ``samples``."""
    stats_df = (
        get_latest_samples(df, keys, size)
        .groupBy(*keys)
        .agg(
            *moments("value"),
            expr("sort_array(collect_list(value)) as _sorted"),
            expr("collect_list(struct(ts, seq, value)) as samples"),
        )
    )
    return stats_df.select("*", *quantiles("_sorted")).drop("_sorted")


def histogram_at_ticks(
    df: DataFrame, keys: Sequence[str], size: int = HISTOGRAM_SIZE
) -> DataFrame:
    """Compute ``histogram`` for samples already assigned the first ``tick`` they count towards.

    At most the latest ``size`` samples of a tick can be retained. Each reading then looks back over
    only as many ticks as are needed to fill the histogram.
    """
    # Arrays with non-nullable elements are sorted as primitives, which is several times faster.
    oldest_first_expr = (
        "sort_array(collect_list(struct(-age, zeroifnull(value) as value))).value"
    )
    tick_values_df = (
        get_latest_samples(df, [*keys, "tick"], size)
        .groupBy(*keys, "tick")
        .agg(expr(f"{oldest_first_expr} as arrived"))
        .transform(spread_by, keys)
        .withColumn("seen", F.sum(F.size("arrived")).over(tick_window_spec(keys)))
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy("seen").rangeBetween(1 - size, 0)
    )
    latest_values_expr = f"slice(pool, -least(size(pool), {size}), {size})"
    return (
        tick_values_df.withColumn(
            "pool", flatten(collect_list("arrived").over(lookback_window))
        )
        .selectExpr(*keys, "tick", f"sort_array({latest_values_expr}) as held")
        .select("*", *quantiles("held"))
        .withColumn("value", explode_outer("held"))
        .groupBy(*keys, "tick")
        .agg(
            *moments("value"), *[expr(f"first({name}) as {name}") for name in QUANTILES]
        )
    )
