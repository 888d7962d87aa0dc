"""Change point detection by binary segmentation: split each series into constant-level segments.

A segment's cost is its sum of squared deviations from its mean. The lowest-cost split, the earliest
on ties, is applied if it brings the cost below a fraction of the original; both sides are then
split recursively. Long segments are split using distributed prefix sums, one depth at a time. Once
a segment fits in one task, its remaining splits are computed there. In both cases, values are first
min-max scaled to [0, 1] so squares cannot overflow. Segments with infinite values are never split.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pandas_udf, struct

from ticktally.operators.joins import lookup_join
from ticktally.operators.ordered import RunningSum, PartitionSum, ordered_scan
from ticktally.sources.storage import Scratch, materialize

# Maximum number of readings from one series to hold in a single task.
MAX_READINGS_PER_TASK = 100_000

# Relative cost savings are rounded to this precision so floating-point error cannot break ties.
DECIMALS = 12

# A segment is keyed by the seq of the preceding reading, which is null for a series' first segment.
_SEGMENT_KEYS = ["series_id", "after"]


@dataclass(frozen=True)
class SplitCriteria:
    """A split must leave ``min_readings`` on each side and less than ``cost_ratio`` of the cost."""

    min_readings: int = 10
    cost_ratio: float = 0.7

    @property
    def min_saving(self) -> float:
        return round(1 - self.cost_ratio, DECIMALS)


def detect_level_segments(
    readings_df: DataFrame,
    criteria: SplitCriteria = SplitCriteria(),
    task_readings: int = MAX_READINGS_PER_TASK,
) -> DataFrame:
    """Return each series' final segments, given distinct rows of ``series_id, ts, seq, value``."""
    scratch = Scratch(readings_df.sparkSession)
    pending_df = readings_df.withColumn("after", lit(None).cast("long"))
    result_dfs = []
    while True:
        long_segments_df = materialize(
            _summarize_segments(pending_df).where(col("readings") > task_readings)
        )
        if long_segments_df.isEmpty():
            result_dfs.append(materialize(_segment_in_tasks(pending_df, criteria)))
            break
        splits_df = materialize(
            _find_best_splits(pending_df, long_segments_df, criteria)
        )
        short_segments_df = _segment_in_tasks(
            lookup_join(pending_df, long_segments_df, _SEGMENT_KEYS, "left_anti"),
            criteria,
        )
        unsplit_df = lookup_join(
            long_segments_df, splits_df, _SEGMENT_KEYS, "left_anti"
        ).select(short_segments_df.columns)
        result_dfs.append(materialize(short_segments_df.union(unsplit_df)))
        pending_df = scratch.replace(
            lookup_join(pending_df, splits_df, _SEGMENT_KEYS)
            .withColumn("after", expr("if(struct(ts, seq) > cut, cut.seq, after)"))
            .drop("cut")
        )
    segments_df = reduce(DataFrame.union, result_dfs)
    numbered_df = ordered_scan(
        segments_df,
        ["series_id"],
        ["first_ts", "first_seq"],
        segment_no=RunningSum(lit(1)),
    )
    return numbered_df.selectExpr(
        "series_id",
        "int(segment_no) as segment_no",
        "first_ts",
        "last_ts",
        "readings",
        "level",
    )


def _summarize_segments(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(_SEGMENT_KEYS).agg(
        F.min("ts").alias("first_ts"),
        expr("min_by(seq, struct(ts, seq)) as first_seq"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("readings"),
        avg("value").alias("level"),
        F.min("value").alias("lowest"),
        expr("max(value) / 2 - min(value) / 2 as half_range"),
    )


def _find_best_splits(
    readings_df: DataFrame, segments_df: DataFrame, criteria: SplitCriteria
) -> DataFrame:
    """Return each segment's best qualifying split as ``cut``, the left side's last position."""
    varying_df = segments_df.where(
        (col("half_range") > 0) & (col("half_range") < math.inf)
    )
    joined_df = lookup_join(
        readings_df,
        varying_df.select(*_SEGMENT_KEYS, "readings", "lowest", "half_range"),
        _SEGMENT_KEYS,
    )
    scaled = expr("(value / 2 - lowest / 2) / half_range")
    sums_df = ordered_scan(
        joined_df,
        _SEGMENT_KEYS,
        ["ts", "seq"],
        left=RunningSum(lit(1)),
        left_sum=RunningSum(scaled),
        whole_sum=PartitionSum(scaled),
        squares=PartitionSum(scaled * scaled),
    ).withColumn("cost", expr("squares - whole_sum * whole_sum / readings"))
    saving_sql = "pow(left_sum - left * whole_sum / readings, 2) * readings / left / (readings - left)"
    return (
        sums_df.where(f"least(left, readings - left) >= {criteria.min_readings}")
        .withColumn("saving", expr(f"round({saving_sql} / cost, {DECIMALS})"))
        .groupBy(_SEGMENT_KEYS)
        .agg(expr("min(struct(-saving as loss, ts, seq)) as best"))
        .where(-col("best.loss") > criteria.min_saving)
        .select(*_SEGMENT_KEYS, struct("best.ts", "best.seq").alias("cut"))
    )


def _segment_in_tasks(readings_df: DataFrame, criteria: SplitCriteria) -> DataFrame:
    @pandas_udf("array<struct<start int, stop int, level double>>")
    def split_segments(segments: pd.Series) -> pd.Series:
        return pd.Series([_segment_values(values, criteria) for values in segments])

    points_df = readings_df.groupBy(_SEGMENT_KEYS).agg(
        expr("sort_array(collect_list(struct(ts, seq, value))) as points")
    )
    return points_df.withColumn("stretches", split_segments("points.value")).selectExpr(
        "series_id",
        """inline(transform(stretches, s -> struct(
            points[s.start].ts as first_ts,
            points[s.start].seq as first_seq,
            points[s.stop - 1].ts as last_ts,
            bigint(s.stop - s.start) as readings,
            s.level as level
        )))""",
    )


def _segment_values(values: np.ndarray, criteria: SplitCriteria) -> list[dict]:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        if split_index := _find_best_split_index(values[start:stop], criteria):
            pending += [(start, start + split_index), (start + split_index, stop)]
        else:
            segments.append(
                {"start": start, "stop": stop, "level": values[start:stop].mean()}
            )
    return segments


def _find_best_split_index(values: np.ndarray, criteria: SplitCriteria) -> int:
    """Return the number of values left of the best split, or 0 if no split qualifies."""
    count = len(values)
    if count < 2 * criteria.min_readings:
        return 0
    min_value = float(values.min())
    half_range = float(values.max()) / 2 - min_value / 2
    if not 0 < half_range < math.inf:
        return 0
    scaled = (values / 2 - min_value / 2) / half_range
    cost = (scaled * scaled).sum() - scaled.sum() ** 2 / count
    left_sizes = np.arange(criteria.min_readings, count - criteria.min_readings + 1)
    cusum = scaled.cumsum()[left_sizes - 1] - left_sizes * scaled.sum() / count
    savings = np.round(
        cusum**2 * count / left_sizes / (count - left_sizes) / cost, DECIMALS
    )
    return (
        int(left_sizes[savings.argmax()]) if savings.max() > criteria.min_saving else 0
    )
