"""Check that ordered scans match a sequential reference regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_rows, timestamp_at, create_df, collect_sorted_rows
from ticktally.operators import ordered
from ticktally.operators.ordered import (
    SLICE_ROWS_SETTING,
    Lead,
    LastNonNull,
    Lag,
    RunningSum,
    PartitionSum,
    as_of_join,
    ordered_scan,
)
from ticktally.operators.quantiles import quantile, with_rank
from ticktally.operators.ranges import CHUNK_SIZE, explode_range

parametrize_slice_rows = pytest.mark.parametrize("slice_rows", [1, 5, 64, 10**6])


@parametrize_slice_rows
def test_ordered_scan_matches_sequential_reference(spark, settings, slice_rows):
    settings({SLICE_ROWS_SETTING: slice_rows})
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot", "hot", "", None, f"k{seq}"]),
            choice([None, 1, 2]),
            seq,
            choice([None, None, -3, 8]),
        )
        for seq in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] or 0, row[2]),
        )
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            non_null = [value for value in values[: index + 1] if value is not None]
            lag_and_lead = [None, *values, None][index : index + 3 : 2]
            latest = non_null[-1] if non_null else None
            expected.append(
                (*row, sum(non_null), sum(filter(None, values)), latest, *lag_and_lead)
            )
    result = ordered_scan(
        create_df(spark, rows, "key string, time long, seq long, value long"),
        ["key"],
        ["time", "seq"],
        running=RunningSum("value"),
        total=PartitionSum("value"),
        latest=LastNonNull("value"),
        previous=Lag("value"),
        following=Lead("value"),
    )
    assert_rows(result, expected)


def test_lag_and_lead_skip_empty_slices(spark, settings):
    settings({SLICE_ROWS_SETTING: 3})
    # Spark's hash skips nulls, so these two keys share the same slice boundaries.
    rows = [("a", None, seq) for seq in range(1, 40)] + [
        (None, "a", 0),
        (None, "a", 40),
    ]
    result = ordered_scan(
        create_df(spark, rows, "one string, other string, seq long"),
        ["one", "other"],
        ["seq"],
        previous=Lag("seq"),
        following=Lead("seq"),
    )
    assert_rows(
        result.filter("one is null"),
        [(None, "a", 0, None, 40), (None, "a", 40, 0, None)],
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, settings):
    settings(
        {
            SLICE_ROWS_SETTING: 2000,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(300_000).selectExpr(
        "if(id < 150000, 0, id) as key", "0 as time", "id as seq"
    )
    totals_df = ordered_scan(df, ["key"], ["time", "seq"], total=RunningSum(lit(1)))
    partition_stats = collect_sorted_rows(
        totals_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("total"))
    )
    assert max(total for _, _, total in partition_stats) == 150_000
    assert max(count for _, count, _ in partition_stats) < 2 * 300_000 / 16


@parametrize_slice_rows
@pytest.mark.parametrize(
    ("forward", "expected"),
    [
        (False, [None, "b", "b", "c", None]),
        (True, ["b", "b", "c", None, None]),
    ],
)
def test_as_of_join_includes_equal_timestamps_and_breaks_ties_by_latest_arrival(
    spark, settings, slice_rows, forward, expected
):
    settings({SLICE_ROWS_SETTING: slice_rows})
    left_rows = [
        (1, timestamp_at(9), 0),
        (1, timestamp_at(10), 1),
        (1, timestamp_at(15), 2),
        (1, timestamp_at(21), 3),
        (2, timestamp_at(15), 4),
    ]
    right_rows = [
        (1, timestamp_at(10), 8, "b"),
        (1, timestamp_at(10), 7, "a"),
        (1, timestamp_at(20), 1, "c"),
    ]
    result = as_of_join(
        create_df(spark, left_rows, "key long, ts timestamp, seq long"),
        create_df(spark, right_rows, "key long, ts timestamp, seq long, value string"),
        ["key"],
        col("value"),
        "found",
        forward,
    )
    assert_rows(result.select("seq", "found"), list(enumerate(expected)))


@parametrize_slice_rows
def test_exact_quantiles(spark, settings, slice_rows):
    settings({SLICE_ROWS_SETTING: slice_rows})
    rows = [("ten", -n, n) for n in range(1, 11)] + [
        ("one", 20, 7),
        ("one", 21, None),
        ("none", 22, None),
    ]
    ranked_df = with_rank(
        create_df(spark, rows, "key string, seq long, value long"), ["key"], "value"
    )
    result = ranked_df.groupBy("key").agg(
        *[quantile("value", p) for p in (0.5, 0.75, 0.99)]
    )
    assert_rows(
        result,
        [("ten", 5.5, 8.25, 10.0), ("one", 7.0, 7.0, 7.0), ("none", None, None, None)],
    )


def test_ranges_spanning_multiple_chunks_have_no_gaps_or_duplicates(spark):
    ranges_df = create_df(
        spark,
        [(-5, 7 * CHUNK_SIZE), (4, 4), (9, 8), (None, 3)],
        "first long, last long",
    )
    exploded_df = explode_range(ranges_df, "n", col("first"), col("last"), step=3)
    assert_rows(
        exploded_df.select("n"), [(n,) for n in [*range(-5, 7 * CHUNK_SIZE + 1, 3), 4]]
    )


@pytest.mark.parametrize("rows", [20_000, 400_000])
def test_slice_boundary_sample_does_not_grow_with_input_size(spark, settings, rows):
    settings({SLICE_ROWS_SETTING: 2})
    boundaries = ordered._sample_slice_boundaries(
        spark.range(rows).selectExpr("0L as _key", "id as _position")
    )
    assert len(boundaries["_cuts"][0]) == pytest.approx(
        ordered.MIN_SLICE_LIMIT, rel=0.25
    )
