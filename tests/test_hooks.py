"""Tests for the hooks that run user-defined functions."""

import uuid

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct

from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from ticktally.operators.hooks import (
    OUTPUT_BATCH_ROWS,
    Aggregator,
    WindowAggregators,
    flat_map,
    instrument,
    window_apply,
)
from ticktally.operators.tokens import split_valid
from ticktally.operators.totals import tumbling_sum
from ticktally.plans import text
from ticktally.sources.tables import stream_table
from ticktally.streaming.run import StreamRun


def test_setup_runs_once_per_task_regardless_of_batch_count(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    tagged_df = flat_map(
        spark.range(0, 90, numPartitions=3),
        lambda row, tag: [(TaskContext.get().partitionId(), tag)],
        "task int, tag string",
        setup=lambda: uuid.uuid4().hex,
    )
    assert_rows(
        tagged_df.groupBy("task").agg(F.count("*"), countDistinct("tag")),
        [(n, 30, 1) for n in range(3)],
    )


def test_flat_map_emits_zero_or_many_rows_per_input(spark):
    sizes_df = create_df(spark, [(0,), (2,), (2 * OUTPUT_BATCH_ROWS + 1,)], "size long")
    repeated_df = flat_map(
        sizes_df, lambda row: ((row["size"],) for _ in range(row["size"])), "size long"
    )
    assert all(
        size == count
        for size, count in collect_sorted_rows(repeated_df.groupBy("size").count())
    )
    assert repeated_df.count() == 2 * OUTPUT_BATCH_ROWS + 3


def test_aggregation_with_custom_accumulator_is_independent_of_partitioning(spark):
    distinct_letters = Aggregator(
        set,
        lambda acc, x: acc | {x},
        set.union,
        lambda acc: "".join(sorted(acc)),
        "string",
    )
    events = [
        ("k", 0, "b"),
        ("k", 9, "a"),
        ("k", 9, "b"),
        ("k", 10, "c"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    df = create_df(
        spark,
        [(key, timestamp_at(s), v) for key, s, v in events],
        "key string, ts timestamp, value string",
    )
    for num_partitions in (1, 5):
        aggregated_df = WindowAggregators(
            ["key"], {"letters": distinct_letters}
        ).aggregate(df.repartition(num_partitions))
        assert_rows(
            aggregated_df,
            [
                ("k", timestamp_at(0), "ab"),
                ("k", timestamp_at(10), "c"),
                (None, timestamp_at(0), "xy"),
            ],
        )


def test_hot_key_shuffles_one_accumulator_per_task(spark):
    df = spark.range(0, 50_000, numPartitions=3).selectExpr(
        "1 as key", "timestamp(0) as ts", "id as value"
    )
    count = Aggregator(int, lambda acc, _: acc + 1, int.__add__, int, "long")
    assert WindowAggregators(["key"], {"count": count}).partials(df).count() == 3


def test_window_function_receives_key_window_and_total(spark):
    df = create_df(
        spark,
        [(1, "a", timestamp_at(3), 2), (1, "a", timestamp_at(4), 5)],
        "feed long, word string, ts timestamp, n long",
    )
    result = window_apply(
        tumbling_sum(df, ["feed", "word"]),
        ["feed", "word"],
        lambda key, window, total: [(str(key), window.start, window.end, total)],
        "key string, start timestamp, end timestamp, total long",
    )
    assert_rows(result, [("(1, 'a')", timestamp_at(0), timestamp_at(10), 7)])


def test_hooks_and_observed_metrics_work_on_streams(spark, tmp_path):
    write_tables(
        tmp_path,
        text_lines=[
            (1, 1, timestamp_at(0), None, "ab"),
            (2, 1, timestamp_at(0), None, ""),
        ],
    )
    lines_df, _ = instrument(
        stream_table(spark, str(tmp_path), "text_lines"), "input", lines=F.count("*")
    )
    letters_df = flat_map(
        lines_df, lambda row: [(letter,) for letter in row["line"]], "letter string"
    )
    run = StreamRun(str(tmp_path / "out"))
    output_rows = []
    query = run.consume(
        letters_df,
        lambda batch_df, _: output_rows.extend(collect_sorted_rows(batch_df)),
    )
    assert output_rows == [("a",), ("b",)]
    assert query.lastProgress.observedMetrics["input"].lines == 2


def test_instrumentation_does_not_change_written_totals(spark, tmp_path):
    # The email addresses are synthetic.
    lines = ["a@b.co hi a@b.co", "x@y.org  no", "", None, "a@b.co a@b "]
    write_tables(
        tmp_path,
        text_lines=[
            (seq, 1, timestamp_at(0), None, line) for seq, line in enumerate(lines)
        ],
    )
    metrics_df = text.instrumented_filter(spark, str(tmp_path), str(tmp_path / "out"))
    assert dict(collect_sorted_rows(metrics_df)) == {
        "lines": 5,
        "tokens": 9,
        "accepted": 4,
        "rejected": 5,
        "written": 2,
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/totals")),
        [("a@b.co", 3), ("x@y.org", 1)],
    )


def test_split_valid_rejects_rows_when_predicate_is_null(spark):
    accepted_df, rejected_df = split_valid(
        create_df(spark, [(1,), (0,), (None,)], "x long"), col("x") > 0
    )
    assert (collect_sorted_rows(accepted_df), collect_sorted_rows(rejected_df)) == (
        [(1,)],
        [(None,), (0,)],
    )
