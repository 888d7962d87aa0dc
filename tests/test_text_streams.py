"""Tests for the output of the text streaming jobs. All email addresses are synthetic."""

import json
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    text_lines,
    write_tables,
)
from ticktally.functions.statistics import QUANTILES
from ticktally.plans import streams, streams_sql
from ticktally.sources.lines import read_lines
from ticktally.sources.tables import stream_table
from ticktally.streaming import counts, windowed
from ticktally.streaming.run import STREAM_DEFAULTS, StreamRun

EMAIL_LINES = ["a@b.co hi a@b.co", "x@y.org  no", "", "a@b.co a@b "]


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "out"))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends ``(offset_seconds, line)`` batches and streams the full table."""
    sequence_numbers = iter(range(10**6))

    def append_batches(*batches):
        for batch in batches:
            rows = [
                (
                    next(sequence_numbers),
                    1,
                    timestamp_at(offset),
                    timestamp_at(offset),
                    line,
                )
                for offset, line in batch
            ]
            write_tables(tmp_path, text_lines=rows)
        return stream_table(spark, str(tmp_path), "text_lines", files_per_batch=1)

    return append_batches


def read_published_messages(directory):
    return [json.loads(line) for line in text_lines(directory)]


def test_each_word_is_emitted_with_its_running_total(feed, run, tmp_path):
    counts.count_words(feed([(0, "a b a")], [(1, " a")]), run)
    assert text_lines(tmp_path / "out/records") == [
        "(,1)",
        "(a,1)",
        "(a,2)",
        "(a,3)",
        "(b,1)",
    ]


def test_hot_key_records_are_written_by_multiple_tasks(feed, run, tmp_path):
    result = counts.count_words(feed([(0, "hot " * 60_000)]), run)
    assert collect_sorted_rows(result.select("total")) == [
        (total,) for total in range(1, 60_001)
    ]
    file_sizes = [
        path.stat().st_size for path in (tmp_path / "out/records").rglob("part-*")
    ]
    assert max(file_sizes) < sum(file_sizes) / 2


def test_reject_counters_are_published_after_every_batch(feed, run, tmp_path):
    lines = list(enumerate(EMAIL_LINES))
    counts.count_addresses_in_parallel(feed(lines[:1], lines[1:]), run, instances=2)
    reject_counts = [
        {
            row["instance"]: row["count"]
            for row in read_published_messages(
                tmp_path / f"out/outCounter/batch={batch_id}"
            )
        }
        for batch_id in range(2)
    ]
    assert reject_counts == [{0: 1, 1: 0}, {0: 2, 1: 3}]
    expected = ["(a@b.co,1)", "(a@b.co,2)", "(a@b.co,3)", "(x@y.org,1)"]
    assert text_lines(tmp_path / "out/records") == expected


def test_meter_corrects_earlier_readings_for_out_of_order_batches(feed, run):
    lines = feed([(5, "x"), (12, "x a@b.co")], [(0, "x"), (1, "x"), (4, "x a@b.co")])
    assert_rows(
        counts.meter_rejects(lines, run),
        [
            (timestamp_at(5), 3, 1, 0.3),
            (timestamp_at(10), 4, 1, 0.4),
            (timestamp_at(15), 5, 2, 0.2),
            (timestamp_at(20), 5, 2, 0.1),
        ],
    )


def test_tokens_are_partitioned_by_shard_and_histogram_size_is_capped(
    feed, run, tmp_path
):
    lines = feed([(0, "a b"), (0, None), (0, "  ")], [(1, "a")] * 600)
    shard_by_word = dict(
        collect_sorted_rows(
            counts.route_tokens(lines, run).select("word", "shard").distinct()
        )
    )
    assert (
        text_lines(tmp_path / f"out/records/shard={shard_by_word['a']}").count("(a,1)")
        == 601
    )
    expected_stats = {"min": 1, "max": 1, "mean": 1, "stddev": 0} | dict.fromkeys(
        QUANTILES, 1
    )
    assert read_published_messages(tmp_path / "out/das/batch=0") == [
        {"count": 2} | expected_stats
    ]
    assert read_published_messages(tmp_path / "out/das/batch=1") == [
        {"count": 500} | expected_stats
    ]


def test_windows_are_emitted_once_and_gauge_starts_at_zero(feed, run, tmp_path):
    lines = feed(
        [(0, "a")], [(9, "a"), (10, "a"), (12, "b")], [(31, "a")], [(45, "b b b")]
    )
    windowed.count_words_in_windows(lines, run)
    assert text_lines(tmp_path / "out/records") == [
        "(a,1)",
        "(a,1)",
        "(a,2)",
        "(b,1)",
        "(b,3)",
    ]
    assert read_published_messages(tmp_path / "out/maxWindowSize/batch=-1") == [
        {"value": 0}
    ]
    window_readings = [
        row
        for row in read_published_messages(tmp_path / "out/maxWindowSize")
        if "window_end" in row
    ]
    assert [row["value"] for row in window_readings] == [2, 2, 2, 3]


def test_window_flushed_at_end_of_input_is_updated_on_resume(feed, run, tmp_path):
    windowed.count_words_in_windows(feed([(0, "a")]), run)
    assert text_lines(tmp_path / "out/records") == ["(a,1)"]
    windowed.count_words_in_windows(feed([(5, "a")]), run)
    assert text_lines(tmp_path / "out/records") == ["(a,2)"]


@pytest.mark.parametrize("first", [0, 1])
def test_windows_match_batch_result_regardless_of_file_order(
    spark, run, tmp_path, first
):
    for parity in (first, 1 - first):
        rows = [row for row in awkward.TABLES["text_lines"] if row[1] % 2 == parity]
        write_tables(tmp_path, text_lines=rows)
    lines = stream_table(spark, str(tmp_path), "text_lines", files_per_batch=1)
    counts_df = windowed.count_words_in_windows(lines, run)
    assert_matches_sql(counts_df, tmp_path, streams_sql.WINDOW_RECORDS_WITH_GAUGE)
    records = sorted(
        text.replace("\n", " ")
        for (text,) in collect_sorted_rows(counts_df.select("record"))
    )
    assert text_lines(tmp_path / "out/records") == records
    window_stats_df = windowed.watch_windows(
        lines, StreamRun(str(tmp_path / "watched"))
    )
    assert_matches_sql(window_stats_df, tmp_path, streams_sql.WINDOW_FIGURES)


def test_live_run_emits_only_closed_windows(feed, tmp_path, capsys):
    run = StreamRun(
        str(tmp_path / "out"), 0.1, lambda query: bool(query.recentProgress), True
    )
    windowed.count_words_in_windows(feed([(0, "a a"), (10, "b")]), run)
    assert (
        text_lines(tmp_path / "out/records")
        == capsys.readouterr().out.split()
        == ["(a,2)"]
    )


def test_invalid_event_times_are_quarantined_without_closing_windows(
    spark, run, tmp_path
):
    event_time_offsets = [130, 9000, None, 69.999, 70, 100]
    for seq, offset in enumerate(event_time_offsets):
        write_tables(
            tmp_path,
            text_lines=[
                (seq, 1, timestamp_at(100), offset and timestamp_at(offset), "a")
            ],
        )
    write_tables(
        tmp_path, text_lines=[(9, 1, timestamp_at(300), timestamp_at(300), "b")]
    )
    lines = stream_table(spark, str(tmp_path), "text_lines", files_per_batch=1)
    assert_rows(
        windowed.count_words_by_sender_time(lines, run),
        [
            (timestamp_at(70), "a", 1),
            (timestamp_at(100), "a", 1),
            (timestamp_at(130), "a", 1),
            (timestamp_at(300), "b", 1),
        ],
    )
    quarantine_df = spark.read.parquet(run.folder("set_aside")).select("seq", "reason")
    assert_rows(quarantine_df, [(1, "early"), (2, "untimed"), (3, "late")])
    open_windows_df = spark.read.format("statestore").load(run.checkpoint())
    assert_rows(open_windows_df.select("key.word"), [("b",)])


def test_session_closes_after_exactly_one_minute_of_inactivity(feed, run):
    lines = feed([(0, "ab")], [(59.999999, None)], [(119.999999, "😀")])
    assert_rows(
        windowed.cut_feed_sessions(lines, run),
        [
            (1, timestamp_at(0), timestamp_at(59.999999), 2, 2),
            (1, timestamp_at(119.999999), timestamp_at(119.999999), 1, 1),
        ],
    )


def test_processing_time_window_closes_without_new_input(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.txt").write_text("a b a\n")
    started_at = time.time()
    run = StreamRun(
        str(tmp_path / "out"), 0.5, lambda query: windowed.wall_clock_is_idle(query, 2)
    )
    lines = read_lines(spark, str(tmp_path / "in"), streaming=True)
    result = collect_sorted_rows(windowed.count_words_by_wall_clock(lines, run, size=2))
    assert [(word, total) for _, _, word, total in result] == [("a", 2), ("b", 1)]
    window_start, window_end = (bound.timestamp() for bound in result[0][:2])
    assert window_end - window_start == 2 and started_at < window_end <= time.time()


def test_processing_time_windows_count_every_token(spark, awkward_tables):
    windows = streams.wall_clock_window_counts(spark, str(awkward_tables))
    expected = run_sql(awkward_tables, streams_sql.CURRENT_WORD_TOTALS).select(
        ["word", "total"]
    )
    assert_rows(
        windows.groupBy("word").agg(F.sum("total")), collect_sorted_rows(expected)
    )


def assert_frequent_words(result, exact_counts: Counter, inverse_support: int):
    total_tokens = exact_counts.total()
    estimates = {word: estimate for word, estimate, _ in collect_sorted_rows(result)}
    assert {row[2] for row in collect_sorted_rows(result)} == {total_tokens}
    assert {
        word
        for word, count in exact_counts.items()
        if count * inverse_support >= total_tokens
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] * 2 * inverse_support >= total_tokens
        assert abs(estimate - exact_counts[word]) * 2 * inverse_support <= total_tokens


def test_frequent_words_meet_error_bounds_on_sample_data(spark, test_data):
    data_dir = test_data / "sf0.01"
    exact_counts = run_sql(data_dir, streams_sql.CURRENT_WORD_TOTALS).select(
        ["word", "total"]
    )
    result = streams.approx_frequent_words(spark, str(data_dir))
    assert_frequent_words(
        result, Counter(dict(collect_sorted_rows(exact_counts))), 1000
    )


def test_frequent_words_handle_high_cardinality_and_restarts(spark, feed, run):
    exact_counts, state_sizes = Counter(), []
    for batch_id in range(3):
        words = (
            [f"rare{batch_id}.{n}" for n in range(9600)] + [""] * 100 + ["half"] * 49
        )
        words = ["steady"] * 100 + words + [f"burst{batch_id // 2}"] * 151
        exact_counts.update(words)
        result = counts.find_frequent_words(
            feed([(0, " ".join(words))]), run, one_in=100, shards=1
        )
        assert_frequent_words(result, exact_counts, 100)
        state = (
            spark.read.format("statestore")
            .load(run.checkpoint())
            .select("value.*")
            .first()
        )
        state_sizes.append(len(state[0]))
    assert max(state_sizes) < 30_000


def test_stream_settings_do_not_leak_into_the_session(spark, feed, run):
    counts.keep_word_totals(feed([(0, "a")]), run)
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_jobs_reject_invalid_arguments(feed, run):
    with pytest.raises(ValueError, match="output location"):
        StreamRun("")
    with pytest.raises(ValueError, match="at least one instance"):
        counts.count_addresses_in_parallel(feed([]), run, instances=0)


def test_shard_count_cannot_change_on_resume(feed, run):
    counts.route_tokens(feed([(0, "a")]), run, shards=2)
    with pytest.raises(ValueError, match="cannot change"):
        counts.route_tokens(feed([(1, "a")]), run, shards=3)
