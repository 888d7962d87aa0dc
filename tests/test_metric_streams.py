"""Tests for the state that streaming metric jobs persist between micro-batches."""

from statistics import median

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, timestamp_at, collect_sorted_rows, write_tables
from ticktally.operators.hooks import WindowAggregators
from ticktally.operators.ordered import SLICE_ROWS_SETTING
from ticktally.plans import streams
from ticktally.plans.hooks import SPREAD, TOTAL, TOTAL_AND_SPREAD
from ticktally.sources.tables import read_table, stream_table
from ticktally.streaming import readings, registrations
from ticktally.streaming.run import StreamRun
from ticktally.streaming.running import running_sums


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "out"))


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory that writes batches of rows to a table and reads it as a stream."""

    def create_stream(table_name, *batches):
        for batch in batches:
            write_tables(tmp_path, **{table_name: batch})
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return create_stream


def make_lifecycle_event(seq, series_id, offset_seconds, action="add"):
    return (
        seq,
        series_id,
        timestamp_at(offset_seconds),
        action,
        1,
        "counter",
        [],
        "n",
        {"<job.name>": "j"},
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_counter_totals,
        streams.stream_meter_rates,
        streams.stream_histogram_summary,
    ],
)
def test_samples_are_included_when_series_metadata_arrives_late(
    spark, tmp_path, side_by_side, job
):
    cases = {
        streams.stream_counter_totals: ("counter", "count"),
        streams.stream_meter_rates: ("meter", "rate * 10"),
        streams.stream_histogram_summary: ("histogram", "mean * count"),
    }

    def check_job(job):
        metric_type, total_expr = cases[job]
        data_dir = tmp_path / metric_type
        output_dir = str(tmp_path / metric_type / "out")
        write_tables(
            data_dir,
            metric_series=[],
            metric_samples=[(n, n, timestamp_at(0), 100) for n in (7, 8, 9)],
        )
        assert job(spark, str(data_dir), output_dir).isEmpty()
        series_rows = [(n, 1, metric_type, [], "m", {}) for n in (7, 8)]
        write_tables(
            data_dir,
            metric_series=series_rows,
            metric_samples=[(10, 7, timestamp_at(1), 5)],
        )
        result = job(spark, str(data_dir), output_dir).selectExpr(
            "series_id", f"bigint({total_expr})"
        )
        assert_rows(result.distinct(), [(7, 105), (8, 100)])

    side_by_side(check_job)


def test_histogram_state_keeps_latest_samples_and_is_written_only_on_change(
    spark, stream, run, tmp_path
):
    write_tables(
        tmp_path, metric_series=[(n, 1, "histogram", [], "h", {}) for n in (1, 2)]
    )
    initial_rows = [(n, 1, timestamp_at(n), n) for n in range(10, 15)]
    samples_df = stream(
        "metric_samples",
        initial_rows + [(20, 2, timestamp_at(0), 7)],
        initial_rows
        + [(30, 1, timestamp_at(1), 1000), (31, 1, timestamp_at(13.5), 50)],
    )
    result = readings.keep_histograms(
        samples_df, read_table(spark, str(tmp_path), "metric_series"), run, size=3
    )
    assert_rows(
        result.select("series_id", "count", "min", "max"),
        [(1, 3, 13, 50), (2, 1, 7, 7)],
    )
    state_df = spark.read.parquet(run.folder("histograms/data")).selectExpr(
        "series_id", "size(samples)"
    )
    assert collect_sorted_rows(state_df) == [(1, 3), (1, 3), (2, 1)]


def test_out_of_order_add_does_not_reactivate_removed_series(stream, run):
    lifecycle_df = stream(
        "metric_lifecycle",
        [
            make_lifecycle_event(1, 1, 0),
            make_lifecycle_event(2, 2, 0),
            make_lifecycle_event(3, 3, 50, "remove"),
        ],
        [make_lifecycle_event(4, 1, 20, "remove")],
        [make_lifecycle_event(5, 1, 10), make_lifecycle_event(6, 3, 40)],
    )
    assert_rows(
        registrations.keep_live_series(lifecycle_df, run).select("series_id"), [(2,)]
    )


def test_first_sample_is_matched_regardless_of_arrival_order(stream, run):
    lifecycle_df = stream(
        "metric_lifecycle",
        [make_lifecycle_event(1, 1, 0), make_lifecycle_event(2, 3, 0)],
        [],
        [make_lifecycle_event(3, 2, 3590)],
    )
    samples_df = stream(
        "metric_samples",
        [
            (1, 2, timestamp_at(3700), 1),
            (2, 1, timestamp_at(200), 1),
            (3, 3, timestamp_at(300), 1),
        ],
        [(4, 1, timestamp_at(0), 1), (5, 3, timestamp_at(5), None)],
        [(6, 1, timestamp_at(100), 1)],
    )
    result = registrations.match_first_samples(lifecycle_df, samples_df, run)
    assert_rows(
        result.select("seq", "first_sample"),
        [(1, timestamp_at(0)), (2, None), (3, timestamp_at(3700))],
    )


def test_running_sums_continue_across_batches(stream, run, settings):
    settings({SLICE_ROWS_SETTING: 2})
    rows = [
        (seq, seq % 2, timestamp_at(0), value)
        for seq, value in enumerate([5, 1, -2, None, 4, 3, 1, 1])
    ]
    result = running_sums(
        stream("metric_samples", rows[:6], rows[6:]),
        run,
        ["series_id"],
        ["seq"],
        "value",
    )
    assert collect_sorted_rows(result.select("seq", "total")) == list(
        enumerate([5, 1, 3, 1, 7, 4, 8, 5])
    )


def test_running_sums_distribute_hot_key_across_tasks(stream, run, settings, tmp_path):
    settings(
        {
            SLICE_ROWS_SETTING: 256,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    rows = [(seq, seq % 2 * (seq % 1000), timestamp_at(0), 1) for seq in range(40_000)]
    readings.append_running_sums(stream("metric_samples", rows), run)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out/rows").rglob("part-*")
    ]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) <= 3 * median(
        rows_per_file
    )


def test_window_aggregators_merge_late_rows_into_stored_accumulators(stream, run):
    samples_df = stream(
        "metric_samples",
        [(1, 1, timestamp_at(0), 5), (2, 1, timestamp_at(30), 1)],
        [(3, 1, timestamp_at(9), -2)],
    )
    result = readings.run_window_folds(samples_df, run, TOTAL_AND_SPREAD)
    assert_rows(result, [(1, timestamp_at(0), 3, 7), (1, timestamp_at(30), 1, 0)])
    for aggregators, window_size in (
        ({"total": TOTAL}, 10),
        ({"total": TOTAL, "spread": SPREAD}, 20),
    ):
        with pytest.raises(ValueError, match="cannot change"):
            readings.run_window_folds(
                samples_df,
                run,
                WindowAggregators(["series_id"], aggregators, window_size),
            )
