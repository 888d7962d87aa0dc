"""Tests for host load, availability and latency SLOs, using small hand-computed cases."""

import pytest

from tests.support import assert_rows, timestamp_at, create_df, write_tables
from ticktally.operators.objectives import rank_slow_labels
from ticktally.plans import latency, registry, streams


def make_lifecycle_event(
    seq: int, series_id: int, seconds: float, action: str, host: str | None = None
) -> tuple:
    variables = {
        "<job_id>": "j",
        "<operator_id>": "o",
        "<subtask_index>": "0",
        "<host>": host,
    }
    return (
        seq,
        series_id,
        timestamp_at(seconds),
        action,
        1,
        "counter",
        [],
        "in",
        variables,
    )


def test_late_lifecycle_events_add_reassign_and_retract_samples(spark, tmp_path):
    def append_and_run(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return streams.host_load_job(spark, str(data_dir), str(tmp_path / "out")).drop(
            "metric_name"
        )

    samples = [
        (1, 7, timestamp_at(10), 5),
        (2, 7, timestamp_at(20), -5),
        (3, 7, timestamp_at(9000), 2),
    ]
    assert_rows(append_and_run(metric_samples=samples, metric_lifecycle=[]), [])
    registered_df = append_and_run(
        metric_lifecycle=[make_lifecycle_event(1, 7, 10, "add", "a")],
        metric_samples=samples[:1],
    )
    assert_rows(
        registered_df,
        [("a", timestamp_at(0), 1, 2, 0), ("a", timestamp_at(9000), 1, 1, 2)],
    )
    reassigned_df = append_and_run(
        metric_lifecycle=[
            make_lifecycle_event(2, 7, 20, "add"),
            make_lifecycle_event(3, 7, 30, "remove"),
        ]
    )
    assert_rows(
        reassigned_df,
        [("a", timestamp_at(0), 1, 1, 5), ("", timestamp_at(0), 1, 1, -5)],
    )


def test_availability_merges_adjacent_intervals_and_ignores_zero_length_ones(
    spark, tmp_path
):
    events = [
        (1, 0, "add", "a"),
        (2, 0, "add", None),
        (2, 5, "remove"),
        (1, 10, "remove"),
        (3, 10, "add", "b"),
        (3, 20, "remove"),
        (4, 25, "add", "c"),
        (4, 25, "remove"),
        (1, 30.5, "add", "a"),
    ]
    write_tables(
        tmp_path,
        metric_lifecycle=[
            make_lifecycle_event(seq, *event) for seq, event in enumerate(events)
        ],
    )
    uptime_df = registry.instance_availability(spark, str(tmp_path))
    assert_rows(
        uptime_df.select("up_at", "down_at", "host", "outage_ms", "moved"),
        [
            (timestamp_at(0), timestamp_at(20), None, None, None),
            (timestamp_at(30.5), None, "a", 10_500, True),
        ],
    )


def test_error_budget_history_applies_options_and_overwrites_previous_run(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        metric_series=[(1, 1, "histogram", [], "latencyMicros", {})],
        metric_samples=[
            (1, 1, timestamp_at(0), 11),
            (2, 1, timestamp_at(1), 10),
            (3, 1, timestamp_at(600), 1),
        ],
    )
    path_args = str(data_dir), str(tmp_path / "out")
    latency.latency_objective_job(spark, *path_args)
    latency.latency_objective_job(spark, *path_args, limit=10, allowed_share=0.25)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/budget")),
        [
            ("", timestamp_at(300), 2, 1, 2.0, 2.0, 2.0, True),
            ("", timestamp_at(600), 2, 1, 2.0, None, 2.0, False),
            ("", timestamp_at(900), 3, 1, 4 / 3, 0.0, 4 / 3, False),
        ],
    )
    with pytest.raises(ValueError, match="allowed share"):
        latency.latency_objective_job(spark, *path_args, allowed_share=0)


def test_redundant_label_combinations_are_pruned_even_with_near_equal_slow_ratios(
    spark,
):
    num_samples = 10**17
    rows = [
        ({"host": "a", "op": "x", "gone": None}, num_samples, num_samples // 2 + 1),
        ({"host": "a", "op": "y"}, num_samples, num_samples // 2),
        ({"host": "b", "op": "x"}, num_samples, 0),
        ({}, num_samples, 0),
    ]
    series_df = create_df(
        spark, rows, "variables map<string,string>, samples long, slow long"
    )
    ranked_df = rank_slow_labels(series_df, 100).select("place", "labels")
    assert_rows(
        ranked_df, list(enumerate(["host=a", "host=a,op=x", "op=y", "op=x"], 1))
    )
