"""Tests for report history retention. All reports are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    timestamp_at,
    epoch_seconds_at,
    create_df,
    collect_sorted_rows,
)
from ticktally import cli
from ticktally.functions.clock import HOUR
from ticktally.operators.retention import ReportHistory
from ticktally.sinks.tables import read_latest_snapshot
from ticktally.sources.storage import Folder

REPORT_OFFSETS_SECONDS = [
    10,
    HOUR + 10,
    HOUR + 70,
    HOUR + 70,
    HOUR + 600,
    2 * HOUR,
    3 * HOUR,
    3 * HOUR + 60,
]


def make_report_json(timestamp_ms: int, metric=None) -> str:
    fields = {"type": "counter", "name": "n", "time_stamp": timestamp_ms, "value": {}}
    return json.dumps(fields | {"metric": metric})


def create_report_history(
    spark, table_dir: Path, payloads: list[str] | None = None
) -> ReportHistory:
    payloads = payloads or [
        make_report_json(1000 * epoch_seconds_at(offset))
        for offset in REPORT_OFFSETS_SECONDS
    ]
    history = ReportHistory(spark, str(table_dir))
    history.store(create_df(spark, list(enumerate(payloads)), "seq long, value string"))
    return history


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_retention_deletes_expired_reports_and_preserves_recent_files(spark, tmp_path):
    history = create_report_history(spark, tmp_path)
    recent_mtimes = get_file_mtimes(next(tmp_path.rglob("hour=2024010103")))
    assert history.age(timestamp_at(3 * HOUR)) == []
    expected = [(3, 2), (4, 1), (5, 1), (6, 1), (7, 1)]
    assert_rows(history.read().select("seq", "rounds"), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "data")).select("seq", "rounds"), expected
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert recent_mtimes.items() <= mtimes_after.items()
    ReportHistory(spark, str(tmp_path)).age(timestamp_at(3 * HOUR))
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_hourly_retention_matches_single_run(spark, tmp_path):
    incremental, single_run = (
        create_report_history(spark, tmp_path / name) for name in "ab"
    )
    for hour in (1, 2, 3):
        incremental.age(timestamp_at(hour * HOUR))
    single_run.age(timestamp_at(3 * HOUR))
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(
        single_run.read()
    )


def test_files_from_previous_run_are_listed_but_not_deleted(spark, tmp_path, capsys):
    create_report_history(spark, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    options = ["--hour", "2024-01-01T03:00", "--retention-hours", "1"]
    cli.main(["age", "--table", str(tmp_path), *options])
    listed_partitions = [
        Path(line).name for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_partitions == [
        "hour=2024010100",
        "hour=2024010101",
        "hour=2024010102",
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_rows(
        read_latest_snapshot(spark, str(tmp_path)).select("seq"), [(5,), (6,), (7,)]
    )


def test_crash_before_commit_preserves_latest_snapshot(spark, tmp_path, monkeypatch):
    history = create_report_history(spark, tmp_path)
    rows_before = collect_sorted_rows(history.read())

    def crash(*_):
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Folder, "publish_text", crash)
    with pytest.raises(RuntimeError, match="made-up crash"):
        history.age(timestamp_at(3 * HOUR))
    assert (
        collect_sorted_rows(read_latest_snapshot(spark, str(tmp_path))) == rows_before
    )


def test_sources_are_keyed_by_non_null_labels_at_extreme_timestamps(spark, tmp_path):
    labels = [
        None,
        {},
        {"a": None},
        {"a": "1", "b": "2"},
        {"b": "2", "a": "1"},
        {"a": "1,b=2"},
    ]
    payloads = [
        *(make_report_json(2**62, metric) for metric in labels),
        make_report_json(-(2**62)),
    ]
    history = create_report_history(spark, tmp_path, payloads)
    history.age(timestamp_at(0))
    assert_rows(
        history.read().select("seq", "tier"), [(2, "full"), (4, "full"), (5, "full")]
    )
    with pytest.raises(ValueError, match="start of an hour"):
        history.age(timestamp_at(60))
