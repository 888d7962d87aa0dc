"""Tests for text file sources and sinks, shared storage and the CLI."""

import json

import pytest

from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    text_lines,
    write_tables,
)
from ticktally import cli
from ticktally.plans import feeds, registry, reporting, streams, text
from ticktally.sinks.files import write_records
from ticktally.sources.lines import read_capture_files, read_lines, read_socket_lines
from ticktally.sources.storage import Scratch, get_shared_dir

BODY = b"one\r\ntwo\rstill two\r\r\n\nlast"
EXPECTED_LINES = ["one", "two\rstill two\r", "", "last"]


@pytest.fixture
def captures(tmp_path):
    (tmp_path / "in/feed_id=7").mkdir(parents=True)
    (tmp_path / "in/feed_id=7/42.txt").write_bytes(BODY)
    return tmp_path / "in"


def test_text_files_split_only_on_line_feeds(spark, captures):
    assert_rows(
        read_lines(spark, str(captures)).select("line"),
        [(line,) for line in EXPECTED_LINES],
    )


def test_capture_files_and_table_produce_same_lines(spark, captures, tmp_path):
    file_lines_df = text.store_capture_lines(read_capture_files(spark, str(captures)))
    capture_id = file_lines_df.first().capture_id
    write_tables(
        tmp_path, text_captures=[(capture_id, 7, timestamp_at(0), BODY.decode())]
    )
    assert collect_sorted_rows(file_lines_df) == [
        (capture_id, i, 7, line) for i, line in enumerate(EXPECTED_LINES)
    ]
    assert collect_sorted_rows(file_lines_df) == collect_sorted_rows(
        text.read_text_lines(spark, str(tmp_path))
    )


def test_capture_ids_are_unique_and_independent_of_base_path(spark, tmp_path):
    names = ["1.txt", "01.txt", "feed_id=7/1.txt", "feed_id=8/1.txt", "day2/1.txt"]
    id_mappings = []
    for base_dir in (tmp_path / "here", tmp_path / "some where/else"):
        for name in names:
            (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / name).write_text(name)
        captures_df = read_capture_files(spark, str(base_dir))
        id_mappings.append(
            dict(collect_sorted_rows(captures_df.select("body", "capture_id")))
        )
    assert id_mappings[0] == id_mappings[1] and id_mappings[0]["1.txt"] == 1
    assert len(set(id_mappings[0].values())) == len(names)


def test_capture_stream_appends_only_new_files(spark, captures, tmp_path):
    command = [
        "captures",
        "--source",
        str(captures),
        "--output",
        str(tmp_path / "out"),
        "--new-only",
    ]
    cli.main(command)
    (captures / "notes.log").write_bytes(BODY)
    cli.main(command)
    lines_df = spark.read.parquet(str(tmp_path / "out/lines"))
    assert_rows(lines_df.groupBy("feed_id").count(), [(None, 4), (7, 4)])


@pytest.mark.parametrize(
    "address", ["", "host", "host:", ":80", "host:http", "host:65536"]
)
def test_socket_source_requires_valid_host_and_port(spark, address):
    with pytest.raises(ValueError, match="host:port"):
        read_socket_lines(spark, address)


def test_records_round_trip_and_overwrite_previous_output(spark, tmp_path):
    schema = "word string, total long"
    write_records(create_df(spark, [("stale", 1)], schema), str(tmp_path / "records"))
    counts = [
        (word, 10**n)
        for n, word in enumerate(["", "a,1)", "(", "x\ny", "\\n", "z\r", "😀"])
    ]
    written_df = write_records(
        create_df(spark, counts, schema), str(tmp_path / "records")
    )
    assert_rows(
        written_df, [(word, total, f"({word},{total})") for word, total in counts]
    )
    assert len(text_lines(tmp_path)) == len(counts)


@pytest.mark.parametrize(
    "job",
    [reporting.gauge_report, reporting.histogram_report, feeds.feed_metric_messages],
)
def test_written_json_lines_match_returned_messages(
    spark, awkward_tables, tmp_path, job
):
    messages = collect_sorted_rows(
        job(spark, str(awkward_tables), str(tmp_path)).select("message")
    )
    assert text_lines(tmp_path / "messages") == [message for (message,) in messages]
    fields = ["cluster", "type", "name", "host", "time_stamp", "metric", "value"]
    assert all(list(json.loads(message)) == fields for (message,) in messages)


def test_directory_with_unrelated_files_is_not_overwritten(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "records").mkdir()
    (tmp_path / "records/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        text.word_totals(spark, str(awkward_tables), str(tmp_path))
    assert (tmp_path / "records/notes.txt").read_text() == "keep"


def test_invalid_feeds_are_written_with_rejection_reason(
    spark, awkward_tables, tmp_path
):
    feeds.feed_metric_messages(spark, str(awkward_tables), str(tmp_path))
    assert dict(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "refused_feeds")))
    ) == (
        {3: "no_host"}
        | dict.fromkeys([4, 5, 8], "bad_port")
        | dict.fromkeys([6, 9, 10], "unknown")
    )


def test_events_are_partitioned_by_kind_or_quarantined(spark, awkward_tables, tmp_path):
    registry.classify_metrics(spark, str(awkward_tables), str(tmp_path))
    partitions = sorted(path.name for path in (tmp_path / "supported").glob("kind=*"))
    assert partitions == ["kind=counter", "kind=gauge", "kind=histogram", "kind=meter"]
    quarantined_types = {
        row[0]
        for row in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")).select("type")
        )
    }
    assert quarantined_types and quarantined_types <= {"timer", "Histogram", "meter "}


def test_intermediate_results_are_stored_in_shared_directory(spark):
    scratch = Scratch(spark)
    initial_df = scratch.keep(spark.range(3))
    filtered_df = scratch.replace(initial_df.filter("id > 0"))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in filtered_df.inputFiles()
    )
    assert_rows(filtered_df, [(1,), (2,)])


@pytest.mark.parametrize(
    "arguments",
    [[], ["--source", "in"], ["--output", "out"], ["--source", "", "--output", "o"]],
)
def test_cli_requires_source_and_output(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["stream", "word_count_job", *arguments])
    assert exc_info.value.code == 2


def test_stream_rejects_missing_source(spark, tmp_path):
    path_args = ["--source", str(tmp_path / "typo"), "--output", str(tmp_path / "out")]
    with pytest.raises(FileNotFoundError, match="no table text_lines"):
        cli.main(["stream", "word_count_job", *path_args])


def test_cli_streams_text_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    # The email address is fake test data.
    (tmp_path / "in/mail.txt").write_text("a@b.co hi\na@b.co\n")
    path_args = ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    options = ["--format", "text", "--instances", "3", "--console"]
    cli.main(["stream", "parallel_email_count_job", *path_args, *options])
    assert capsys.readouterr().out == "(a@b.co,1)\n(a@b.co,2)\n"
    assert text_lines(tmp_path / "out/records") == ["(a@b.co,1)", "(a@b.co,2)"]
    reject_counts = [
        json.loads(line)["count"] for line in text_lines(tmp_path / "out/outCounter")
    ]
    assert sorted(reject_counts) == [0, 0, 1]


def test_cli_passes_options_to_table_job(spark, awkward_tables, tmp_path):
    path_args = ["--source", str(awkward_tables), "--output", str(tmp_path)]
    options = [
        "--start",
        "2024-01-01T01:00",
        "--end",
        "2024-01-01T02:30+01:00",
        "--every",
        "1800",
    ]
    cli.main(["run", "report_backfill", *path_args, *options])
    ticks_df = spark.read.parquet(str(tmp_path / "result")).select("tick").distinct()
    assert_rows(ticks_df, [(timestamp_at(3600),), (timestamp_at(5400),)])


def test_event_time_job_rejects_sources_without_event_timestamps():
    path_args = ["--source", "in", "--output", "out"]
    with pytest.raises(SystemExit):
        cli.main(["stream", "stream_event_time_counts", *path_args, "--format", "text"])


def test_streaming_jobs_are_registered_as_both_stream_and_table_jobs():
    table_job_names = {
        name
        for name, job in cli.TABLE_JOBS.items()
        if job.__module__ == streams.__name__
    }
    assert cli.STREAM_JOBS.keys() == table_job_names
