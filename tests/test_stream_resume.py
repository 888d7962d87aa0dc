"""Tests that final streaming results are unaffected by batch boundaries, restarts and crashes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.stated_jobs import STREAM_JOBS
from tests.support import assert_matches_sql, write_tables
from ticktally.plans import streams, streams_sql
from ticktally.sources.storage import Folder
from ticktally.streaming.run import StreamRun

STREAMING_TABLES = (
    "text_lines",
    "metric_lifecycle",
    "metric_samples",
    "gauge_samples",
    "topic_messages",
)
NUM_INPUT_PARTS = 3

AFTER_OUTPUT = "a batch's output is complete, but Spark has not recorded the batch"
BEFORE_COMMIT = "a batch's files are written, but no table has committed them"


def write_input_part(data_dir, part_index: int):
    """Append one part of each streaming table. Part boundaries fall inside windows and sessions."""
    for name, rows in awkward.TABLES.items():
        if name in STREAMING_TABLES:
            start, stop = (
                len(rows) * boundary // NUM_INPUT_PARTS
                for boundary in (part_index, part_index + 1)
            )
            write_tables(data_dir, **{name: rows[start:stop]})
        elif part_index == 0:
            write_tables(data_dir, **{name: rows})


@pytest.fixture
def crashes(monkeypatch) -> dict:
    """Return a mutable mapping from a job's output directory to its injected failure point."""
    failure_points = {}
    original_start = StreamRun.start
    original_publish_text = Folder.publish_text

    def maybe_inject_failure(path: str, failure_point: str) -> None:
        if any(
            failure_points.get(str(directory)) == failure_point
            for directory in Path(path).parents
        ):
            raise RuntimeError("made-up crash")

    def patched_start(run, stream, handle, *args, **kwargs):
        def wrapped_handler(batch_df, batch_id):
            handle(batch_df, batch_id)
            maybe_inject_failure(run.checkpoint(), AFTER_OUTPUT)

        return original_start(run, stream, wrapped_handler, *args, **kwargs)

    def patched_publish_text(directory, name, text):
        maybe_inject_failure(directory.path, BEFORE_COMMIT)
        original_publish_text(directory, name, text)

    monkeypatch.setattr(StreamRun, "start", patched_start)
    monkeypatch.setattr(Folder, "publish_text", patched_publish_text)
    return failure_points


@pytest.fixture
def run_in_parts(spark, tmp_path, crashes):
    """Return a helper that writes a job's input in three parts and crashes the job on the second.

    The helper returns the input directory and a callable that resumes the job.
    """

    def run(job, failure_point):
        data_dir = tmp_path / job.__name__ / "data"
        output_dir = str(tmp_path / job.__name__ / "output")
        resume = partial(job, spark, str(data_dir), output_dir)
        write_input_part(data_dir, 0)
        resume()
        write_input_part(data_dir, 1)
        crashes[output_dir] = failure_point
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            resume()
        del crashes[output_dir]
        write_input_part(data_dir, 2)
        return data_dir, resume

    return run


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_batch_replay_causes_no_data_loss_or_duplicates(
    run_in_parts, side_by_side, job
):
    def check(job):
        data_dir, resume = run_in_parts(job, AFTER_OUTPUT)
        assert_matches_sql(resume(), data_dir, STREAM_JOBS[job])
        result_without_new_input = resume()
        assert_matches_sql(result_without_new_input, data_dir, STREAM_JOBS[job])

    side_by_side(check)


@pytest.mark.parametrize(
    "job",
    [
        streams.metric_reporter_job,
        streams.word_count_job,
        streams.email_meter_job,
        streams.stream_counter_totals,
        streams.stream_first_sample,
        streams.host_load_job,
    ],
)
def test_uncommitted_batch_is_reprocessed(run_in_parts, side_by_side, job):
    def check(job):
        data_dir, resume = run_in_parts(job, BEFORE_COMMIT)
        assert_matches_sql(resume(), data_dir, STREAM_JOBS[job])

    side_by_side(check)


def test_word_shard_assignment_is_stable_across_batches(run_in_parts):
    data_dir, resume = run_in_parts(streams.token_histogram_job, AFTER_OUTPUT)
    result = resume()
    assert_matches_sql(result.drop("shard"), data_dir, streams_sql.UNIT_RECORDS)
    assignments_df = result.select("word", "shard").distinct()
    assert assignments_df.count() == assignments_df.select("word").distinct().count()
    assert assignments_df.select("shard").distinct().count() > 2
