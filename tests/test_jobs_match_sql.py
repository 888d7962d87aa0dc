"""Check that every job with a SQL equivalent matches it on sample, edge-case and empty tables."""

import pytest

from tests.stated_jobs import BATCH_JOBS, STREAM_JOBS
from tests.support import assert_matches_sql
from ticktally.operators.ordered import SLICE_ROWS_SETTING

JOBS = BATCH_JOBS | STREAM_JOBS

pytestmark = pytest.mark.parametrize("job", JOBS)


def make_sql_checker(spark, data_dir):
    return lambda job: assert_matches_sql(
        job(spark, str(data_dir)), data_dir, JOBS[job]
    )


def test_matches_sql_on_sample_tables(spark, test_data, side_by_side, job):
    side_by_side(make_sql_checker(spark, test_data / "sf0.01"))


def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, awkward_tables, settings, side_by_side, job
):
    settings({SLICE_ROWS_SETTING: 7})
    side_by_side(make_sql_checker(spark, awkward_tables))


def test_matches_sql_on_empty_tables(spark, empty_tables, side_by_side, job):
    side_by_side(make_sql_checker(spark, empty_tables))
