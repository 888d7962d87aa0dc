import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_tables
from ticktally.session import build_session
from ticktally.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ticktally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Use a large, fractional-hour UTC offset to catch jobs that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def _outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, _outcomes):
    """Return a function that runs ``check(job)`` for a test parametrized by ``job``.

    Small jobs leave most cores idle, so the first test case checks all selected jobs in a thread
    pool. Each case then reports the cached result for its own job.
    """

    def run_check(check) -> None:
        test_func = request.function
        if test_func not in _outcomes:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            jobs = [case.callspec.params["job"] for case in cases]
            with ThreadPoolExecutor(max_workers=4) as pool:
                _outcomes[test_func] = {job: pool.submit(check, job) for job in jobs}
        _outcomes[test_func][request.node.callspec.params["job"]].result()

    return run_check
