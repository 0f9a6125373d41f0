import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from tests.odd_platform import EdgeCaseDataGenerator
from tests.snapshots import dicts, write_snapshot
from tracklake import jobs
from tracklake.operators.svd import MAX_BLOCK_ENTRIES
from tracklake.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_TILE_ROWS,
    build_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Start from a temp directory so that, as on a cluster, workers cannot import this package.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with limits low enough that small inputs exercise the skewed-key and large-table code paths."""
    session = spark.newSession()
    for limit, value in {
        MAX_GROUP_ROWS: 3,
        MAX_TILE_ROWS: 8,
        MAX_BLOCK_ENTRIES: 8,
        MAX_BROADCAST_BYTES: 2,
    }.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def _requires_job_result(item):
    return item.originalname == "test_result"


def pytest_collection_modifyitems(items):
    items.sort(key=_requires_job_result)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request):
    """Submit the jobs for the selected result tests and yield futures of their dtypes and rows.

    Jobs on such small inputs leave most cores idle, so they run concurrently with the other tests and are checked last.
    """

    def run_job(job_name, spark, data_dir):
        result_df = getattr(jobs, job_name)(spark, data_dir)
        return result_df.dtypes, dicts(result_df)

    pool = ThreadPoolExecutor(max_workers=3)
    futures = {}
    for item in filter(_requires_job_result, request.session.items):
        job_name, tables, session = case = tuple(
            map(item.callspec.getparam, ("job_name", "tables", "session"))
        )
        futures[case] = pool.submit(
            run_job,
            job_name,
            request.getfixturevalue(session),
            request.getfixturevalue(tables),
        )
    yield futures
    pool.shutdown(cancel_futures=True)
