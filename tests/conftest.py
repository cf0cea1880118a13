import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from civiclake.jobs import all_jobs
from civiclake.plans.lakehouse import Lakehouse
from civiclake.session import build_session
from tests import made_up
from tests.support import Result, SqlTables

_MAX_PARALLEL_JOBS = 6


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="what the jobs run on: awkward, empty, or folders in TEST_DATA_DIR; comma-separated",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


def pytest_collection_modifyitems(items):
    """Run tests that need a job result last, so background jobs do not block the other tests."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run many short queries, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    generated_folders = {
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.awkward()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda name: generated_folders.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture
def sql(folder_of, dataset):
    return SqlTables(folder_of(dataset))


def _job_run_key(item) -> tuple[str, str]:
    return item.get_closest_marker("job").args[0], item.callspec.params["dataset"]


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, folder_of):
    """Run the jobs required by the selected tests concurrently, once per job and dataset."""
    # A separate session isolates the jobs from config changes made by other tests.
    jobs, session = all_jobs(), spark.newSession()

    def run_job(name: str, dataset: str) -> Result:
        return Result.of(jobs[name](session, folder_of(dataset)))

    run_keys = [
        _job_run_key(item)
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_PARALLEL_JOBS)
    yield {key: pool.submit(run_job, *key) for key in dict.fromkeys(run_keys)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job_runs, dataset) -> Result:
    return job_runs[_job_run_key(request.node)].result()
