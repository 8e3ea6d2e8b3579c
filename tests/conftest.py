import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests import odd_rows
from tests.comparing import collect_rows
from tillhouse.jobs.catalogue import JOBS
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks and stages, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Disable the C2 JIT compiler; its overhead outweighs the speedup on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=4)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset large enough for measuring accuracy."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to small edge-case tables with nulls, ties, duplicates and malformed values."""
    return odd_rows.write_folder(
        tmp_path_factory.mktemp("odd"), odd_rows.generate_two_day_dataset()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_rows.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def job_rows(spark, request):
    """Provide a function that returns a job's output rows for an input directory.

    The jobs for the module's selected tests run concurrently.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)

    def run_job(name, input_dir):
        return collect_rows(JOBS[name](spark, input_dir))

    @cache
    def submit_jobs(input_dir):
        return {name: pool.submit(run_job, name, input_dir) for name in job_names}

    yield lambda name, input_dir: submit_jobs(input_dir)[name].result()
    pool.shutdown(cancel_futures=True)
