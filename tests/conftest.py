import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sluiceway.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.planChangeValidation": "true",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def each_sample(request, sample_dir) -> str:
    """Parametrize over the smallest sample and, if present, the sibling dataset with nulls and duplicates."""
    data_dir = Path(sample_dir).with_name(request.param)
    if request.param == "odd" and not data_dir.exists():
        pytest.skip(f"there is no {data_dir}")
    return str(data_dir)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Provide a getter for a job's result on a data directory. The module's selected jobs run in a thread pool."""
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    futures = {}

    def get_result(job, data_dir):
        if data_dir not in futures:
            futures[data_dir] = {
                case["job"]: pool.submit(
                    lambda run: run(spark, data_dir).toArrow(), case["job"]
                )
                for case in test_cases
            }
        return futures[data_dir][job].result()

    pool = ThreadPoolExecutor(4)
    yield get_result
    pool.shutdown(cancel_futures=True)
