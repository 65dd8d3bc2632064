import os
import time
from pathlib import Path

import pytest

from cupel.session import build_session
from cupel.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the local time zone, and the tests expect UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "shop")


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, root)
