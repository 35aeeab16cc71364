import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditloom.portfolio import Portfolio
from creditloom.session import build_session

pytest.register_assert_rewrite("tests.compare")

# Tests run many query plans on small data, so the optimising JIT compiler is not worth its cost.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable partition coalescing so small test data spans multiple tasks, as large data would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tables_dir) -> str:
    """Path to a dataset with thousands of loans, preferring the one with extra nulls and duplicates."""
    return str(tables_dir / ("odd" if (tables_dir / "odd").is_dir() else "sf0.01"))


@pytest.fixture(scope="session")
def portfolio(spark, data_dir) -> Portfolio:
    return Portfolio(spark, data_dir)
