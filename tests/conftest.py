import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from storepulse.session import session_builder
from tests.odd_logs import EdgeCaseLogBuilder, write_logs
from tests.support import tiny_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in an unusual time zone, since results must be time zone independent."""
    session = (
        session_builder()
        .master("local[*]")
        # The tests run thousands of tiny jobs, which the JVM's optimising compiler only slows down.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "6g")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("odd"), EdgeCaseLogBuilder(seed=1).build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(EdgeCaseLogBuilder(seed=1).build(), []),
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with tiny_thresholds(spark):
        yield
