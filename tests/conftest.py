import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratebook.session import build_session
from ratebook.sinks.warehouse import Warehouse
from tests import hostile
from tests.builders import DataFolder

# Disable the C2 JIT compiler, whose overhead never pays off on tables this small.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "ratebook tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Use a non-UTC session time zone to catch unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stock_dir() -> str:
    """Return the path to the standard medium-sized test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data = DataFolder(tmp_path_factory.mktemp("hostile"))
    hostile.populate_inputs(data, seed=1)
    return data.path


@pytest.fixture(params=["stock_dir", "hostile_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path: Path) -> DataFolder:
    """Create a folder of empty input tables for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_automatic_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables get the same join plans as large ones."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, -1)
    yield
    spark.conf.unset(conf_key)
