"""Shared fixtures for the Spark session and the test datasets under TEST_DATA_DIR."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linelake.session import local_session
from tests.feeding import StreamHarness
from tests.mangling import fuzz_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="the folder under TEST_DATA_DIR on which to run all named queries",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local Spark session with a large, fractional-hour UTC offset to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session("*", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir: Path, pytestconfig: pytest.Config) -> str:
    """Return the path to a dataset that exercises every rule, preferring the edge-case ("odd") copy if present."""
    default = "odd" if (data_dir / "odd").is_dir() else "sf0.01"
    return str(data_dir / (pytestconfig.getoption("--tables") or default))


@pytest.fixture(scope="session")
def small_tables(data_dir: Path, pytestconfig: pytest.Config) -> str:
    """Return the path to a small dataset for jobs that write hourly partitions or run in multiple batches."""
    return str(data_dir / (pytestconfig.getoption("--tables") or "sf0.001"))


@pytest.fixture(scope="session")
def mangled_tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("mangled")
    fuzz_tables(data_dir / "sf0.001", output_dir)
    return str(output_dir)
