"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from grossup.session import session_builder
from grossup.sources import sizes
from tests.rough import write_dirty_copy
from tests.support import spark_settings

# Increase the JVM code cache, since the test suite triggers far more codegen than any single job.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("grossup-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(medium_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def at_scale(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Disable broadcast joins and AQE partition coalescing so small inputs exercise the large-table code paths."""
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, overrides):
        yield
