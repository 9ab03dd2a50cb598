"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cauriflow.session import get_session
from cauriflow.sources.scratch import Scratch
from tests.awkward import generate_edge_case_tables
from tests.rows import treat_tables_as_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short queries, which finish faster with only the JVM's C1 JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    )
    session = get_session(
        "cauriflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scratch(spark) -> Scratch:
    return Scratch(spark, "test")


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch) -> None:
    """Run a test with the defaults, then again on the code paths for large and skewed tables."""
    if request.param == "large":
        treat_tables_as_large(monkeypatch)
