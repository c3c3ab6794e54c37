"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kronefolio import build_session
from kronefolio.session import settings
from tests.awkward import generate_edge_case_tables
from tests.tables import NO_BROADCAST, write_tables

# The tests run many query plans on small data, so the optimising JIT compiler would only add overhead.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Plan every join as if its smaller side exceeded the broadcast threshold."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def own_catalog(spark: SparkSession) -> Iterator[None]:
    """Drop non-default databases on teardown, as permanent tables would block later dry runs from publishing."""
    yield
    for (namespace,) in (
        spark.sql("SHOW DATABASES").filter("namespace <> 'default'").collect()
    ):
        spark.sql(f"DROP DATABASE `{namespace}` CASCADE")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with small-data plans, and the edge-case tables with large-data (no broadcast) plans."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("awkward_dir")
