import os
from pathlib import Path

import pytest

from rollwatch.session import local_session
from rollwatch.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.awkward import generate_edge_case_tables
from tests.support import overriding, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler, which is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "UTC",
    }
    session = local_session(4, conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample market dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small market dataset full of nulls, ties, duplicates and malformed text, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def oversized(spark):
    """Lower the size limits so that small tables take the large-table code paths, across several partitions."""
    limits = {
        MAX_GROUP_ROWS: 3,
        MAX_BROADCAST_ROWS: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, limits):
        yield


@pytest.fixture(params=["modest", "oversized"])
def any_size(request):
    """Run a test once with the default limits and once with ``oversized``."""
    if request.param == "oversized":
        request.getfixturevalue("oversized")
