from __future__ import annotations

import os

import pytest

from sparkscore.operators.joins import BROADCAST_BYTES_KEY
from sparkscore.operators.ordering import MIN_SLICE_ROWS_KEY
from sparkscore.runtime import get_session
from tests import awkward_tables
from tests.helpers import settings

# The suite runs thousands of tiny queries, which do not benefit from large memory pages or the optimising JIT compiler.
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}

# Force small data through the cluster-scale code paths: many partitions, and salted joins instead of broadcast joins.
# The time zone deliberately has a large UTC offset that is not a whole number of hours.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_KEY: "-1",
    MIN_SLICE_ROWS_KEY: "1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="what every job is checked on: folders of TEST_DATA_DIR, 'awkward' (hand-made rows) and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the generated dataset with 15,000 training applicants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the small, hand-crafted edge-case dataset and return its path."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write a dataset in which every table except ``model_bundles`` is empty and return its path."""
    rows_by_table = {
        name: rows if name == "model_bundles" else []
        for name, rows in awkward_tables.ROWS.items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture
def dataset(request) -> str:
    """Return the path for each ``--datasets`` entry. The ``awkward`` dataset also enables ``like_a_cluster``."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
