import os

import pytest

from pickwise.session import build_session
from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a non-UTC time zone and no partition coalescing, since UTC and coalescing can mask bugs.

    Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, tiny_dir):
    """Directory of small generated tables with many ties, duplicates, nulls and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(), others_from=tiny_dir
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, tiny_dir):
    """Directory in which all tables are empty except those holding the saved models."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(awkward.tables(), ()),
        others_from=tiny_dir,
    )


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
