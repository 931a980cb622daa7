from __future__ import annotations

import os
from functools import partial

import pytest

from bidtally import Warehouse, build_session
from bidtally.session import SHARED_FOLDER_SETTING
from tests.building import write_tables
from tests.odd_rows import EdgeCaseGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition within the test data, which must not affect results."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the sample dataset, which holds one week of ad exchange traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to this test's input tables and returns their folder."""
    return partial(write_tables, tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
