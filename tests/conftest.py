import os
from pathlib import Path

import pytest

from hearthledger.session import build_session
from tests import awkward
from tests.support import write_tables


def sample_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(sample_tables("sf0.01"))


@pytest.fixture(scope="session")
def smallest_dir():
    return str(sample_tables("sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case households."""
    tables = awkward.build_edge_case_tables(sample_tables("sf0.001"))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)
