import os
from pathlib import Path

import pytest

from foldwise.session import create_session
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to catch features that wrongly depend on the zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the realistic sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def built(tmp_path_factory) -> str:
    """Return the path to small synthetic tables with known signals and many edge cases."""
    return write_tables(tmp_path_factory.mktemp("built"), **made_up.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a set of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(made_up.TABLES, [])
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
