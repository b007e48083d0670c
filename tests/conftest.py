import os
from functools import partial
from pathlib import Path

import pytest

from reelscore.session import build_session
from reelscore.sources.folders import Folder
from reelscore.sources.tables import SCHEMAS, literal_table
from tests import awkward
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Show full paths in query plans, so tests can distinguish scratch tables from inputs.
            "spark.sql.maxMetadataStringLength": "1000",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def many_genres_dir(tmp_path_factory):
    """Write 60 movies with 100 unique genres each, reusing the ratings as the probe set."""
    movies = [
        (
            item,
            f"Film ({1990 + item % 7})",
            "Saga" + "".join(f"|{item}-{n}" for n in range(100)),
        )
        for item in range(60)
    ]
    ratings = [
        (user, item, (user * item % 9 + 2) / 2, 1)
        for user in range(24)
        for item in range(user % 3, 60, 3)
    ]
    data_dir = tmp_path_factory.mktemp("genres")
    return write_tables(data_dir, movies=movies, ratings=ratings, probe_ratings=ratings)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
