"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_SCALE_CONF, settings
from tieout.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> Path:
    """Directory of sample tables with about 10,000 rows per side."""
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    """Directory of dataset tables with edge-case values and heavily skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> Path:
    """Directory of empty dataset tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Run a test on the sample tables, then on the edge-case tables with skew handling forced."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return str(request.getfixturevalue(f"{request.param}_folder"))


@pytest.fixture
def tiny_slices(spark):
    """Configure the session to treat small tables as large and heavily skewed."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["whole_keys", "sliced_keys"])
def any_slicing(request):
    """Run a test once with the default settings and once with skew handling forced."""
    if request.param == "sliced_keys":
        request.getfixturevalue("tiny_slices")
