"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import made_up
from zonemetrics.operators.slices import SLICE_ROWS_SETTING
from zonemetrics.session import build_session, overridden


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions to speed up jobs that checkpoint per-partition state after every batch."""
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that small inputs exercise the code paths that split large groups."""
    with overridden(spark, {SLICE_ROWS_SETTING: "8"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    """Run a test both with and without group slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Run a test against each of the data directories below."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing twelve hours of realistic logs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with ties, boundary values, nulls, duplicates and malformed messages."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table exists but is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
