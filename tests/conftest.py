"""Fixtures shared by all tests."""

import os

import pytest

from broadsheet.session import temporary_settings
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def large_batches(spark):
    """Use Spark's default Arrow batch size, as in an untuned session."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        yield
