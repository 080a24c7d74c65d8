"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from starloom.session import build_session
from tests import made_up
from tests.settings import MANY_TASKS_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starloom-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST transitions in this zone skipped midnight in some years, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def many_tasks(configure):
    configure(MANY_TASKS_CONF)


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_exports(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def miniature_dir(tmp_path_factory):
    return made_up.write_exports(
        tmp_path_factory.mktemp("miniature"), made_up.MINIATURE_SHOP
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
