"""SparkSession fixtures shared by all tests."""

import pytest

from tests.support import start_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all job tests on this folder of TEST_DATA_DIR, or on the 'built' tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("scratch"))
    yield session
    session.stop()


@pytest.fixture
def cluster(spark):
    """Return a session that mimics large tables by disabling auto-broadcast joins and shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
