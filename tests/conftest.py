import datetime as dt
import os

import pytest

from tidelog.session import build_session
from tidelog.sources.topics import TOPIC_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tidelog-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A broker time ``seconds`` after 2026-02-01 00:00 UTC."""
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def topic(spark):
    """Build a topic export from ``(partition, offset, ts, key, value)`` tuples."""
    def make(rows):
        return spark.createDataFrame(rows, TOPIC_SCHEMA)
    return make
