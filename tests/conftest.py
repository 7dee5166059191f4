import math
import os

import pytest

from stockpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="stockpulse-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalise(value):
    """Comparable form of a result cell: floats rounded to 6 places."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "isoformat"):
        return str(value).replace("+00:00", "")
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=lambda r: tuple((v is None, str(v)) for v in r))
