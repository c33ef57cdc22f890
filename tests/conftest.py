import pytest

from tests.odd_shop import write_edge_case_tables
from tests.support import SKEW_CONF, create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    """Return a data directory of small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def crowded(spark):
    """Configure the session to treat a few dozen rows as too large for a single task or a broadcast."""
    with settings(spark, SKEW_CONF):
        yield
