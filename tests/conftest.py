import pytest

from batchgate.jobs.dataset import Dataset
from batchgate.operators import lookup, skew
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "output"), str(tmp_path / "metrics"))


@pytest.fixture
def at_scale(monkeypatch):
    """Force the large-table code paths on small tables: no broadcast joins, no IN lists, and hot-key handling."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_LISTED_IDS", 1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
