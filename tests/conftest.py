"""Shared fixtures for Spark sessions, warehouses and test data."""

import os
from unittest.mock import Mock

import pytest

from stallwise.operators import salting
from stallwise.session import start_session
from stallwise.sources.warehouse import Warehouse
from tests.marketplace import make_edge_case_marketplace, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a large UTC offset, to catch results that depend on the time zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "8",
            # Some tests inject executor loss far more often than it would occur on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Share compiled code across the many test sessions, and skip detailed plan descriptions, which go unused.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def own_session(spark):
    """An isolated session whose config and temporary views a test may change."""
    return spark.newSession()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def eager_salting(monkeypatch):
    """Treat every key with more than two rows as a hot key."""
    monkeypatch.setattr(salting, "MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(salting, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(salting, "ROWS_PER_LANE", 2)


@pytest.fixture
def mock(monkeypatch):
    """Patch a module's function with a spy that records calls; ``run=False`` also stubs it out."""

    def patch(module, name, run=True):
        spy = Mock(wraps=getattr(module, name) if run else None)
        monkeypatch.setattr(module, name, spy)
        return spy

    return patch


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """A marketplace dataset of about 3,000 orders."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """A marketplace dataset of about 30,000 orders, for tests that need dense weekly sales."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_marketplace()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
