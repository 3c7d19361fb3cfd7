"""Configure property tests to run deterministically and without an example database."""

import os

import pytest
from hypothesis import HealthCheck, settings

settings.register_profile(
    "fixed",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("fixed")


@pytest.fixture(scope="session")
def small_dir(data_root):
    """A corpus of 200 documents, for the slower brute-force checks."""
    return os.path.join(data_root, "sf0.001")
