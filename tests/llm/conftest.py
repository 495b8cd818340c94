"""Test corpus fixture and Hypothesis settings for the property-based tests."""

import os

import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: these tests share the machine with a JVM, so timings are unreliable.
settings.register_profile(
    "corpus", deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
