"""Fixtures for the training-data operators."""

import pytest

from tests.support import settings
from tillmart.llm.queries import VOCABULARY_FILE
from tillmart.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture
def at_scale(spark, nothing_is_small):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
