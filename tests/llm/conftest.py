"""Fixtures of the corpus tests: small rows made up for the tests."""

import pytest


@pytest.fixture
def table(spark):
    """Build a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
