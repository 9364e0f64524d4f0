import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Builds a small table from tuples and a schema string."""
    return lambda data, schema: spark.createDataFrame(data, schema)
