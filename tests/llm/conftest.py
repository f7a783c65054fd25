import pytest


@pytest.fixture()
def frame(spark):
    """Builds a DataFrame from rows and a schema string over several partitions."""
    def make(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)
    return make
