import pytest


@pytest.fixture
def folder(spark, tmp_path):
    """Writes made-up tables into a folder as queries read them."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
