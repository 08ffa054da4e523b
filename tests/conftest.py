import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hydrocast-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hydrocast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def lines_df(spark, rows):
    """A lines table from (file_name, line_no, line) tuples."""
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
