import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tabscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabscope-test-state-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def employees(spark):
    """A ten-row employee table (made-up people) with a file-order column."""
    rows = [("Alice", 30, 70000, "Engineering"), ("Bob", 25, 55000, "Marketing"),
            ("Charlie", 35, 80000, "Engineering"), ("Diana", 28, 60000, "Sales"),
            ("Eve", 32, 75000, "Engineering"), ("Frank", 45, 90000, "Marketing"),
            ("Grace", 29, 65000, "Sales"), ("Hank", 38, 85000, "Engineering"),
            ("Ivy", 26, 52000, "Marketing"), ("Jack", 33, 72000, "Sales")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "row_no bigint, name string, age bigint, salary bigint, department string")
    return df
