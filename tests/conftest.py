import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="encore-test-")
    builder = (SparkSession.builder.master("local[8]").appName("encore-tests")
               .config("spark.checkpoint.dir", shared)
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "America/Los_Angeles"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden_dir(spark, tmp_path_factory) -> str:
    from tests.golden import write_golden
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))
