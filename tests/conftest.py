import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import OUTPUT_DIR_CONF, RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    builder = SparkSession.builder.master("local[*]").appName("ledgerlake-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config(OUTPUT_DIR_CONF, f"{scratch}/output")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="ledgerlake-case-")
