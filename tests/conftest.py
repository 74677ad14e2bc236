import os
import tempfile

import pytest

from cartwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("cartwise-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwise-ckpt-", dir="/tmp"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cartwise-test-", dir="/tmp")
