import os

import pytest

from smeltery import Schema, Warehouse, build_session
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "smeltery-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), like=data_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def schema(spark):
    return Schema.scratch(spark, "test")


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
