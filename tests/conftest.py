import os
import uuid
from pathlib import Path

import pytest

from ledgerspark.runtime import SHARED_FOLDER_SETTING, build_session
from ledgerspark.sources.store import Store
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def second_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "second"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(request):
    """Return the dataset directory selected by an indirect parameter: small, medium, odd (edge cases) or empty."""
    return request.getfixturevalue(f"{request.param}_data")
