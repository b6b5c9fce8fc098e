import os
from pathlib import Path

import pytest

from closebook.runtime import build_session
from closebook.schema import TABLE_SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.builders import add_rows, table_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Create a data directory containing the generated tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("market")
    edge_case_tables = build_edge_case_tables()
    for table_name in TABLE_SCHEMAS:
        add_rows(output_dir, table_name, table_rows(data_dir, table_name))
        add_rows(output_dir, table_name, edge_case_tables.get(table_name, []))
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
