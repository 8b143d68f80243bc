import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from wardstar.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            # Share compiled code and limit UI history to speed up thousands of small queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "50",
            # `measured` looks up every stage of a block, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session that forces shuffle joins and multiple partitions to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """A data directory containing the edge-case tables from `tests.odd_tables`."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse_path(tmp_path) -> str:
    return str(tmp_path / "warehouse")
