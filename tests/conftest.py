import os
from pathlib import Path

import pytest

from panelcast.operators.skew import ROWS_PER_TASK_SETTING
from panelcast.session import build_session
from tests.made_up_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("panelcast-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("made-up"))


@pytest.fixture
def tiny_tasks(spark):
    """Force small tables through the large-scale code paths: salted joins, partitioned sorts and factor merging."""
    settings = {
        ROWS_PER_TASK_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["sample tables", "awkward rows, split"])
def data_dir(request) -> str:
    if request.param == "sample tables":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue("made_up_dir")
