from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import session_setting
from wattshed.session import build_session
from wattshed.storage import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def without_adaptive_plans(spark):
    """Disable adaptive query execution, which would coalesce small shuffle partitions and hide skew."""
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield
