import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from namebridge.plans.joins import BROADCAST_SETTING
from namebridge.session import get_local_session
from tests import odd_rows
from tests.helpers import read_rows, write_rows

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
    session = get_local_session(
        cores=4,
        memory="3g",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 sample tables with edge-case rows appended to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table, extra_rows in odd_rows.TABLES.items():
        write_rows(
            tables_dir / f"{table}.parquet",
            table,
            read_rows(data_root / "sf0.001", table) + extra_rows,
        )
    return str(tables_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable size-based broadcast joins to exercise the plans used on very large data."""
    thresholds = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, threshold in thresholds.items():
        spark.conf.set(key, threshold)
    yield
    for key in thresholds:
        spark.conf.unset(key)
