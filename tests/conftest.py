"""Shared fixtures for the Spark session, the generated tables and a per-test warehouse."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tellerlake.session import build_session
from tellerlake.warehouse import BUCKETS_SETTING, Warehouse
from tests.support.settings import LARGE_DATA_CONF, session_settings

pytest.register_assert_rewrite("tests.support.compare")

# The tests run many tiny jobs, for which the JVM's optimising compiler doesn't pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone far from UTC to expose time zone assumptions."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            BUCKETS_SETTING: "4",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the generated tables at all three scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs by disabling broadcasts and using tiny slices."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test with both the small-data and the large-data query plans."""
    with session_settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
