import os
import time
from pathlib import Path

import pytest

from accesslens.operators.tuning import SMALL_INPUT_SETTING
from accesslens.session import build_session
from accesslens.sources.filesystem import Location
from accesslens.sources.snapshot import Snapshot
from tests import awkward
from tests.support import write_snapshot

# The tests run many tiny query plans, for which the JVM's C1 compiler is the better choice.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the process time zone. The session time zone is deliberately
    # different, since results must not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def no_broadcast(spark):
    """Return a session that treats every table as large, to exercise the large-scale query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(SMALL_INPUT_SETTING, "-1")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return snapshot folders by name: the provided datasets, an edge-case one and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def snapshot(spark, tmp_path_factory):
    """Return a factory that builds a snapshot from lists of tuples keyed by table name."""
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("rows"), **tables)
    )


@pytest.fixture
def work(spark, tmp_path):
    return Location(spark, str(tmp_path))
