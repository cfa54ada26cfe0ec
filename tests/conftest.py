"""Shared fixtures. The local SparkSession uses a DST time zone to expose time zone dependencies."""

import uuid

import pytest

from deckstrata.operators import skew
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.session import build_session

pytest.register_assert_rewrite("tests.support")

TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Duser.timezone={TIME_ZONE} -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    session = build_session(
        "deckstrata-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(
        spark, str(tmp_path / "lakehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table plans: disable broadcasts and partition coalescing, and split hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "WIDE_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
