import os
from pathlib import Path

import pytest

from curbside.operators import joins
from curbside.session import local_session
from curbside.workspace import create_namespace
from tests import awkward_rows
from tests.builders import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), **awkward_rows.DATASETS)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_rows.DATASETS, [])
    )


@pytest.fixture
def data_dir(request):
    """Return the data directory fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark):
    return create_namespace(spark)


@pytest.fixture
def set_option(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, set_option):
    """Force the large-table join strategy, treating keys with three or more rows as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
