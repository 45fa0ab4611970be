import os
from functools import cache

import pytest

from laurelink.session import build_session
from laurelink.sources.files import Folder
from tests import awkward
from tests.model.reports import ReferenceModel
from tests.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001,awkward,empty",
        help="datasets on which every job is checked: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled.

    This makes small tables use the same execution plans as large ones. The time zone is far from UTC to verify
    that no result depends on it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture
def wide_spark(shuffling_spark):
    """Yield ``shuffling_spark`` with enough shuffle partitions to detect skew."""
    original_partitions = shuffling_spark.conf.get("spark.sql.shuffle.partitions")
    shuffling_spark.conf.set("spark.sql.shuffle.partitions", "12")
    yield shuffling_spark
    shuffling_spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a function that maps a dataset name to its directory."""

    @cache
    def get_dataset_dir(name):
        if name in ("awkward", "empty"):
            return write_tables(
                tmp_path_factory.mktemp(name),
                **(awkward.tables() if name == "awkward" else {})
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def model(data_dir):
    """Return a function that maps a dataset name to its brute-force reference model."""
    return cache(lambda name: ReferenceModel(data_dir(name)))


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
