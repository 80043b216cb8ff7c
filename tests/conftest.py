"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data, builders
from txnscore.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once to mimic cluster behaviour."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(setting) -> None:
    """Disable broadcast joins so that small tables exercise the large-table code path."""
    setting(BROADCAST_LIMIT_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a skewed edge-case dataset in which one account appears in a third of the rows."""
    folder = tmp_path_factory.mktemp("awkward")
    return builders.write_data_folder(
        folder, awkward_data.MODELS, **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with models but no transactions."""
    return builders.write_data_folder(
        tmp_path_factory.mktemp("empty"), awkward_data.MODELS
    )
