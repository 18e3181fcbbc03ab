"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing the sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import CapturingConsole, setting
from wakeline.plans.sizing import MIN_SLICE_ROWS_SETTING
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run a lot of code on few rows, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("wakeline-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small test data exercises the hot-key code paths."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, 5):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def sliced_dir(awkward_dir: str, tiny_slices: None) -> str:
    """Return the edge-case table directory, with Spark configured to split its hot keys into slices."""
    return awkward_dir


@pytest.fixture
def printed() -> CapturingConsole:
    return CapturingConsole()
