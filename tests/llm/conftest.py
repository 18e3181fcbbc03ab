"""Fixtures for the corpus operators."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import setting
from wakeline.llm.corpus import BROADCAST_ROWS_SETTING


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def nothing_is_small(spark: SparkSession, tiny_slices: None) -> Iterator[None]:
    """Disable broadcast joins to exercise the shuffle and salted join paths used at scale."""
    with setting(spark, BROADCAST_ROWS_SETTING, 0), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield
