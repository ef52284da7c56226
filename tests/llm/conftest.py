"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.llm.joins import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def no_broadcasts(spark: SparkSession, as_if_huge: None) -> Iterator[None]:
    """Force the code paths used when lookup tables are too large to broadcast."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-corpus and large-corpus code paths."""
    if request.param == "huge":
        request.getfixturevalue("no_broadcasts")
