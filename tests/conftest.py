"""Fixtures for the shared Spark session and the input datasets used in end-to-end job tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from starloom.operators.layout import HOT_KEY_SETTING, LARGE_INPUT_SETTING
from starloom.session import build_session
from tests.support.awkward import generate_edge_case_tables, write_tables

# Treat every table as large, disable broadcast joins, and treat every frequent key as a hot key.
LARGE_SCALE_SETTINGS = {
    LARGE_INPUT_SETTING: "0",
    HOT_KEY_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated inputs for the job tests: folders under TEST_DATA_DIR, 'empty', or 'awkward[SEED]'; "
        "append '+huge' to take the code paths of very large inputs",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        dataset_names += [
            name
            for mark in metafunc.definition.iter_markers("also_on")
            for name in mark.args
        ]
        metafunc.parametrize(
            "tables", list(dict.fromkeys(dataset_names)), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On tiny inputs, startup overhead dominates: compiling code and zeroing memory pages.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    yield from _with_settings(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, object], None]:
    """Return a function that overrides a Spark config value for the duration of the test."""

    def set_conf(key: str, value: object) -> None:
        previous = spark.conf.get(key, None)
        request.addfinalizer(
            lambda: (
                spark.conf.unset(key)
                if previous is None
                else spark.conf.set(key, previous)
            )
        )
        spark.conf.set(key, str(value))

    return set_conf


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from coalescing small shuffles into a single partition."""
    yield from _with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="session")
def tables_named(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    """Return a function that resolves a dataset name to its directory. Generated datasets are written only once."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name == "empty":
            return write_tables(tmp_path_factory.mktemp(name))
        if name.startswith("awkward"):
            return write_tables(
                tmp_path_factory.mktemp(name),
                **generate_edge_case_tables(int(name.removeprefix("awkward") or 0)),
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_dir


@pytest.fixture
def tables(request: pytest.FixtureRequest, tables_named) -> str:
    if request.param.endswith("+huge"):
        request.getfixturevalue("as_if_huge")
    return tables_named(request.param.removesuffix("+huge"))
