"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.sources.buckets import Buckets
from starloom.sources.files import remove_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Scratch directory for local sessions with no checkpoint directory. If unset, Spark's warehouse directory is used.
SCRATCH_DIR_ENV_VAR = "STARLOOM_SCRATCH_DIR"

# Directories written by this process, keyed by the DataFrame that reads each. Only these are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return (
        os.environ.get(SCRATCH_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_default_scratch_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def write_with_metrics(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
    **metric_exprs: Column,
) -> dict[str, Any]:
    """Write a new Parquet directory and return the given aggregates, plus the row count under ``"rows"``.

    The metrics are observed during the write, so they need no second pass.
    """
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metric_exprs}.items()
    ]
    observed = rows.observe(observation, *aggregates)
    if buckets:
        buckets.write(observed, path, partition_by)
    else:
        observed.write.partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_with_metrics`."""
    path = scratch_dir(rows.sparkSession, "table")
    metrics = write_with_metrics(rows, path, **metric_exprs)
    return _read_back(rows, path), metrics


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet table supports column pruning and gives the planner accurate
    size statistics. ``compression`` overrides the session's Parquet codec.
    """
    path = scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            remove_folder(table.sparkSession, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage while preserving its partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    scratch_root = _default_scratch_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root)
    return rows.checkpoint()
