"""Size-based physical layout tuning. These helpers affect performance, never query results."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.buckets import Buckets
from starloom.sources.scratch import materialize

LARGE_INPUT_SETTING = "spark.starloom.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 64 << 20
HOT_KEY_SETTING = "spark.starloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
TASK_ROWS_SETTING = "spark.starloom.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_task_count(
    spark: SparkSession, rows: int, multiple_of: int | None = None
) -> int:
    """Estimate the tasks needed to sort or group ``rows`` rows in bounded memory; by default a multiple of the core count."""
    step = multiple_of or spark.sparkContext.defaultParallelism
    return step * max(
        ceil(
            rows / step / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        ),
        1,
    )


def fits_in_task(spark: SparkSession, rows: int) -> bool:
    """Return whether ``rows`` rows fit in a single task. Row count predicts this better than file size."""
    return estimate_task_count(spark, rows, 1) == 1


def is_large(rows: DataFrame) -> bool:
    """Return whether any source table of ``rows`` reaches the large-input threshold."""
    return _get_largest_table_bytes(rows) >= _get_large_input_bytes(rows.sparkSession)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a table's hash bucket count: its size over the large-input threshold, capped at the shuffle partitions."""
    spark = rows.sparkSession
    return min(
        _get_largest_table_bytes(rows) // max(_get_large_input_bytes(spark), 1) + 1,
        get_shuffle_partitions(spark),
    )


def _get_large_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_INPUT_SETTING, str(DEFAULT_LARGE_INPUT_BYTES)))


def _get_largest_table_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse across steps; a small one is left to be recomputed."""
    return materialize(rows) if is_large(rows) else rows


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], buckets: Buckets | None = None
) -> DataFrame:
    """Rebalance a large write by its partition columns, so that tasks do not each write a file to every partition.

    The same applies to ``buckets``. A large bucket is split across tasks, so the bucket count does not limit parallelism.
    """
    if buckets:
        return (
            rows.withColumn("_bucket", buckets.of_row)
            .hint("rebalance", *partition_by, "_bucket")
            .drop("_bucket")
        )
    return (
        rows.hint("rebalance", *partition_by)
        if partition_by and is_large(rows)
        else rows
    )


def repartition_by_key(
    rows: DataFrame, *key_cols: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by ``key_cols`` before a join or aggregation, scaling the partition count with its row count.

    By default a shuffle is capped at the session's partition count, so partition size grows with
    the input. If ``rows`` is expensive to count, pass a DataFrame with a similar row count as ``like``.
    """
    if not is_large(rows):
        return rows
    return rows.repartition(
        estimate_task_count(rows.sparkSession, (like or rows).count()), *key_cols
    )


def spread(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough file splits and is returned unchanged.
    """
    if is_large(rows):
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *key_cols
    )
