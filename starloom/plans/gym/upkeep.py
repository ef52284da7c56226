"""Maintenance jobs for a warehouse or any other table store. None of them modifies row values."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gym import queue, warehouse
from starloom.sources import compaction
from starloom.sources.compaction import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from starloom.sources.store import TableStore


def compact_warehouse(
    spark: SparkSession,
    input_dir: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files of all tables in ``input_dir``; return each table's file count before and after.

    For a warehouse, also purge staging rows that later passes have logically deleted. Replaced
    files are retained for active readers; ``list_unused_files`` lists them.
    """
    store = TableStore(spark, input_dir)

    def count_files() -> pa.Array:
        return pa.array(
            [len(store.read(table).inputFiles()) for table in store.tables()],
            pa.int64(),
        )

    files_before = count_files()
    if store.has("retries") and queue.has_outdated_rows(store):
        with store.transaction() as transaction:
            queue.compact_staging(transaction, queue.read_current_rows(store))
    compaction.compact(store, small_bytes, target_bytes)
    table_names = pa.array(store.tables(), pa.string())
    return spark.createDataFrame(
        pa.table(
            {
                "table_name": table_names,
                "files_before": files_before,
                "files_after": count_files(),
            }
        )
    )


def list_unused_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the data files in a table store that no table references, so a retention policy can expire them."""
    return compaction.find_unreferenced_files(TableStore(spark, input_dir))


def rebucket_facts(
    spark: SparkSession, input_dir: str, buckets: int = 256
) -> DataFrame:
    """Rewrite the fact table of the warehouse in ``input_dir`` with the given number of buckets, and return it.

    A pass avoids shuffling the facts only while each bucket fits in one task, so raise the count as the warehouse grows.
    """
    store = TableStore(spark, input_dir)
    with store.transaction() as transaction:
        transaction.replace(
            "fact_visit",
            store.read("fact_visit"),
            [queue.MONTH_COL],
            warehouse.fact_bucket_spec(buckets),
        )
    return store.read("fact_visit")


def requeue_review_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mark all rows still staged in ``input_dir`` for retry in the next pass, e.g. after a manual dimension edit."""
    store = TableStore(spark, input_dir)
    with store.transaction() as transaction:
        queue.mark_due(transaction, queue.read_current_rows(store))
    return queue.read_staged_rows(store)
