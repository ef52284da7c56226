"""Helpers for streaming incoming files and applying each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.sources.scratch import scratch_dir
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import SCHEMAS, read_table

MICRO_BATCH_BYTES = 64 << 30


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    max_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in a directory as a stream, using the input table's declared schema.

    With ``max_bytes=None`` a micro-batch includes all available files, so a delivery is never split across batches.
    """
    rate_limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**rate_limit_options)
        .parquet(inbox_dir)
    )


def process_available_into_store(
    stream: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Apply all new data since the last checkpoint to the store, then stop.

    A micro-batch's writes are committed atomically with its batch id, so a micro-batch that Spark
    replays after a crash is not applied twice. If no data has ever arrived, an empty batch is
    applied to create the output tables.
    """
    spark = stream.sparkSession

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        progress_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        store = TableStore(spark, store_dir)
        if batch_id > store.get(progress_key, -1):
            with store.transaction() as transaction:
                apply_batch(transaction, batch)
                transaction.set(progress_key, batch_id)
                transaction.set("streamed", True)

    process_available(stream, checkpoint_dir, apply_once)
    if not TableStore(spark, store_dir).get("streamed"):
        apply_once(spark.createDataFrame([], stream.schema), 0)


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_handler`` at least once for each micro-batch since the last checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(batch_handler).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()


def stream_table_to_store(
    spark: SparkSession,
    table_name: str,
    consumer: Callable[[DataFrame, str, str], None],
    input_dir: str,
    inbox_dir: str | None,
    store_dir: str | None,
    arrival_expr: str = "batch_no",
    max_bytes: int | None = MICRO_BATCH_BYTES,
) -> TableStore:
    """Stream an input table to ``consumer(stream, store_dir, checkpoint_dir)`` and return the store.

    If ``inbox_dir`` is set, process the files added to it since the last run, keeping the checkpoint
    in the store directory. Otherwise, replay the table in ``input_dir``: split it at the midpoint of
    ``arrival_expr``, an integer SQL expression, and process the earlier and later rows in order,
    restarting the query in between.
    """
    store_dir = store_dir or scratch_dir(spark, "store")
    if inbox_dir:
        consumer(
            read_inbox_stream(spark, inbox_dir, table_name, max_bytes),
            store_dir,
            f"{store_dir}/_progress",
        )
        return TableStore(spark, store_dir)

    input_df = read_table(spark, input_dir, table_name)
    arrival_col = expr(arrival_expr)
    min_arrival, max_arrival = input_df.agg(
        F.min(arrival_col), F.max(arrival_col)
    ).first()
    is_first_half = arrival_col <= ((min_arrival or 0) + (max_arrival or 0)) // 2
    inbox_dir = scratch_dir(spark, "inbox")
    checkpoint_dir = scratch_dir(spark, "progress")
    for split_filter in (is_first_half, ~is_first_half | arrival_col.isNull()):
        input_df.filter(split_filter).write.mode("append").parquet(inbox_dir)
        consumer(
            read_inbox_stream(spark, inbox_dir, table_name, max_bytes),
            store_dir,
            checkpoint_dir,
        )
    return TableStore(spark, store_dir)
