"""Distributed prefix sums that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)

from starloom.operators.ordering import ROW_BITS
from starloom.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``sum_before``: the count of preceding rows and the sum of their ``value_col``.

    Rows are range-partitioned, sorted and materialized, which fixes their order even among ties.
    Per-partition totals, one row each, provide the offsets added to each partition's local running
    total. Range partitioning scans ``df`` twice, so pass a materialized DataFrame.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", ROW_BITS))

    offset_window = Window.orderBy("_range")
    partition_totals_df = indexed_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.sum(value_col).alias("_sum")
    )
    offsets_df = partition_totals_df.withColumns(
        {
            name: F.sum(name).over(offset_window) - col(name)
            for name in ("_rows", "_sum")
        }
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows") + col("_place").bitwiseAND((1 << ROW_BITS) - 1)).alias(
            "rows_before"
        ),
        (col("_sum") + F.sum(value_col).over(running_window) - col(value_col)).alias(
            "sum_before"
        ),
    )
