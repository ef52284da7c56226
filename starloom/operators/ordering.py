"""Row numbering and ranking that avoid moving a whole table or large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
)

from starloom.operators.joins import skew_join
from starloom.operators.layout import get_hot_key_threshold
from starloom.sources.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
ROW_BITS = 33
MAX_KEY = 2**63 - 1


def sort_rows(
    df: DataFrame, sort_cols: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort ascending with nulls last, optionally keeping only the first ``limit`` rows."""
    sorted_df = df.orderBy(*[asc_nulls_last(name) for name in sort_cols])
    return sorted_df if limit is None else sorted_df.limit(limit)


def add_row_numbers(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    after: int = 0,
    in_order: bool = False,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1``, in the given total order.

    The rows are range-partitioned, sorted and materialized, which fixes each row's partition. Only the
    partition sizes are collected to the driver. With ``in_order`` the result's partitions and rows stay sorted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = (checkpoint if in_order else materialize)(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND((1 << ROW_BITS) - 1)
    )


def add_surrogate_keys(
    df: DataFrame, id_col: str, after: int, max_rows: int
) -> DataFrame:
    """Add unique, non-consecutive keys above ``after`` without a shuffle; each partition counts from its own offset.

    ``max_rows`` is an upper bound on the row count. Write the result without shuffling it again, since a
    retried task may number its rows in a different order.
    """
    partition_id = shiftright(id_col, ROW_BITS)
    row_index = col(id_col).bitwiseAND((1 << ROW_BITS) - 1)
    return df.withColumn(id_col, monotonically_increasing_id()).withColumn(
        id_col, partition_id * max_rows + row_index + after + 1
    )


def highest(df: DataFrame, column: Column | str) -> int:
    """Return the maximum value of an id column, or 0 for an empty table."""
    return df.agg(F.max(column)).first()[0] or 0


def append_with_keys(
    table: DataFrame,
    new_rows: DataFrame,
    id_col: str,
    order_by: Order,
    last_id: int | None = None,
) -> DataFrame:
    """Append ``new_rows`` to ``table`` with sequential keys that continue from ``last_id``.

    ``last_id`` defaults to the table's maximum key. If rows can be deleted, pass the last key ever
    issued to avoid reusing their keys. Columns missing from either side are filled with nulls.
    """
    if last_id is None:
        last_id = highest(table, id_col)
    return table.unionByName(
        add_row_numbers(new_rows, order_by, id_col, last_id), allowMissingColumns=True
    )


def rank_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the row's 1-based rank within its group, and ``group_size``. Safe for very large groups."""
    numbered = add_row_numbers(df, [*group_cols, *order_by], rank_col)
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min(rank_col).alias("_first"), count("*").alias("group_size")
    )
    return (
        skew_join(numbered, group_stats, group_cols)
        .withColumn(rank_col, col(rank_col) - col("_first") + 1)
        .drop("_first")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so even a very large group
    sends few rows to the task that ranks it.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def join_top_n(
    left: DataFrame, right: DataFrame, key: str, order_by: Order, n: Column
) -> DataFrame:
    """Join each ``left`` row to the top ``n`` rows of ``right`` with the same ``key``.

    ``n`` must be at least 1 and may differ per row. Cost scales with the rows requested, not with the
    size of the full join: ``right`` is numbered globally and its rows are looked up by position.
    """
    numbered = add_row_numbers(right, [key, *order_by], "_position")
    key_ranges = numbered.groupBy(key).agg(
        F.min("_position").alias("_first"), F.max("_position").alias("_last")
    )
    positions = sequence("_first", least("_last", col("_first") + n - 1))
    lookups = skew_join(left, key_ranges, key).select(
        *left.columns, explode(positions).alias("_position")
    )
    return skew_join(lookups, numbered.drop(key), "_position").drop("_position")


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
) -> DataFrame:
    """As-of join: add, as the struct ``output_col``, the first ``right`` row with equal keys and a greater ``order_col``.

    Unmatched rows are dropped. Both sides are unioned, sorted and split into blocks of bounded
    size. Each left row is matched within its own block, falling back to the earliest right row
    with the same keys in a later block.
    """
    right = skew_join(right, left.select(*keys).distinct(), keys, "left_semi")
    value_cols = [
        order_col,
        *[column for column in right.columns if column not in (*keys, order_col)],
    ]
    right_structs = right.select(
        *keys,
        order_col,
        struct(*value_cols).alias(output_col),
        lit(False).alias("_asks"),
    )
    combined = left.withColumn("_asks", lit(True)).unionByName(
        right_structs, allowMissingColumns=True
    )
    numbered = add_row_numbers(combined, [*keys, order_col, "_asks"], "_position")
    numbered = numbered.withColumn(
        "_block", floor(col("_position") / get_hot_key_threshold(left.sparkSession))
    )

    later_blocks = (
        Window.partitionBy(*keys)
        .orderBy(desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_block = numbered.groupBy(*keys, "_block").agg(
        F.min(output_col).alias(output_col)
    )
    fallbacks = first_per_block.select(
        *keys, "_block", F.min(output_col).over(later_blocks).alias("_beyond")
    ).dropna(subset="_beyond")
    next_in_block = F.min(output_col).over(
        Window.partitionBy(*keys, "_block").orderBy(desc("_position"))
    )
    joined = (
        numbered.withColumn(output_col, next_in_block)
        .filter("_asks")
        .join(fallbacks, [*keys, "_block"], "left")
    )
    return joined.select(
        *left.columns, coalesce(output_col, "_beyond").alias(output_col)
    ).dropna(subset=output_col)
