"""Global ranking of a DataFrame using least-significant-digit (LSD) radix sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)

from starloom.llm.prefix_sums import with_prefix_sums
from starloom.operators.layout import get_shuffle_partitions
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

DIGIT_BITS = 12
MAX_BLOCK_BITS = 20
SIGN_BIT = -(2**63)


def descending_key(key: Column) -> Column:
    """Reverse the sort order of an integer key. Unlike negation, this cannot overflow."""
    return bitwise_not(key)


def radix_rank(
    df: DataFrame, keys: Sequence[Column], rank_col: str, digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """Add ``rank_col`` with each row's 1-based rank by the integer ``keys``, most significant key first.

    The sort is stable and puts nulls last. The keys are concatenated into one number, of which only
    the varying bits are sorted, ``digit_bits`` per pass. Every pass shuffles the rows, so they
    should be narrow. Work is partitioned by blocks of positions rather than key values, so tasks
    stay balanced even when the keys are skewed.
    """
    key_parts = [part for key in reversed(keys) for part in (key, key.isNull())]
    key_cols = {f"key_{i}": part.cast("bigint") for i, part in enumerate(key_parts)}
    indexed = df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in key_cols.items()],
        monotonically_increasing_id().alias("position"),
    )
    ranked, metrics = materialize_with_metrics(
        indexed, **{name: array(F.min(name), F.max(name)) for name in key_cols}
    )
    rows_per_task = metrics["rows"] // get_shuffle_partitions(df.sparkSession)
    block_bits = min(MAX_BLOCK_BITS, (rows_per_task // 4).bit_length())
    for digit in _extract_digits(
        [_to_unsigned(name, *metrics[name]) for name in key_cols], digit_bits
    ):
        ranked = _counting_sort_pass(ranked, digit, block_bits)
    return ranked.select("row.*", (col("position") + 1).alias(rank_col))


def _to_unsigned(
    col_name: str, min_value: int | None, max_value: int | None
) -> tuple[Column, int]:
    """Return an order-preserving unsigned encoding of a column, with null as 0, and its bit width."""
    value_range = 0 if min_value is None else max_value - min_value
    shifted = (
        col(col_name).bitwiseXOR(SIGN_BIT)
        if value_range >= 2**63
        else col(col_name) - (min_value or 0)
    )
    return coalesce(shifted, lit(0)), value_range.bit_length()


def _extract_digits(
    fields: Sequence[tuple[Column, int]], digit_bits: int
) -> Iterator[Column]:
    """Yield at least one radix digit of the concatenated fields. Fields and digits go least significant first."""
    bit_offsets = list(accumulate((width for _, width in fields), initial=0))
    for low_bit in range(0, max(bit_offsets[-1], 1), digit_bits):
        parts = [
            (
                shiftrightunsigned(value, low_bit - offset)
                if offset <= low_bit
                else shiftleft(value, offset - low_bit)
            )
            for (value, width), offset in zip(fields, bit_offsets)
            if max(offset, low_bit) < min(offset + width, low_bit + digit_bits)
        ]
        yield reduce(lambda acc, part: acc.bitwiseOR(part), parts, lit(0)).bitwiseAND(
            (1 << digit_bits) - 1
        )


def _counting_sort_pass(df: DataFrame, digit: Column, block_bits: int) -> DataFrame:
    """Run one stable counting sort pass over a materialized DataFrame, then release the input.

    A row's new position is the number of rows with a lower digit, plus those with the same digit in
    earlier blocks, plus those with the same digit that precede it in its block.
    """
    bucket_cols = ["digit", "block"]
    bucketed = df.withColumns(
        {"digit": digit, "block": shiftright("position", block_bits)}
    )
    counts = materialize(bucketed.groupBy(bucket_cols).count())
    offsets = with_prefix_sums(counts, bucket_cols, "count").select(
        *bucket_cols, "sum_before"
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_cols).orderBy("position")) - 1
    )
    reordered = bucketed.join(offsets, bucket_cols).withColumn(
        "position", col("sum_before") + index_in_bucket
    )
    reordered = materialize(reordered.select(df.columns))
    release_materialized(df, counts)
    return reordered
