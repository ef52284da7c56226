"""Exact sets of 64-bit ids stored as bitmaps, which merge by bitwise OR and use one bit per id when dense.

An id's high bits select its ``bucket`` and its low bits give its position in that bucket's ``bitmap``.
A bucket holds at most 32,768 ids, so no single bucket can overload a task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
)

from starloom.operators.layout import materialize_if_large

BUCKET_BITS = 15
# Maximum bucket ranges scanned per lookup. Buckets that differ only in their low RANGE_BITS bits share a range.
MAX_RANGES = 64
RANGE_BITS = 8


def id_bucket(id_col: str) -> Column:
    """Return the ``bucket`` of an id."""
    return shiftright(id_col, BUCKET_BITS).alias("bucket")


def id_bitmap_agg(id_col: str) -> Column:
    """Aggregate ids from the same bucket into a ``bitmap``."""
    return bitmap_construct_agg(_place(id_col)).alias("bitmap")


def build_id_set(df: DataFrame, id_col: str) -> DataFrame:
    """Encode a column's values as (bucket, bitmap) rows. A union of such tables represents the union of their ids."""
    return (
        df.groupBy(id_bucket(id_col))
        .agg(id_bitmap_agg(id_col))
        .sortWithinPartitions("bucket")
    )


def load_matching_buckets(
    known_ids: DataFrame, df: DataFrame, id_col: str
) -> DataFrame:
    """Return one merged bitmap for each bucket of a stored id set that an id in ``df`` maps to.

    The bucket ranges are pushed down to the scan, which skips all row groups outside them.
    """
    probe_buckets = materialize_if_large(df.select(id_bucket(id_col)).distinct())
    ranges = probe_buckets.groupBy(
        pmod(shiftright("bucket", RANGE_BITS), lit(MAX_RANGES))
    )
    ranges = ranges.agg(F.min("bucket"), F.max("bucket")).collect()
    in_range = reduce(
        or_, (col("bucket").between(low, high) for _, low, high in ranges), lit(False)
    )
    matched_df = known_ids.filter(in_range).join(probe_buckets, "bucket", "left_semi")
    return matched_df.groupBy("bucket").agg(bitmap_or_agg("bitmap").alias("bitmap"))


def exclude_known_ids(df: DataFrame, id_col: str, known_ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``known_ids``, a stored result of :func:`build_id_set`."""
    bit_position = _place(id_col).cast("int")
    byte = conv(
        F.hex(substring("bitmap", shiftright(bit_position, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    joined = df.withColumn("bucket", id_bucket(id_col)).join(
        load_matching_buckets(known_ids, df, id_col), "bucket", "left"
    )
    return joined.filter(
        ~getbit(byte, bit_position.bitwiseAND(7)).eqNullSafe(1)
    ).select(df.columns)


def _place(id_col: str) -> Column:
    return col(id_col).bitwiseAND((1 << BUCKET_BITS) - 1)
