"""Join helpers that avoid shuffling the large side, especially document text, where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize_with_metrics

BROADCAST_THRESHOLD_KEY = "spark.starloom.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20
# Maximum bitmap filter size in 64-bit words, regardless of the number of ids.
BITMAP_FILTER_WORDS = 1 << 20


def broadcast_or_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    lookup_bytes: int,
) -> DataFrame:
    """Join a lookup table with unique keys. Broadcast it if small, otherwise use a skew join that splits hot keys."""
    if lookup_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(broadcast(lookup_df), on, how)
    return skew_join(df, lookup_df, on, how)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame of scalars and row keys, and return it with its estimated in-memory size in bytes."""
    row_bytes = lit(
        8 + sum(32 if dtype.startswith("struct") else 8 for _, dtype in df.dtypes)
    )
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return materialized_df, metrics["size"] or 0


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and estimate its size, then join it with :func:`broadcast_or_skew_join`."""
    materialized_df, size_bytes = materialize_with_size(lookup_df)
    return broadcast_or_skew_join(df, materialized_df, on, how, size_bytes)


def null_safe_key(*columns: str) -> Column:
    """Build a string join key that matches if and only if all columns match under null-safe equality."""
    return to_json(array(*[col(name).cast("string") for name in columns]))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def split_by_bitmap_filter(
    df: DataFrame, ids_df: DataFrame, id_column: str = "key.doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose id may be in ``ids_df`` and rows whose id is not.

    The ids are broadcast as a bitmap of bounded size. Collisions only add false positives to the
    first DataFrame, so it still needs an exact join.
    """
    id_value = coalesce(col(id_column), lit(0))
    word_index = pmod(xxhash64(shiftright(id_value, 6)), lit(BITMAP_FILTER_WORDS))
    mask = bit_mask(id_value.bitwiseAND(63))
    bitmap_df = ids_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return probed_df.filter(is_candidate).select(df.columns), probed_df.filter(
        ~is_candidate
    ).select(df.columns)


def prefiltered_join(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Inner join on ``key`` to a materialized table that matches few rows, prefiltering the rest before the shuffle."""
    return split_by_bitmap_filter(df, results_df)[0].join(results_df, "key")
