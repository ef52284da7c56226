"""Corpus table reader and column expressions shared by all operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<input_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def row_key(*extra_columns: str) -> Column:
    """Build the ``key`` struct used to join results back to their document.

    The key combines the id with a hash of the text and ``extra_columns``, so rows with a null or
    non-unique id still join to their own results. Duplicate rows have the same key.
    """
    content_hash = xxhash64(
        text_or_empty(),
        *[expr for name in extra_columns for expr in (isnull(name), name)],
    )
    return struct(doc_id(), content_hash.alias("content")).alias("key")


def id_sort_key(id_column: Column, *tie_breakers: Column | str) -> Column:
    """Build a sort key that orders rows by id, nulls last, and then by ``tie_breakers``."""
    return struct(id_column.isNull(), id_column, *tie_breakers)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string modulo ``num_folds`` is ``fold``; false for null ids."""
    return coalesce(
        crc32(doc_id().cast("string").cast("binary")) % num_folds == fold, lit(False)
    )
