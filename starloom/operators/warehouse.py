"""Staging, dimension and fact operators for a star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    rpad,
    year,
)

from starloom.operators.joins import join_lookups, skew_join
from starloom.operators.layout import materialize_if_large
from starloom.operators.ordering import Order, append_with_keys

# Day and month names are right-padded to the length of the longest name.
PADDED_NAME_WIDTH = len("September")

# A dimension projected to the required columns, and its join key.
Lookup = tuple[DataFrame, str]


def stage_batch(
    staging: DataFrame,
    batch: DataFrame,
    order_by: Order,
    last_id: int,
    id_col: str,
    flag_col: str,
) -> DataFrame:
    """Append a raw batch to staging with new sequential ids, ``flag_col`` set to 0 and staging-only columns null."""
    return append_with_keys(
        staging, requeue(batch, flag_col), id_col, order_by, last_id
    )


def increment_attempt_count(df: DataFrame, counter_col: str) -> DataFrame:
    """Increment every row's attempt counter, treating null as 0."""
    return df.withColumn(counter_col, coalesce(counter_col, lit(0)) + 1)


def requeue(df: DataFrame, flag_col: str) -> DataFrame:
    """Reset ``flag_col`` to 0 on every row, so that the next pass retries it."""
    return df.withColumn(flag_col, lit(0))


def build_date_rows(dates: DataFrame, pad: bool = True) -> DataFrame:
    """Build date dimension rows, with English day and month names, for the given ``date_key`` values."""

    def format_name(pattern: str) -> Column:
        formatted = date_format("date_key", pattern)
        return rpad(formatted, PADDED_NAME_WIDTH, " ") if pad else formatted

    return dates.select(
        "date_key",
        dayofmonth("date_key").alias("day_number_of_month"),
        month("date_key").alias("month_number_of_year"),
        year("date_key").alias("year_number"),
        format_name("EEEE").alias("day_name"),
        format_name("MMMM").alias("month_name"),
    )


def find_missing_dates(
    dim_date: DataFrame, start: date, end: date, pad: bool = True
) -> DataFrame:
    """Return the rows missing from the date dimension between ``start`` and ``end``, inclusive."""
    offsets = dim_date.sparkSession.range(
        0, max((end - start).days + 1, 0), numPartitions=1
    )
    dates = offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("date_key")
    )
    return build_date_rows(dates.join(dim_date, "date_key", "left_anti"), pad)


def fill_date_dimension(
    dim_date: DataFrame, start: date, end: date, pad: bool = True
) -> DataFrame:
    """Add any missing dates from ``start`` through ``end`` to the date dimension, leaving existing rows unchanged."""
    return dim_date.unionByName(find_missing_dates(dim_date, start, end, pad))


def resolve_dimension_keys(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join each dimension in order, keeping only the rows that match all of them."""
    return join_lookups(df, lookups)


def find_new_facts(
    fact: DataFrame, incoming: DataFrame, match_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that match no existing fact on ``match_cols``. Duplicates within ``incoming`` are kept."""
    return skew_join(
        incoming, fact.select(*match_cols).distinct(), match_cols, "left_anti"
    )


def insert_new_facts(
    fact: DataFrame,
    incoming: DataFrame,
    match_cols: Sequence[str],
    id_col: str,
    order_by: Order,
) -> DataFrame:
    """Append the incoming rows not already in the fact table, assigning sequential surrogate keys."""
    return append_with_keys(
        fact,
        find_new_facts(fact, materialize_if_large(incoming), match_cols),
        id_col,
        order_by,
    ).select(fact.columns)


def aggregate_by_dimensions(
    fact: DataFrame,
    lookups: Sequence[Lookup],
    group_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate a fact table by attributes of its dimensions."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return resolve_dimension_keys(fact, lookups).groupBy(*group_cols).agg(*aggregates)
