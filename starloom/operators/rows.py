"""Insert, update and delete operations expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, struct, when
from pyspark.sql.types import DataType

from starloom.functions.logic import all_matching_labels, is_true


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def select_as(
    rows: DataFrame, *kept: Column | str, **aliases: Column | str
) -> DataFrame:
    """Select the ``kept`` columns, plus each keyword's column or expression aliased to that keyword."""
    aliased_cols = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in aliases.items()
    ]
    return rows.select(*kept, *aliased_cols)


def add_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add null columns of the given types. Raise ValueError if a column already exists with a different type."""
    existing_types = dict(rows.dtypes)
    for name, dtype in column_types.items():
        if (
            name in existing_types
            and existing_types[name] != DataType.fromDDL(dtype).simpleString()
        ):
            raise ValueError(
                f"Column {name} exists as {existing_types[name]}, not {dtype}"
            )
    new_cols = [
        lit(None).cast(dtype).alias(name)
        for name, dtype in column_types.items()
        if name not in existing_types
    ]
    return rows.select("*", *new_cols)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions are evaluated against the original row."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true; rows where it is null are kept."""
    return rows.filter(~is_true(condition))


def dedupe_keep_first(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by``, a unique id. Null keys compare equal.

    Uses an aggregation rather than a window, so duplicates are combined map-side before the shuffle.
    """
    value_aggs = [
        min_by(name, order_by).alias(name)
        for name in rows.columns
        if name not in (*keys, order_by)
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.min(order_by).alias(order_by), *value_aggs)
        .select(rows.columns)
    )


def find_changed_rows(
    before: DataFrame,
    after: DataFrame,
    id_col: str,
    tracked_cols: Sequence[str],
    return_cols: Sequence[str],
) -> DataFrame:
    """Return one row per id and tracked column whose value changed, with ``return_cols`` taken from ``after``."""
    old_values = before.select(id_col, struct(*tracked_cols).alias("_old"))
    changed_cols = all_matching_labels(
        {name: ~col(name).eqNullSafe(col("_old")[name]) for name in tracked_cols}
    )
    return after.join(old_values, id_col).select(
        id_col, *return_cols, explode(changed_cols).alias("changed_column")
    )
