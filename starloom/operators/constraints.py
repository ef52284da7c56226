"""Integrity constraints, which Parquet tables do not enforce natively."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, to_json

from starloom.functions.logic import all_not_null
from starloom.operators.joins import skew_join
from starloom.operators.layout import repartition_by_key
from starloom.operators.rows import union_all

# A rule takes a DataFrame and returns the rows that violate it.
Rule = Callable[[DataFrame], DataFrame]


class IntegrityError(ValueError):
    """Raised when data violates a constraint that a job depends on."""


def check(condition: Column) -> Rule:
    """Build a CHECK constraint that fails where the condition is false. As in SQL, null passes."""
    return lambda df: df.filter(~condition)


def not_null(*columns: str) -> Rule:
    """Build a rule requiring all the columns to be non-null."""
    return check(all_not_null(columns))


def one_of(column: str, values: Sequence[str]) -> Rule:
    """Build a rule requiring non-null values to be in ``values``."""
    return check(col(column).isin(*values))


def foreign_key(column: str, parent: DataFrame, parent_column: str) -> Rule:
    """Build a rule requiring non-null values to exist in the parent table."""
    parent_keys = parent.select(col(parent_column).alias(column))
    return lambda df: skew_join(
        df.filter(col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def unique(*columns: str) -> Rule:
    """Build a uniqueness rule on the columns. Nulls compare equal, and every row with a duplicate key is reported."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        key = struct(*columns).alias("_key")
        duplicate_keys = (
            df.groupBy(*columns).count().filter(col("count") > 1).select(key)
        )
        return skew_join(df.select("*", key), duplicate_keys, "_key", "left_semi").drop(
            "_key"
        )

    return find_duplicates


def primary_key(*columns: str) -> Rule:
    """Build a rule requiring the columns to be non-null and unique in combination."""
    return lambda df: not_null(*columns)(df).unionByName(
        unique(*columns)(df.filter(all_not_null(columns)))
    )


def check_constraints(
    tables: Mapping[str, tuple[DataFrame, str]], rules: Mapping[str, Mapping[str, Rule]]
) -> DataFrame:
    """Return constraint violations as (table_name, rule_name, row_id).

    ``tables`` maps each table name to its DataFrame and id column; ``rules`` maps it to its named rules.
    """
    return union_all(
        rule(df).select(
            lit(table).alias("table_name"),
            lit(rule_name).alias("rule_name"),
            col(id_col).alias("row_id"),
        )
        for table, (df, id_col) in tables.items()
        for rule_name, rule in rules[table].items()
    )


def require_none(offending: DataFrame, problem: str) -> None:
    """Raise :class:`IntegrityError` with a row count and an example row if ``offending`` is not empty."""
    count, example = offending.agg(F.count("*"), first(to_json(struct("*")))).first()
    if count:
        raise IntegrityError(f"{problem}: {count} found, such as {example}")


def require_keys(keys: Mapping[str, DataFrame]) -> None:
    """Raise :class:`IntegrityError` if any column of the given projections has nulls or duplicates.

    Each column is checked independently, all in one Spark job.
    """
    require_none(
        union_all(
            repartition_by_key(df.select(column), column)
            .groupBy(column)
            .count()
            .filter(col(column).isNull() | (col("count") > 1))
            .select(
                lit(f"{table}.{column}").alias("key"),
                col(column).cast("string").alias("value"),
            )
            for table, df in keys.items()
            for column in df.columns
        ),
        "Null or repeated keys",
    )
