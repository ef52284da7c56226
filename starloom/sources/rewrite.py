"""Copy-on-write updates and deletes that rewrite only the affected files of a stored table.

A scan finds the affected files, their rows are rewritten with the change applied, and the transaction
replaces the old files with the new ones in the manifest. Changes therefore remain atomic for readers.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from starloom.operators.joins import filter_by_keys
from starloom.operators.rows import delete_where
from starloom.sources.data_files import (
    collect_file_paths,
    path_in_store,
    exclude_files,
    with_file_path,
)
from starloom.sources.store import DELETED, Transaction


def drop_files(
    transaction: Transaction, table: str, file_paths: Collection[str]
) -> DataFrame:
    """Remove files from a table and return their rows, so the caller can append the ones to retain."""
    dropped_paths = sorted(set(map(path_in_store, file_paths)))
    transaction.relist(
        table,
        exclude_files(
            transaction.spark, transaction.root, transaction.paths(table), dropped_paths
        ),
    )
    return transaction.read_paths(table, dropped_paths)


def remove_where(transaction: Transaction, table: str, condition: Column) -> int:
    """Delete the rows that match a condition and return the number of files rewritten."""
    transaction.settle(table)
    affected_files = collect_file_paths(
        with_file_path(transaction.read(table)).filter(condition)
    )
    if affected_files:
        transaction.append(
            table,
            delete_where(drop_files(transaction, table, affected_files), condition),
        )
    return len(affected_files)


def merge_rows(
    transaction: Transaction, table: str, changes: DataFrame, key: str
) -> int:
    """Replace the rows whose ``key`` appears in ``changes``, or delete them where ``DELETED`` is true.

    ``changes`` is read several times, so pass a materialized table. Deletes need no other columns, but
    any partition columns they include enable partition pruning. Returns the number of files rewritten.
    """
    transaction.settle(table)
    candidates = transaction.read(table)
    if partition_cols := [
        name for name in transaction.partitioning(table) if name in changes.columns
    ]:
        for name, values in zip(
            partition_cols, changes.agg(*map(collect_set, partition_cols)).first()
        ):
            candidates = candidates.filter(col(name).isin(values) | col(name).isNull())
    affected_files = collect_file_paths(
        filter_by_keys(with_file_path(candidates), col(key), changes.select(key))
    )
    if affected_files:
        unchanged = drop_files(transaction, table, affected_files).join(
            changes, key, "left_anti"
        )
        merged = unchanged.unionByName(
            changes.filter(~col(DELETED)), allowMissingColumns=True
        )
        transaction.append(table, merged.select(candidates.columns))
    return len(affected_files)


def delete_by_key(
    transaction: Transaction, table: str, keys_to_delete: DataFrame, key: str
) -> int:
    """Delete the rows whose ``key`` appears in ``keys_to_delete``, using :func:`merge_rows`."""
    return merge_rows(
        transaction, table, keys_to_delete.withColumn(DELETED, lit(True)), key
    )
