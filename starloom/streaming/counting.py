"""Exact running counts over a stream, with state kept in stored tables rather than in executor memory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, trunc

from starloom.session import run_in_parallel
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from starloom.sources.store import Transaction
from starloom.streaming.runner import process_available_into_store

MONTH_COLUMN = "month"


def materialize_with_month_filter(
    df: DataFrame, date_col: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` with ``MONTH_COLUMN`` derived from ``date_col``; also return a filter for those partitions."""
    with_month, metrics = materialize_with_metrics(
        df.withColumn(MONTH_COLUMN, trunc(date_col, "month")),
        months=collect_set(MONTH_COLUMN),
    )
    return with_month, col(MONTH_COLUMN).isin(metrics["months"])


def add_to_totals(
    transaction: Transaction,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    where: Column | None = None,
) -> None:
    """Add ``changes``, one row per key, to a stored table of totals, upserting only the affected keys.

    Pass ``where`` to limit which totals are read. It must match every key in ``changes``.
    """
    changes, totals = materialize(changes), transaction.read(table)
    previous_totals = (totals if where is None else totals.filter(where)).join(
        changes, list(key), "left_semi"
    )
    sums = [F.sum(name).alias(name) for name in changes.columns if name not in key]
    transaction.upsert(
        table, previous_totals.unionByName(changes).groupBy(*key).agg(*sums), key
    )
    release_materialized(changes)


def maintain_distinct_counts(
    stream: DataFrame,
    key: Sequence[str],
    date_col: str,
    count_col: str,
    table: str,
    store_dir: str,
    checkpoint_dir: str,
) -> None:
    """Maintain a running count of a stream's distinct rows per key in the ``count_col`` column of ``table``.

    Rows seen so far are stored in ``<table>_seen`` for deduplication. Both tables are partitioned by the
    month of ``date_col``, which must be a key column, so a micro-batch reads only the affected months.
    """
    seen_table = f"{table}_seen"
    key_with_month = [*key, MONTH_COLUMN]

    def count_by_key(distinct_rows: DataFrame) -> DataFrame:
        return distinct_rows.groupBy(key_with_month).agg(count("*").alias(count_col))

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        batch_rows, month_filter = materialize_with_month_filter(
            batch.distinct(), date_col
        )
        if not transaction.has(table):
            transaction.declare(seen_table, batch_rows.schema, [MONTH_COLUMN])
            transaction.declare(table, count_by_key(batch_rows).schema, [MONTH_COLUMN])
        new_rows = materialize(
            batch_rows.subtract(transaction.read(seen_table).filter(month_filter))
        )
        run_in_parallel(
            batch.sparkSession,
            partial(transaction.append, seen_table, new_rows),
            partial(
                add_to_totals,
                transaction,
                table,
                count_by_key(new_rows),
                key_with_month,
                month_filter,
            ),
        )
        release_materialized(batch_rows, new_rows)

    process_available_into_store(stream, store_dir, checkpoint_dir, process_batch)
