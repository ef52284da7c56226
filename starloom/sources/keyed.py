"""Stored tables hash-partitioned by one column, for selective key lookups in large tables.

A lookup first materializes its keys and collects their partition ids during that write. It then
scans only those partitions and shuffles only the rows with a matching key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from starloom.operators.joins import filter_by_keys
from starloom.operators.layout import estimate_bucket_count, spread
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from starloom.sources.store import Snapshot, Transaction

KEY_PARTITION_COLUMN = "key_part"
MIN_KEY_PARTITIONS = 8


@dataclass(frozen=True)
class KeyedTable:
    """The stored table ``name``, hash-partitioned by its ``key`` column."""

    name: str
    key: str

    def exists_in(self, store: Snapshot) -> bool:
        """Return whether the table exists in the store with this partitioning."""
        return store.has(self.name) and store.partitioning(self.name) == [
            KEY_PARTITION_COLUMN
        ]

    def read(self, store: Snapshot) -> DataFrame:
        """Read all rows, without the partition column."""
        return store.read(self.name).drop(KEY_PARTITION_COLUMN)

    def lookup(self, store: Snapshot, lookup_keys: DataFrame) -> DataFrame:
        """Materialize and return the rows matching ``lookup_keys``. Duplicate and null lookup keys are ignored."""
        keys = (
            lookup_keys.select(
                col(self.key).cast(store.schema(self.name)[self.key].dataType)
            )
            .dropna()
            .distinct()
        )
        keys, metrics = materialize_with_metrics(
            keys, parts=collect_set(self._part(store))
        )
        candidates = (
            store.read(self.name)
            .filter(col(KEY_PARTITION_COLUMN).isin(metrics["parts"]))
            .drop(KEY_PARTITION_COLUMN)
        )
        matches = materialize(filter_by_keys(candidates, col(self.key), keys))
        release_materialized(keys)
        return matches

    def replace(
        self, transaction: Transaction, rows: DataFrame, parts: int | None = None
    ) -> None:
        """Overwrite the table using at least ``parts`` partitions, by default estimated from the source tables."""
        transaction.set(
            f"{self.name}_parts",
            max(parts or estimate_bucket_count(rows), MIN_KEY_PARTITIONS),
        )
        transaction.replace(
            self.name, self._placed(transaction, rows), [KEY_PARTITION_COLUMN]
        )

    def append(self, transaction: Transaction, rows: DataFrame) -> None:
        """Append rows, even if their keys already exist."""
        transaction.append(self.name, self._placed(transaction, rows))

    def upsert(self, transaction: Transaction, rows: DataFrame) -> None:
        """Insert or replace rows. The table's key must be unique and non-null."""
        # With the partition column in the upsert key, partition filters also prune pending upserts.
        transaction.upsert(
            self.name, self._placed(transaction, rows), [self.key, KEY_PARTITION_COLUMN]
        )

    def _part(self, store: Snapshot) -> Column:
        return pmod(F.hash(self.key), lit(store.get(f"{self.name}_parts")))

    def _placed(self, store: Snapshot, rows: DataFrame) -> DataFrame:
        return spread(
            rows.withColumn(KEY_PARTITION_COLUMN, self._part(store)),
            KEY_PARTITION_COLUMN,
        )
