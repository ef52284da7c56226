"""A Parquet table store with atomic multi-table commits.

Every write goes to a new directory, and a small versioned manifest lists the directories that make
up each table. A job's writes become visible only when its manifest is committed, so readers never
see partial results, an interrupted job leaves the previous tables readable, and a table can be
rebuilt from its own contents. Files are never deleted or overwritten.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.joins import filter_by_keys
from starloom.operators.layout import repartition_for_write
from starloom.operators.rows import add_columns
from starloom.session import run_in_parallel
from starloom.sources import files
from starloom.sources.buckets import Buckets
from starloom.sources.data_files import (
    TABLE_LEVEL,
    WRITE_LEVEL,
    collect_file_paths,
    path_in_store,
    exclude_files,
    with_file_path,
)
from starloom.sources.scratch import scratch_dir, write_with_metrics
from starloom.sources.tables import prune_schema

log = logging.getLogger(__name__)

DELETED = "_deleted"
MAX_PENDING_UPSERTS = 16


class Snapshot:
    """A read-only view of the tables and properties in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._manifest["tables"])

    def schema(self, table: str) -> StructType:
        """Return the table's declared schema."""
        return StructType.fromJson(self._entry(table)["schema"])

    def partitioning(self, table: str) -> list[str]:
        """Return the table's partition columns."""
        return self._entry(table)["partition_by"]

    def buckets(self, table: str) -> Buckets | None:
        """Return the table's bucket spec, or ``None`` if it is not bucketed."""
        spec = self._entry(table).get("buckets")
        return spec and Buckets(*spec)

    def paths(self, table: str) -> list[str]:
        """Return the table's directories and files, relative to the root and oldest first."""
        return self._entry(table)["folders"] + self._entry(table)["upserts"]

    def get(self, name: str, default: Any = None) -> Any:
        """Return a manifest property, such as the last id issued."""
        return self._manifest["properties"].get(name, default)

    def read(self, table: str, fields: Collection[str] = ()) -> DataFrame:
        """Read a table with pending upserts applied, optionally pruned to nested ``fields`` that include its key."""
        entry = self._entry(table)
        schema = self.schema(table)
        rows = self._scan(
            table, entry["folders"], prune_schema(schema, fields) if fields else schema
        )
        return self._with_upserts(table, rows) if entry["upserts"] else rows

    def read_paths(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given directories or files of a table."""
        return self._scan(table, paths, self.schema(table))

    def read_or(self, table: str, default: DataFrame) -> DataFrame:
        """Read the table, or return ``default`` if it does not exist."""
        return self.read(table) if self.has(table) else default

    def _entry(self, table: str) -> dict[str, Any]:
        if not self.has(table):
            raise KeyError(f"No table {table} in {self.root}")
        return self._manifest["tables"][table]

    def _with_upserts(self, table: str, rows: DataFrame) -> DataFrame:
        key = self._entry(table)["key"]
        upserts = self._entry(table)["upserts"]
        change_schema = (
            StructType(list(rows.schema))
            .add(DELETED, "boolean")
            .add("_order", "integer")
        )
        changes = self._scan(table, upserts, change_schema)
        unchanged = rows.join(changes.select(key), key, "left_anti").select(
            rows.columns
        )
        if len(upserts) > 1:
            latest = max_by(struct(*changes.columns), "_order")
            changes = (
                changes.groupBy(key).agg(latest.alias("latest")).select("latest.*")
            )
        return unchanged.unionByName(changes.filter(~col(DELETED)).select(rows.columns))

    def _scan(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        is_partitioned = folders and self._entry(table)["partition_by"]
        options = (
            {"basePath": f"{self.root}/data"}
            if is_partitioned
            else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(schema).options(**options)
        rows = reader.parquet(*[f"{self.root}/{folder}" for folder in folders])
        return (
            rows.select(schema.names)
            if is_partitioned and rows.columns != schema.names
            else rows
        )


class Transaction(Snapshot):
    """Staged writes, visible only to this object until :meth:`commit`, which a ``with`` block calls on success.

    Different tables may be written from different threads. Writes return the metrics from
    :func:`~starloom.sources.scratch.write_with_metrics`. Rows are first repartitioned by the table's
    partition columns or buckets, unless the caller has already done so and sets ``arranged``.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, copy.deepcopy(store._manifest))
        self._store = store

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def declare(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        """Create an empty table, replacing any existing table with that name."""
        entry = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": [],
            "upserts": [],
        }
        self._manifest["tables"][table] = {**entry, "buckets": buckets}

    def drop(self, *tables: str) -> None:
        """Remove tables from the manifest, ignoring any that do not exist."""
        for table in tables:
            self._manifest["tables"].pop(table, None)

    def relist(self, table: str, paths: Sequence[str]) -> None:
        """Restrict a table to the given directories and files. It must have no pending upserts."""
        self._entry(table)["folders"] = list(paths)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        **metric_exprs: Column,
    ) -> dict:
        """Create the table or replace its contents."""
        self.declare(table, rows.schema, partition_by, buckets)
        folder, metrics = self._write(table, rows, metric_exprs)
        self._entry(table)["folders"].append(folder)
        return metrics

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several tables in parallel."""
        run_in_parallel(
            self.spark,
            *[partial(self.replace, table, rows) for table, rows in tables.items()],
        )

    def route(
        self,
        rows: DataFrame,
        destinations: Mapping[str, Column],
        arranged: bool = False,
        **metric_exprs: Column,
    ) -> dict:
        """Append to several existing tables in one write, routing each row to every table whose condition it matches.

        Each row keeps only its destination's columns. The metrics include the appended row count per table name.
        At most one of the tables may be bucketed.
        """
        for table in destinations:
            self.settle(table)
        entries = {table: self._entry(table) for table in destinations}
        columns = {table: self.schema(table).names for table in destinations}
        for table, names in columns.items():
            self._require_columns(
                table, {name: dtype for name, dtype in rows.dtypes if name in names}
            )
        tables_by_column = {
            name: [repr(table) for table in columns if name in columns[table]]
            for name in rows.columns
        }
        projections = [
            f"if({TABLE_LEVEL} IN ({', '.join(tables)}), `{name}`, NULL) `{name}`"
            for name, tables in tables_by_column.items()
            if tables
        ]
        # Filter out nulls after the explode, since Spark's array filtering functions do not support codegen.
        labels = array(
            *[when(condition, table) for table, condition in destinations.items()]
        )
        labelled = rows.withColumn(TABLE_LEVEL, explode(labels)).filter(
            col(TABLE_LEVEL).isNotNull()
        )
        routed = labelled.selectExpr(TABLE_LEVEL, *projections)
        partition_by = list(
            dict.fromkeys(chain(*(entry["partition_by"] for entry in entries.values())))
        )
        buckets = next(filter(None, map(self.buckets, destinations)), None)
        routed = routed if arranged else repartition_for_write(routed, partition_by)
        partition_cols = [TABLE_LEVEL, *partition_by]
        counts = {table: count_if(self.goes_to(table)) for table in destinations}
        folder = self._new_folder()
        metrics = write_with_metrics(
            routed,
            f"{self.root}/{folder}",
            partition_cols,
            buckets,
            **counts,
            **metric_exprs,
        )
        for table, entry in entries.items():
            if metrics[table]:
                entry["folders"].append(f"{folder}/{TABLE_LEVEL}={table}")
        return metrics

    @staticmethod
    def goes_to(table: str) -> Column:
        """Return a predicate for the rows routed to ``table``, for use in :meth:`route` metrics."""
        return col(TABLE_LEVEL) == table

    def read_or_create(self, table: str, initial: DataFrame) -> DataFrame:
        """Read the table, first creating it from ``initial`` if it does not exist."""
        if not self.has(table):
            self.replace(table, initial)
        return self.read(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        arranged: bool = False,
        **metric_exprs: Column,
    ) -> dict:
        """Append rows without modifying existing ones, creating the table if needed."""
        if not self.has(table):
            return self.replace(table, rows, **metric_exprs)
        self.settle(table)
        entry = self._entry(table)
        folder, metrics = self._write(
            table, self._conform(table, rows), metric_exprs, arranged
        )
        if metrics["rows"]:
            entry["folders"].append(folder)
        return metrics

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], **metric_exprs: Column
    ) -> dict:
        """Insert or replace rows by a unique, non-null key; a row with ``DELETED`` set to true deletes its key.

        Only the given rows are written. They are merged on read, and compacted once enough upserts are pending.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if not self.has(table):
            return self.replace(
                table, rows.filter(~col(DELETED)).drop(DELETED), **metric_exprs
            )
        self.settle(table, allowed_upserts=MAX_PENDING_UPSERTS - 1)
        entry = self._entry(table)
        changes = self._conform(table, rows, DELETED).withColumn(
            "_order", lit(len(entry["upserts"]))
        )
        folder, metrics = self._write(table, changes, metric_exprs)
        if metrics["rows"]:
            entry["key"] = list(key)
            entry["upserts"].append(folder)
        return metrics

    def settle(self, table: str, allowed_upserts: int = 0) -> None:
        """Compact pending upserts if there are more than ``allowed_upserts``, rewriting only the affected files."""
        entry = self._entry(table)
        if len(entry["upserts"]) > allowed_upserts:
            affected_files = self._outdated_files(table)
            merged = self._with_upserts(table, self.read_paths(table, affected_files))
            entry["folders"], entry["upserts"] = (
                exclude_files(self.spark, self.root, entry["folders"], affected_files),
                [],
            )
            self.append(table, merged)

    def widen(self, table: str, fields: Mapping[str, str]) -> None:
        """Add columns to the schema without rewriting any files. Existing rows read as null in the new columns."""
        self._entry(table)["schema"] = add_columns(
            self.read(table), fields
        ).schema.jsonValue()

    def set(self, name: str, value: Any) -> None:
        """Store a small JSON-serializable value as a manifest property."""
        self._manifest["properties"][name] = value

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model to a new directory and store its path in the property ``name``."""
        path = f"{self.root}/{name}/{uuid4().hex}"
        model.save(path)
        self.set(name, path)

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and store them in the property ``name``."""
        log.info("%s: %s", name, metrics)
        self.set(name, metrics)

    def commit(self) -> None:
        """Make the writes visible. Raises ``FileExistsError`` if another writer committed first."""
        self._manifest["version"] += 1
        path = f"{self.root}/_manifests/{self._manifest['version']:012d}.json"
        files.create_text_atomically(self.spark, path, json.dumps(self._manifest))
        self._store._manifest = self._manifest

    def _outdated_files(self, table: str) -> list[str]:
        """Return the files containing keys with pending upserts, scanning only key columns in relevant partitions."""
        entry = self._entry(table)
        existing, changes = (
            self.read_paths(table, entry[paths]) for paths in ("folders", "upserts")
        )
        if partition_cols := [
            name for name in entry["partition_by"] if name in entry["key"]
        ]:
            for name, values in zip(
                partition_cols, changes.agg(*map(collect_set, partition_cols)).first()
            ):
                existing = existing.filter(col(name).isin(values))
        # Hash collisions are harmless: at worst, an extra file is rewritten.
        key_hash = xxhash64(*entry["key"])
        affected_files = collect_file_paths(
            filter_by_keys(with_file_path(existing), key_hash, changes.select(key_hash))
        )
        return sorted(map(path_in_store, affected_files))

    def _new_folder(self) -> str:
        folder = f"data/{WRITE_LEVEL}=w{uuid4().hex}"
        self._store.own_folders.add(folder)
        return folder

    def _write(
        self, table: str, rows: DataFrame, metric_exprs: dict, arranged: bool = False
    ) -> tuple[str, dict]:
        folder = f"{self._new_folder()}/{TABLE_LEVEL}={table}"
        layout = (self.partitioning(table), self.buckets(table))
        rows = rows if arranged else repartition_for_write(rows, *layout)
        return folder, write_with_metrics(
            rows, f"{self.root}/{folder}", *layout, **metric_exprs
        )

    def _conform(self, table: str, rows: DataFrame, *extra_cols: str) -> DataFrame:
        self._require_columns(
            table,
            {name: dtype for name, dtype in rows.dtypes if name not in extra_cols},
        )
        return rows.select(*self.schema(table).names, *extra_cols)

    def _require_columns(self, table: str, actual_types: Mapping[str, str]) -> None:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if actual_types != expected_types:
            raise ValueError(
                f"Table {table} has columns {expected_types}, not {actual_types}"
            )


class TableStore(Snapshot):
    """The latest committed snapshot under ``root``, or a new store in scratch storage if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or scratch_dir(spark, "store")
        manifest_names = [
            name
            for name in files.list_names(spark, f"{root}/_manifests")
            if name.endswith(".json")
        ]
        manifest = {"version": 0, "tables": {}, "properties": {}}
        if manifest_names:
            manifest = json.loads(
                files.read_text(spark, f"{root}/_manifests/{manifest_names[-1]}")
            )
        super().__init__(spark, root, manifest)
        # Data directories created by this instance's transactions.
        self.own_folders: set[str] = set()

    def transaction(self) -> Transaction:
        """Begin a transaction from the current snapshot."""
        return Transaction(self)


def publish_tables(
    spark: SparkSession, root: str | None, **tables: DataFrame
) -> TableStore:
    """Replace the given tables under ``root`` in one commit."""
    store = TableStore(spark, root)
    with store.transaction() as transaction:
        transaction.replace_all(**tables)
    return store


def save_table(
    rows: DataFrame, path: str, mode: str = "create", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the single table at ``path`` in ``create``, ``replace`` or ``append`` mode and read it back."""
    if mode not in ("create", "replace", "append"):
        raise ValueError(f"Unknown mode {mode!r}")
    store = TableStore(rows.sparkSession, path)
    if mode == "create" and store.has("rows"):
        raise FileExistsError(path)
    with store.transaction() as transaction:
        if mode == "append" and store.has("rows"):
            transaction.append("rows", rows)
        else:
            transaction.replace("rows", rows, partition_by)
    return store.read("rows")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_table`."""
    return TableStore(spark, path).read("rows")
