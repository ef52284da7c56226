"""Streaming job that upserts hotel exports into the hotel collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.layout import estimate_bucket_count
from starloom.operators.rows import delete_where
from starloom.plans.hotels.collection import document_output_columns
from starloom.plans.hotels.feed import (
    CONTENT_COLUMNS,
    validate_exports,
    export_version,
    get_latest_exports,
    get_invalid_exports,
)
from starloom.session import run_in_parallel
from starloom.sources.keyed import KeyedTable
from starloom.sources.scratch import release_materialized
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import read_table
from starloom.streaming.runner import (
    process_available_into_store,
    stream_table_to_store,
)

VERSIONS_TABLE = KeyedTable("versions", "doc_oid")
VERSION_COLUMNS = ("doc_oid", "exported_at", "feed_id")


def keep_collection_current(
    source: DataFrame, collection_dir: str, checkpoint_dir: str
) -> None:
    """Upsert incoming exports into the ``hotels`` table, writing only changed documents.

    The narrow ``versions`` table tracks each document's current export version, so stale exports
    that arrive late are ignored. A micro-batch reads only the ``versions`` buckets that contain its documents.
    """
    process_available_into_store(source, collection_dir, checkpoint_dir, _merge_exports)


def _merge_exports(transaction: Transaction, feed: DataFrame) -> None:
    exports = validate_exports(feed)
    latest_exports = get_latest_exports(exports)
    if not VERSIONS_TABLE.exists_in(transaction):
        initial_versions = transaction.read_or(
            VERSIONS_TABLE.name, latest_exports.select(*VERSION_COLUMNS).limit(0)
        )
        VERSIONS_TABLE.replace(
            transaction,
            initial_versions,
            estimate_bucket_count(transaction.read_or("hotels", exports)),
        )
    versions = VERSIONS_TABLE.lookup(transaction, exports)
    current_versions = versions.select("doc_oid", export_version().alias("in_force"))
    updates = delete_where(
        latest_exports.join(current_versions, "doc_oid", "left"),
        col("in_force") >= export_version(),
    )
    run_in_parallel(
        feed.sparkSession,
        partial(
            transaction.upsert,
            "hotels",
            updates.select("doc_oid", *CONTENT_COLUMNS),
            ["doc_oid"],
        ),
        partial(VERSIONS_TABLE.upsert, transaction, updates.select(*VERSION_COLUMNS)),
        partial(
            transaction.upsert, "quarantine", get_invalid_exports(exports), ["feed_id"]
        ),
    )
    release_materialized(versions)


def hotel_upsert_stream(
    spark: SparkSession,
    input_dir: str,
    collection_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update the collection from exports that may be late, duplicated or invalid, and return the final documents."""
    store = TableStore(spark, collection_dir)
    with store.transaction() as transaction:
        transaction.read_or_create("hotels", read_table(spark, input_dir, "hotels"))
    store = stream_table_to_store(
        spark, "hotel_feed", keep_collection_current, input_dir, inbox_dir, store.root
    )
    return (
        store.read("hotels")
        .join(VERSIONS_TABLE.read(store), "doc_oid", "left")
        .select(*document_output_columns(), "feed_id")
    )
