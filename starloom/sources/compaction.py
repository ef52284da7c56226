"""Compact the small files produced by appends, using a plain Spark rewrite."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    count,
    explode,
    isnull,
    lit,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    transform,
    url_decode,
    xxhash64,
)

from starloom.operators.constraints import IntegrityError
from starloom.session import run_in_parallel
from starloom.sources import files
from starloom.sources.data_files import FILE_COLUMN, path_in_store, with_file_path
from starloom.sources.rewrite import drop_files
from starloom.sources.store import Snapshot, TableStore, Transaction

SMALL_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 128 << 20
# Approximate file limit per rewrite, which bounds the size of the file list broadcast to tasks.
FILES_PER_REWRITE = 20_000
# Directory depth of a data file, excluding partition directories: data/<write>/<table>.
STORE_PATH_DEPTH = 3
BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.")


def get_file_sizes(store: Snapshot, table: str) -> dict[str, int]:
    """Return the size of each of a table's data files, keyed by URI."""
    paths = [f"{store.root}/{path}" for path in store.paths(table)]
    return (
        dict(files.list_files(store.spark, *paths).select("file", "size").collect())
        if paths
        else {}
    )


def pack_small_files(
    store: Snapshot, table: str, small_bytes: int, target_bytes: int
) -> Iterator[list[str]]:
    """Bin-pack a table's small files, largest first, into bins of two or more from the same partition and bucket."""
    sizes = get_file_sizes(store, table)
    file_groups = defaultdict(list)
    for uri in sorted(sizes, key=sizes.get, reverse=True):
        if sizes[uri] < small_bytes:
            *folders, filename = PurePosixPath(path_in_store(uri)).parts[
                STORE_PATH_DEPTH:
            ]
            partition = [
                folder
                for folder in folders
                if folder.partition("=")[0] in store.partitioning(table)
            ]
            file_groups[
                *partition,
                store.buckets(table) and BUCKET_ID_PATTERN.search(filename)[1],
            ].append(uri)
    for uris in file_groups.values():
        bin_files, bin_size = [], 0
        for uri in uris:
            if (
                bin_size + sizes[uri] > target_bytes
                or len(bin_files) == FILES_PER_REWRITE
            ):
                yield bin_files
                bin_files, bin_size = [], 0
            bin_files.append(uri)
            bin_size += sizes[uri]
        if len(bin_files) > 1:
            yield bin_files


def compact_table(
    transaction: Transaction, table: str, small_bytes: int, target_bytes: int
) -> list[str]:
    """Merge files until each partition and bucket has at most one small file, and return the replaced files.

    Merged files compress better than their inputs and may still be small, so this can take several passes.
    """
    transaction.settle(table)
    replaced_files = []
    while True:
        bin_by_file = {}
        for bin_id, bin_files in enumerate(
            pack_small_files(transaction, table, small_bytes, target_bytes)
        ):
            bin_by_file |= dict.fromkeys(bin_files, bin_id)
            if len(bin_by_file) >= FILES_PER_REWRITE:
                break
        if not bin_by_file:
            return replaced_files
        _merge_bins(transaction, table, bin_by_file)
        replaced_files += bin_by_file


def compact(
    store: TableStore,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Compact all tables in one commit, and return the number of replaced files per table.

    Replaced files, and any directories left empty, are then deleted if they were written through this
    ``store`` instance. Others may still be in use and are reported by :func:`find_unreferenced_files`.
    """
    if not 0 < 2 * small_bytes <= target_bytes:
        raise ValueError(
            "The target size must be at least twice the size of a small file"
        )
    transaction = store.transaction()
    tables = store.tables()
    jobs = [
        partial(compact_table, transaction, table, small_bytes, target_bytes)
        for table in tables
    ]
    replaced_by_table = (
        dict(zip(tables, run_in_parallel(store.spark, *jobs))) if jobs else {}
    )
    if any(transaction.paths(table) != store.paths(table) for table in tables):
        transaction.commit()
        _remove_replaced_files(
            store,
            (path_in_store(uri) for uris in replaced_by_table.values() for uri in uris),
        )
    return {table: len(uris) for table, uris in replaced_by_table.items()}


def find_unreferenced_files(store: TableStore) -> DataFrame:
    """Return (file, size, modified) for data files no table references: replaced files and unfinished jobs' output."""
    manifest_paths = [path for table in store.tables() for path in store.paths(table)]
    manifest_paths = store.spark.createDataFrame(
        pa.table({"path": pa.array(manifest_paths, pa.string())})
    )
    all_files = files.list_files(store.spark, f"{store.root}/data")
    path = url_decode(
        replace(
            regexp_extract("file", r".*/(data/write_id=.*)", 1), lit("+"), lit("%2B")
        )
    )
    levels = sequence(lit(STORE_PATH_DEPTH), size(split(path, "/")))
    path_prefixes = transform(
        levels, lambda level: call_function("substring_index", path, lit("/"), level)
    )
    referenced_files = all_files.select(
        "file", explode(path_prefixes).alias("path")
    ).join(manifest_paths, "path", "left_semi")
    return all_files.join(referenced_files, "file", "left_anti")


def _merge_bins(
    transaction: Transaction, table: str, bin_by_file: Mapping[str, int]
) -> None:
    """Rewrite each bin as one file using one task; raise ``IntegrityError`` if the row count or checksum changes."""
    spark = transaction.spark
    bins_df = spark.createDataFrame(
        pa.table(
            {
                FILE_COLUMN: list(bin_by_file),
                "_bin": pa.array(bin_by_file.values(), pa.int32()),
            }
        )
    )
    old_df = drop_files(transaction, table, bin_by_file)
    num_retained_paths = len(transaction.paths(table))
    repartitioned_df = (
        with_file_path(old_df)
        .join(broadcast(bins_df), FILE_COLUMN)
        .repartitionById(max(bin_by_file.values()) + 1, "_bin")
    )
    transaction.append(table, repartitioned_df.select(old_df.columns), arranged=True)
    new_df = transaction.read_paths(
        table, transaction.paths(table)[num_retained_paths:]
    )
    before, after = run_in_parallel(
        spark, partial(_fingerprint, old_df), partial(_fingerprint, new_df)
    )
    if before != after:
        raise IntegrityError(
            f"Compaction would change the rows of {table}: {before} before, {after} after"
        )


def _fingerprint(rows: DataFrame) -> Sequence:
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())


def _remove_replaced_files(store: TableStore, replaced_paths: Iterable[str]) -> None:
    manifest_paths = (
        PurePosixPath(path) for table in store.tables() for path in store.paths(table)
    )
    folders_in_use = {parent for path in manifest_paths for parent in path.parents}
    paths_to_delete = set()
    for path in map(PurePosixPath, replaced_paths):
        write_folder, *descendants = [*reversed(path.parents), path][
            STORE_PATH_DEPTH - 1 :
        ]
        if str(write_folder) in store.own_folders:
            paths_to_delete.add(
                next(
                    candidate
                    for candidate in (write_folder, *descendants)
                    if candidate not in folders_in_use
                )
            )
    for path in paths_to_delete:
        files.remove_folder(store.spark, f"{store.root}/{path}")
