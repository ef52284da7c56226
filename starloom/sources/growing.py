"""Incremental reads of input tables that grow by new files, skipping files that were already processed."""

from __future__ import annotations

from urllib.parse import unquote

from starloom.sources.files import list_files
from starloom.sources.store import Snapshot, Transaction
from starloom.sources.tables import SCHEMAS, read_table

FINISHED_FILES = "finished_files"


class NewFiles:
    """An input table's files that are new or modified since a store last processed them, exposed as ``rows``."""

    def __init__(self, store: Snapshot, input_dir: str, table: str) -> None:
        # List before reading, so a file that arrives in between is read twice rather than missed.
        table_path = f"{input_dir}/{table}.parquet"
        self._listing = list_files(store.spark, table_path)
        if not store.has(FINISHED_FILES):
            self.rows = read_table(store.spark, input_dir, table)
            return
        self._listing = self._listing.join(
            store.read(FINISHED_FILES), self._listing.columns, "left_anti"
        )
        paths = [unquote(row.file) for row in self._listing.collect()]
        is_directory = paths and not paths[0].endswith(f"/{table}.parquet")
        reader = store.spark.read.schema(SCHEMAS[table]).options(
            **({"basePath": table_path} if is_directory else {})
        )
        self.rows = reader.parquet(*map(_escape_glob, paths))

    def finish(self, transaction: Transaction) -> int:
        """Mark these files as fully processed and return the file count."""
        return transaction.append(FINISHED_FILES, self._listing)["rows"]


def _escape_glob(path: str) -> str:
    return path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
