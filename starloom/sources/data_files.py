"""Find the data files that contain given rows, and exclude files from a table's path list."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.sources import files

FILE_COLUMN = "_file"
# Data directories use Hive-style partition names, so that Spark reads several partitioned writes as one table.
WRITE_LEVEL, TABLE_LEVEL = "write_id", "table_id"


def with_file_path(stored_df: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN``, the URI of each row's source file. The table must have no pending upserts."""
    return stored_df.withColumn(FILE_COLUMN, col("_metadata.file_path"))


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct ``FILE_COLUMN`` values, which are bounded by the files Spark listed to plan the scan."""
    return [row[FILE_COLUMN] for row in df.select(FILE_COLUMN).distinct().collect()]


def path_in_store(address: str) -> str:
    """Convert a data file's URI to the store-relative path used in manifests."""
    return unquote(address[address.rindex(f"data/{WRITE_LEVEL}=") :])


def exclude_files(
    spark: SparkSession, root: str, paths: Sequence[str], excluded: Collection[str]
) -> list[str]:
    """Return ``paths`` under ``root`` without the ``excluded`` files, expanding only directories that contain one."""
    excluded = set(excluded)
    affected_folders = {
        str(parent) for path in excluded for parent in PurePosixPath(path).parents
    }

    def iter_remaining_paths(path: str) -> Iterator[str]:
        if path in affected_folders:
            for name in files.list_names(spark, f"{root}/{path}"):
                if not files.is_hidden(name):
                    yield from iter_remaining_paths(f"{path}/{name}")
        elif path not in excluded:
            yield path

    return [
        remaining_path
        for path in paths
        for remaining_path in iter_remaining_paths(path)
    ]
