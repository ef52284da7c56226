"""Small-file I/O and directory listings on any Hadoop file system configured for the cluster."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers resolve it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def list_hidden_paths(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list directories and non-empty files that Spark ignores, except ``_SUCCESS`` and ``.crc`` files."""
    fs, _ = _locate(spark, directory)
    hidden_paths, parent_glob = [], directory
    while fs.globStatus(_locate(spark, f"{parent_glob}/*")[1]):
        for status in fs.globStatus(_locate(spark, f"{parent_glob}/[_.]*")[1]):
            name = status.getPath().getName()
            if is_hidden(name) and name != "_SUCCESS" and not name.endswith(".crc"):
                if status.isDirectory() or status.getLen():
                    hidden_paths.append(status.getPath().toUri().toString())
        parent_glob += "/*"
    return hidden_paths


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return (``file``, ``size``, ``modified``) for each non-empty file Spark would read at or under the paths."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_df = files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return metadata_df.toDF("file", "size", "modified")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
