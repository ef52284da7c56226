"""Helpers for inspecting the data files of stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from os import utime
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of the files that a DataFrame scans."""
    return {Path(unquote(urlparse(file).path)) for file in df.inputFiles()}


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving their size and timestamps, so that any job that reads one fails."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}
    assert originals, "The test would prove nothing"

    def overwrite_files(transform) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(transform(content))
            utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite_files(bytes)
