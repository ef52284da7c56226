"""Utilities for splitting Arrow text batches by size and converting them to NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

MAX_BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size unless it is already configured.

    Each batch is copied several times, in JVM off-heap memory and in the Python worker. With
    document-sized rows, Spark's default uses hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def split_batches(
    batches: Batches, column: str = "text", size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that ``column`` holds at most ``size`` bytes plus one value."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch[column])
        starts = np.flatnonzero(is_group_start(offsets[:-1] // size))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so Arrow's allocator would otherwise retain each task type's peak memory.
    pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array without nulls."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of ``items`` in a zero-copy binary array, with values delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python ``bytes``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
