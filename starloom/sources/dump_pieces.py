"""Executor-side parsing of dump files: index the brackets in each piece (byte range) and split it into values."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Record delimiter that Spark uses to read a dump. No escape sequence can be open after this byte.
RECORD_END = b"}"
PIECE_KEY_FIELDS = {
    "file": pa.string(),
    "file_size": pa.int64(),
    "split": pa.int64(),
    "piece": pa.int64(),
}
PIECE_SCHEMA = pa.schema({**PIECE_KEY_FIELDS, "text": pa.binary()})
SUMMARY_TYPE = pa.struct(
    {
        "change": pa.int64(),
        "lowest": pa.int64(),
        "stray": pa.bool_(),
        "open_lists": pa.int64(),
    }
)
SUMMARY_SCHEMA = pa.schema(
    {
        **PIECE_KEY_FIELDS,
        "length": pa.int64(),
        "quotes": pa.int64(),
        "outside": SUMMARY_TYPE,
        "inside": SUMMARY_TYPE,
    }
)
# A part is a complete value (WHOLE), continues an earlier piece (HEAD), or continues into a later piece (TAIL).
WHOLE, HEAD, TAIL = None, 0, 1


class ValueSyntax(NamedTuple):
    """The brackets that delimit a value, and the separator bytes allowed between values."""

    openers: bytes
    closers: bytes
    between: bytes


class BracketIndex:
    """An index of the segments between a piece's unquoted brackets, given whether the piece starts inside a string.

    ``levels`` holds the nesting depth of each segment, relative to the first.
    """

    def __init__(self, text: bytes, in_string: bool, syntax: ValueSyntax) -> None:
        self._text, self._syntax = text, syntax
        masked_text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        token_table = bytes(byte in b'"{}[]' for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(masked_text.translate(token_table), bool)
        )
        tokens = np.frombuffer(masked_text, np.uint8)[positions]
        is_quote = tokens == ord('"')
        is_unquoted = ~is_quote & (np.logical_xor.accumulate(is_quote) == in_string)
        positions = positions[is_unquoted]
        tokens = tokens[is_unquoted]
        depth_deltas = np.isin(tokens, list(syntax.openers)).astype(np.int64) - np.isin(
            tokens, list(syntax.closers)
        )
        self.quotes = int(is_quote.sum())
        self.open_lists = int((tokens == ord("[")).sum() - (tokens == ord("]")).sum())
        self.levels = np.append(0, depth_deltas[depth_deltas != 0].cumsum())
        self._starts = np.append(0, positions[depth_deltas != 0] + 1)
        self._ends = np.append(positions[depth_deltas != 0], len(text))

    def summary(self) -> dict:
        """Return the parser state that later pieces need. ``stray`` flags non-separator text, an error at depth 0."""
        min_level = int(self.levels.min())
        has_stray_text = any(
            self._text[start:end].strip(self._syntax.between)
            for start, end in self._stretches(min_level)
        )
        return {
            "change": int(self.levels[-1]),
            "lowest": min_level,
            "stray": has_stray_text,
            "open_lists": self.open_lists,
        }

    def parts(self, depth: int) -> Iterator[tuple[int, int, int | None]]:
        """Yield (start, end, kind) for each part of a piece starting at ``depth``. Unexpected text starts the tail."""
        part_start, kind = 0, HEAD
        for start, end in self._stretches(-depth):
            if start > part_start:
                yield part_start, start, kind
            part_start = end - len(self._text[start:end].lstrip(self._syntax.between))
            kind = WHOLE
            if (
                part_start < end
                or self._text[end : end + 1] not in self._syntax.openers
            ):
                break
        if part_start < len(self._text):
            yield part_start, len(self._text), HEAD if kind == HEAD else TAIL

    def _stretches(self, level: int) -> Iterator[tuple[int, int]]:
        at_level = self.levels == level
        return zip(self._starts[at_level].tolist(), self._ends[at_level].tolist())


def assemble(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's (file, file_size, split, value) records into pieces with deterministic boundaries."""
    for key, chunks in groupby(_iter_chunks(batches, piece_bytes), itemgetter(0)):
        piece = dict(
            zip(PIECE_KEY_FIELDS, key), text=b"".join(chunk for _, chunk in chunks)
        )
        yield pa.RecordBatch.from_pylist([piece], PIECE_SCHEMA)


def summarise(
    batches: Iterable[pa.RecordBatch], piece_bytes: int, syntax: ValueSyntax
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's length, quote count and summaries for both start states: ``outside`` and ``inside`` a string."""
    for (piece,) in map(pa.RecordBatch.to_pylist, assemble(batches, piece_bytes)):
        text = piece.pop("text")
        outside = BracketIndex(text, False, syntax)
        inside = BracketIndex(text, True, syntax)
        piece.update(
            length=len(text),
            quotes=outside.quotes,
            outside=outside.summary(),
            inside=inside.summary(),
        )
        yield pa.RecordBatch.from_pylist([piece], SUMMARY_SCHEMA)


def cut(
    batches: Iterable[pa.RecordBatch], syntax: ValueSyntax
) -> Iterator[pa.RecordBatch]:
    """Split pieces with a known start state into parts. Parts of one value or malformed remainder share a ``span``."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            (piece,) = batch.slice(row_index, 1).to_pylist()
            text = piece["text"][: piece["length"]]
            if piece["broken"]:
                parts = [(0, len(text), HEAD)]
            else:
                parts = list(
                    BracketIndex(text, piece["in_string"], syntax).parts(piece["depth"])
                )
            spans = [
                None if kind == WHOLE else piece["span"] + kind for *_, kind in parts
            ]
            yield pa.record_batch(
                {
                    "file": pa.repeat(piece["file"], len(parts)),
                    "offset": pa.array(
                        [piece["offset"] + start for start, *_ in parts], pa.int64()
                    ),
                    "span": pa.array(spans, pa.int64()),
                    "bytes": pa.array(
                        [text[start:end] for start, end, _ in parts], pa.binary()
                    ),
                }
            )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[tuple[tuple, pa.Buffer]]:
    current_split, bytes_read = None, 0
    for batch in filter(len, batches):
        records = pc.binary_join_element_wise(
            batch["value"].cast(pa.binary()), b"", RECORD_END
        )
        offsets = np.append(0, pc.binary_length(records).to_numpy().cumsum())
        split_changed = pc.or_(
            *[
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            ]
        )
        for split_start, split_end in _run_boundaries(
            split_changed.to_numpy(zero_copy_only=False)
        ):
            split_key = tuple(
                batch[name][split_start].as_py()
                for name in ("file", "file_size", "split")
            )
            if split_key != current_split:
                current_split, bytes_read = split_key, 0
            piece_ids = (
                offsets[split_start:split_end] - offsets[split_start] + bytes_read
            ) // piece_bytes
            for start, end in _run_boundaries(np.diff(piece_ids)):
                yield (*split_key, int(piece_ids[start])), records.buffers()[2][
                    offsets[split_start + start] : offsets[split_start + end]
                ]
            bytes_read += offsets[split_end] - offsets[split_start]


def _run_boundaries(changes: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), len(changes) + 1])
