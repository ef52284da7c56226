"""Byte-level BPE encoding and decoding of a corpus, using the state machines in :mod:`transducer`.

Merge rules are compiled once on the driver. Each task determinizes the transducer lazily, building
only the states that its own texts reach. There is no shuffle, so a failed task is simply retried.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.batches import (
    Batches,
    to_byte_buffer,
    limit_batch_size,
    lengths_to_offsets,
    split_batches,
)
from starloom.llm.corpus import doc_id, text_or_empty
from starloom.llm.splitting import PreTokenizer
from starloom.llm.subwords import Encoder, parse_ranks, resolve_vocabulary_path
from starloom.llm.transducer import (
    END_SYMBOL,
    MergeRules,
    Transducer,
    IncrementalUtf8Decoder,
)

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"
# Number of token ids to decode at a time.
IDS_PER_CHUNK = 1 << 16


def compile_merges(rank_file: str) -> MergeRules:
    """Compile the merge rules of a ``.tiktoken`` file, rejecting it if a token is not built from earlier ones."""
    return MergeRules(
        parse_ranks(resolve_vocabulary_path(rank_file).read_text(encoding="utf-8"))
    )


def encode_documents(docs_df: DataFrame, merges: MergeRules) -> DataFrame:
    """Return ``doc_id`` and the full text's token ``ids`` for every row, including duplicates.

    The ids match ``tiktoken``. Null or empty text yields no ids. Special token strings are treated
    as ordinary text, and long words are never truncated. Invalid UTF-8 is read as U+FFFD.
    """
    return _select_texts(docs_df).mapInArrow(
        partial(_encode, merges=merges), ENCODED_SCHEMA
    )


def decode_documents(
    encoded_df: DataFrame, merges: MergeRules, chunk_ids: int = IDS_PER_CHUNK
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row.

    Null or empty ``ids`` decode to an empty string, and invalid UTF-8 becomes U+FFFD. A null or
    out-of-vocabulary token id fails the job. ``chunk_ids`` does not affect the result.
    """
    limit_batch_size(encoded_df.sparkSession)
    ids_df = encoded_df.select(doc_id(), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(
        partial(_decode_batches, tokens=merges.tokens, chunk_ids=chunk_ids),
        DECODED_SCHEMA,
    )


def round_trip(docs_df: DataFrame, merges: MergeRules) -> DataFrame:
    """Run the equivalent of :func:`encode_documents` then :func:`decode_documents` in one Python worker pass."""
    return _select_texts(docs_df).mapInArrow(
        lambda batches: _decode_batches(
            _encode(batches, merges), merges.tokens, IDS_PER_CHUNK
        ),
        DECODED_SCHEMA,
    )


class TransducerEncoder(Encoder):
    """Encoder that runs each match of the pre-tokenizer pattern through the transducer."""

    def __init__(self, merges: MergeRules) -> None:
        super().__init__(len(merges.tokens), by_word=True)
        self._transducer = Transducer(merges)
        self._splitter = PreTokenizer()

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        feed = self._transducer.feed
        split = self._splitter.split
        return {
            word: b"".join(
                [
                    feed(chain(piece.encode(), [END_SYMBOL]))
                    for piece in split(word.decode(errors="replace"))
                ]
            )
            for word in words
        }


def _select_texts(docs_df: DataFrame) -> DataFrame:
    limit_batch_size(docs_df.sparkSession)
    return docs_df.select(doc_id(), text_or_empty())


def _encode(batches: Batches, merges: MergeRules) -> Batches:
    encoder = TransducerEncoder(merges)
    for batch in split_batches(batches):
        ids, offsets = encoder.ids(batch["text"])
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _decode_batches(batches: Batches, tokens: list[bytes], chunk_ids: int) -> Batches:
    token_bytes = pa.array(tokens, pa.binary())
    decoder = IncrementalUtf8Decoder()
    for batch in batches:
        ids = batch["ids"].flatten()
        if ids.null_count:
            raise ValueError("A token id is null")
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        text_parts: list[list[str]] = [[] for _ in range(batch.num_rows)]
        for chunk_start in range(0, len(ids), chunk_ids):
            data, byte_offsets = to_byte_buffer(
                token_bytes.take(ids[chunk_start : chunk_start + chunk_ids])
            )
            chunk_end = chunk_start + len(byte_offsets) - 1
            rows = range(
                np.searchsorted(offsets, chunk_start, "right") - 1,
                np.searchsorted(offsets, chunk_end),
            )
            row_boundaries = byte_offsets[
                offsets[rows.start : rows.stop + 1].clip(chunk_start, chunk_end)
                - chunk_start
            ]
            for row, (start, end) in zip(rows, pairwise(row_boundaries.tolist())):
                text_parts[row].append(decoder.feed(data[start:end].tobytes()))
                if offsets[row + 1] <= chunk_end:
                    text_parts[row].append(decoder.close())
        yield batch.append_column(
            "text", pa.array(map("".join, text_parts), pa.string())
        )
