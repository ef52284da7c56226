"""Byte-level token alignment between two tokenizers, A and B.

Two tokens are *linked* if their byte spans overlap, and token boundaries shared by both tokenizers
split a text into *groups*. Corpus-wide link counts identify the best A token for each B token,
which is needed to transfer embeddings or teacher logits across vocabularies.

Texts are deduplicated first, so each distinct text is tokenized and aligned only once. Duplicates
are aggregated map-side before the shuffle, and their count is used as a weight afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    sha2,
    shiftleft,
    shiftright,
    unhex,
    when,
)

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    limit_batch_size,
    lengths_to_offsets,
    split_batches,
)
from starloom.llm.corpus import doc_id, text_or_empty
from starloom.llm.joins import lookup
from starloom.llm.spelled_tokens import TokenBytesEncoder, load_tokenizer
from starloom.operators.rows import select_as
from starloom.sources.scratch import materialize, materialize_with_metrics

# An alignment is encoded as one step per link, flagging which tokenizer's token ends at that link.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
ALIGNED_SCHEMA = (
    "text_id binary, copies bigint, a_ids binary, b_ids binary, steps binary"
)
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Maximum number of pair counts broadcast to every task, at 17 bytes each.
MAX_BROADCAST_PAIRS = 1 << 20
# Approximate number of links a task processes per batch.
LINKS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Alignment:
    """The materialized token alignment of a corpus.

    ``members`` maps each input row's ``doc_id`` to its ``text_id``. ``texts`` has one row per distinct text, with
    its row count (``copies``), alignment steps and token ids packed as ``id_type``. All ids are less than ``size``.
    """

    members: DataFrame
    texts: DataFrame
    size: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned integer dtype that fits the token ids of both tokenizers."""
        return np.min_scalar_type(self.size - 1)

    def groups(self) -> DataFrame:
        """Return ``groups`` per ``text_id`` as a string like ``a1,a2|b1;a3|b2,b3``, empty if there are no tokens."""
        decode = partial(_decode_groups, id_type=self.id_type, size=self.size)
        return self.texts.mapInArrow(decode, "text_id binary, groups string")

    def pair_counts(self) -> DataFrame:
        """Materialize the corpus-wide link ``count`` per (``a_id``, ``b_id``). ``best`` flags each B id's maximum."""
        batch_counts = self.texts.mapInArrow(
            partial(_tally, id_type=self.id_type), "pair bigint, count bigint"
        )
        counts = materialize(
            batch_counts.groupBy("pair").agg(F.sum("count").alias("count"))
        )
        ids = {
            "a_id": shiftright("pair", 32).cast("int"),
            "b_id": col("pair").bitwiseAND(2**31 - 1).cast("int"),
        }
        counts = select_as(counts, **ids, count="count")
        with_max = lookup(
            counts, counts.groupBy("b_id").agg(F.max("count").alias("highest")), "b_id"
        )
        return materialize(
            select_as(with_max, *counts.columns, best=col("count") == col("highest"))
        )

    def measures(
        self, pair_counts: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Count tokens, groups, links and ``best`` links per ``text_id``, and sum the pair counts of its links.

        The most frequent pairs, up to ``max_broadcast_pairs``, are looked up in memory. The remaining pairs
        are resolved with a join, which therefore has no hot keys. The limit does not affect the result.
        """
        pair = shiftleft(col("a_id").cast("bigint"), 32) + col("b_id")
        counts = select_as(pair_counts, "count", "best", pair=pair)
        common = (
            counts.filter(_top_count_threshold(counts, max_broadcast_pairs))
            .toArrow()
            .combine_chunks()
        )
        schema = f"text_id binary, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}, rare array<bigint>"
        metrics_df = self.texts.mapInArrow(
            partial(_compute_metrics, id_type=self.id_type, common=common), schema
        )
        metrics_df, observed = materialize_with_metrics(
            metrics_df, rare=F.sum(F.size("rare"))
        )
        if not observed["rare"]:
            return metrics_df.drop("rare")
        rare_df = metrics_df.select("text_id", explode("rare").alias("pair")).join(
            counts, "pair"
        )
        rare_df = select_as(
            rare_df, "text_id", n_best=col("best").cast("bigint"), count_sum="count"
        )
        combined_df = metrics_df.drop("rare").unionByName(
            rare_df, allowMissingColumns=True
        )
        return combined_df.groupBy("text_id").agg(
            *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
        )

    def per_document(self, per_text_df: DataFrame) -> DataFrame:
        """Join per-text columns back to each row's ``doc_id``. Heavily duplicated texts are split across tasks."""
        return lookup(self.members, per_text_df, "text_id").drop("text_id")


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> Alignment:
    """Tokenize each full text with both tokenizers, with a leading space and no special tokens, and align the results.

    A text yields no tokens if it is null or empty, or if either tokenization does not round-trip to
    the original bytes. Every row is counted, including duplicates and rows with a null id.
    """
    limit_batch_size(docs.sparkSession)
    loaders = load_tokenizer(a_file), load_tokenizer(b_file)
    vocab_size = max(loader().size for loader in loaders)
    texts = select_as(docs, doc_id(), text=text_or_empty().cast("binary"))
    text_id = unhex(sha2("text", 256))
    prefixed_text = when(length("text") > 0, concat(lit(b" "), "text")).otherwise(
        col("text")
    )
    distinct = select_as(
        texts.groupBy("text").count(),
        text_id=text_id,
        copies="count",
        text=prefixed_text,
    )
    aligned = distinct.mapInArrow(
        partial(
            _align_batches, sides=loaders, id_type=np.min_scalar_type(vocab_size - 1)
        ),
        ALIGNED_SCHEMA,
    )
    return Alignment(
        materialize(select_as(texts, "doc_id", text_id=text_id)),
        materialize(aligned, "zstd"),
        vocab_size,
    )


def _top_count_threshold(counts: DataFrame, limit: int) -> Column:
    """Return a filter on ``count`` using the lowest power-of-two threshold that keeps at most ``limit`` rows."""
    bit_length = length(F.bin("count"))
    for bits, num_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            return bit_length > bits
    return lit(True)


def _align_batches(
    batches: Batches,
    sides: tuple[Callable[[], TokenBytesEncoder], ...],
    id_type: np.dtype,
) -> Batches:
    encoders = {name: loader() for name, loader in zip(("a_ids", "b_ids"), sides)}

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        for name, encoder in encoders.items():
            ids, offsets = encoder.ids(batch["text"])
            batch = batch.append_column(
                name, to_binary_array(ids.astype(id_type), offsets)
            )
        return batch

    vocabs = {name: encoder.spellings for name, encoder in encoders.items()}
    for batch in split_batches(
        map(tokenize, split_batches(batches)), size=2 * LINKS_PER_BATCH
    ):
        yield _add_alignment_steps(batch, vocabs, id_type)


def _add_alignment_steps(
    batch: pa.RecordBatch, vocabs: dict[str, pa.Array], id_type: np.dtype
) -> pa.RecordBatch:
    """Replace each text with its alignment steps, dropping all its ids if either tokenization fails to round-trip."""
    texts = batch["text"]
    encodings = {}
    is_lossless = True
    for name, vocab in vocabs.items():
        packed, offsets = to_byte_buffer(batch[name])
        ids = packed.view(id_type)
        offsets = offsets // id_type.itemsize
        decoded, byte_offsets = to_byte_buffer(vocab.take(ids))
        is_lossless &= pc.equal(
            to_binary_array(decoded, byte_offsets[offsets]), texts
        ).to_numpy(zero_copy_only=False)
        encodings[name] = ids, np.diff(offsets), np.diff(byte_offsets)

    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() * is_lossless)
    end_flags = np.zeros(text_offsets[-1], np.uint8)
    columns = {}
    for flag, (name, (ids, counts, lengths)) in zip(
        (A_ENDS, B_ENDS), encodings.items()
    ):
        valid_mask = np.repeat(is_lossless, counts)
        end_flags[lengths[valid_mask].cumsum() - 1] |= flag
        columns[name] = to_binary_array(
            ids[valid_mask], lengths_to_offsets(counts * is_lossless)
        )
    byte_offsets = np.flatnonzero(end_flags > 0)
    steps = to_binary_array(
        end_flags[byte_offsets], np.searchsorted(byte_offsets, text_offsets)
    )
    return pa.record_batch(
        {
            "text_id": batch["text_id"],
            "copies": batch["copies"],
            **columns,
            "steps": steps,
        }
    )


class _BatchAlignment:
    """The alignments of a batch of texts, stored as flat arrays with per-text offsets."""

    def __init__(self, batch: pa.RecordBatch, id_type: np.dtype) -> None:
        self.steps, self.offsets = to_byte_buffer(batch["steps"])
        (a_ids, a_offsets), (b_ids, b_offsets) = to_byte_buffer(
            batch["a_ids"]
        ), to_byte_buffer(batch["b_ids"])
        self.a_ids = a_ids.view(id_type)
        self.a_offsets = a_offsets // id_type.itemsize
        self.b_ids = b_ids.view(id_type)
        self.b_offsets = b_offsets // id_type.itemsize
        self.a_ends, self.b_ends = self.steps != B_ENDS, self.steps != A_ENDS

    def pairs(self) -> np.ndarray:
        """Pack each link into an int64, with the A id in the high 32 bits and the B id in the low 32 bits."""
        a_ids = self.a_ids[self.a_ends.cumsum() - self.a_ends]
        return (
            a_ids.astype(np.int64) << 32
            | self.b_ids[self.b_ends.cumsum() - self.b_ends]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


def _tally(batches: Batches, id_type: np.dtype) -> Batches:
    for batch in split_batches(batches, "steps", LINKS_PER_BATCH):
        links = _BatchAlignment(batch, id_type)
        pairs = pa.array(links.pairs()).dictionary_encode()
        counts = np.zeros(len(pairs.dictionary), np.int64)
        np.add.at(
            counts,
            pairs.indices.to_numpy(),
            np.repeat(batch["copies"].to_numpy(), np.diff(links.offsets)),
        )
        yield pa.record_batch({"pair": pairs.dictionary, "count": counts})


def _compute_metrics(batches: Batches, id_type: np.dtype, common: pa.Table) -> Batches:
    # Append a sentinel that sorts after every pair; pairs missing from the common table map to it.
    common = common.sort_by("pair")
    common_pairs = np.append(common["pair"].to_numpy(), np.iinfo(np.int64).max)
    counts = np.append(common["count"].to_numpy(), 0)
    is_best = np.append(common["best"].to_numpy(), False)
    for batch in split_batches(batches, "steps", LINKS_PER_BATCH):
        links = _BatchAlignment(batch, id_type)
        pairs = pa.array(links.pairs()).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        pair_indices = pairs.indices.to_numpy()
        lookup_indices = np.searchsorted(common_pairs, distinct_pairs)
        lookup_indices[common_pairs[lookup_indices] != distinct_pairs] = -1
        rare_links = np.flatnonzero((lookup_indices < 0).take(pair_indices))
        rare_offsets = np.searchsorted(rare_links, links.offsets).astype(np.int32)
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "n_a": np.diff(links.a_offsets),
                "n_b": np.diff(links.b_offsets),
                "n_groups": links.per_text(links.steps == BOTH_END),
                "n_links": np.diff(links.offsets),
                "n_best": links.per_text(is_best[lookup_indices].take(pair_indices)),
                "count_sum": links.per_text(counts[lookup_indices].take(pair_indices)),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, distinct_pairs[pair_indices[rare_links]]
                ),
            }
        )


def _decode_groups(batches: Batches, id_type: np.dtype, size: int) -> Batches:
    # Preformat every id with each delimiter: between tokens, after a group's A tokens, after a group, at end of text.
    id_strings = pa.array(
        [
            f"{token}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token in range(size)
        ]
    )
    for batch in split_batches(batches, "steps", LINKS_PER_BATCH):
        links = _BatchAlignment(batch, id_type)
        last_a = np.flatnonzero(links.b_ends[links.a_ends])
        last_b = np.flatnonzero(links.a_ends[links.b_ends])
        a_indices = links.a_ids.astype(np.int32)
        b_indices = links.b_ids.astype(np.int32)
        a_indices[last_a] += size
        b_indices[last_b] += 2 * size
        b_indices[np.setdiff1d(links.b_offsets, 0) - 1] += size

        run_lengths = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        )
        is_a = np.repeat(np.tile([True, False], len(last_a)), run_lengths.ravel())
        indices = np.empty(len(is_a), np.int32)
        indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = (
            a_indices,
            b_indices,
        )
        buffer, byte_offsets = to_byte_buffer(id_strings.take(indices))
        groups = to_binary_array(
            buffer, byte_offsets[links.a_offsets + links.b_offsets]
        ).view(pa.string())
        yield pa.record_batch({"text_id": batch["text_id"], "groups": groups})
