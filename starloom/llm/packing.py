"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

For each sequence in turn, a subset-sum search over the remaining lengths finds the combination with
the least slack and removes it. Pieces of equal length are interchangeable, so the search needs only
a length histogram, which has at most ``capacity`` entries for any corpus. Spark computes the
histogram, assigns row numbers to the pieces, and joins them to the resulting placement plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    limit_batch_size,
    split_batches,
    explode_indices,
)
from starloom.llm.corpus import doc_id, text_or_empty
from starloom.llm.joins import null_safe_key, lookup
from starloom.llm.subwords import Vocabulary
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize, release_materialized

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "sequences",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``, and ``ids``
    as little-endian uint32 values. Every piece of a document except the first has exactly ``capacity``
    tokens. A null or empty text produces one piece containing only ``end_id``. Duplicate rows and rows
    with null ids each produce their own pieces.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // capacity)
            row_idx, piece_idx = explode_indices(piece_counts)
            end = lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False),
                        np.append(offsets[row_idx] + start, len(token_ids)),
                    ),
                }
            )

    limit_batch_size(docs.sparkSession)
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are placed in (``doc_id``, ``piece``) order. Other columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if any
    length is outside 1 to ``capacity``.
    """
    materialized_df = materialize(
        pieces_df.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have a length outside 1 to {capacity}"
        )
    numbered_df = add_row_numbers(
        materialized_df, ["length", "doc_id", "piece"], "number", after=-1
    )
    release_materialized(materialized_df)

    schema = pa.schema([(name, pa.int64()) for name in PLAN_COLUMNS])
    plan_table = pa.Table.from_pylist(
        [
            dict(zip(PLAN_COLUMNS, placement))
            for placement in _plan_placements(length_counts, capacity)
        ],
        schema,
    )
    placed_df = numbered_df.join(
        broadcast(pieces_df.sparkSession.createDataFrame(plan_table)), "length"
    )
    placed_df = placed_df.filter("first_number <= number AND number < end_number")
    passthrough_cols = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return placed_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        expr("first_sequence + (number - first_number) % sequences").alias(
            "sequence_id"
        ),
        expr("first_offset + length * ((number - first_number) div sequences)").alias(
            "offset"
        ),
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Run :func:`tokenize_into_pieces` and :func:`pack_pieces`, adding ``ids_crc32`` and a ``copy`` number.

    Rows that share an id, including null, are numbered as copies 0, 1 and so on, making (doc_id, copy, piece)
    unique. If such rows have different texts, one copy may mix pieces from several of them. Placements are
    computed without the token ids, which are written once and shuffled once.
    """
    pieces_df = tokenize_into_pieces(docs, vocabulary, capacity, end_id).withColumn(
        "ids_crc32", crc32("ids")
    )
    pieces_df = materialize(
        pieces_df.withColumn("tag", monotonically_increasing_id()), "zstd"
    )
    placements_df = _add_copy_numbers(pack_pieces(pieces_df.drop("ids"), capacity))
    return (
        placements_df.hint("shuffle_hash")
        .join(pieces_df.select("tag", "ids"), "tag")
        .drop("tag")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and ``pieces``.

    Each entry of ``pieces`` is (offset, doc_id, piece), plus ``copy`` if the input has that column.
    """
    lineage_cols = [
        name for name in ("doc_id", "piece", "copy") if name in packed_df.columns
    ]
    sorted_pieces = sort_array(collect_list(struct("offset", *lineage_cols, "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (packing pattern, number of sequences using it) until ``length_counts`` is exhausted.

    Every pattern includes the longest remaining piece, since long pieces are the hardest to place. A
    pattern stays optimal while enough of its pieces remain, so all its repeats are removed in one step.
    """
    available = {
        length: length_counts[length] for length in sorted(length_counts, reverse=True)
    }
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = solve_subset_sum(available, capacity - longest) + Counter([longest])
        available[longest] += 1
        repeats = min(available[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            available[length] -= repeats * count
            if not available[length]:
                del available[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts per length with the largest total that fits in ``capacity``.

    Lengths listed earlier are preferred. Uses bitset dynamic programming: bit ``n`` of ``reachable``
    is set if some subset of the pieces considered so far sums to ``n``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _add_copy_numbers(placements_df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` number within each (``doc_id``, ``piece``), ordered by sequence and offset."""
    numbered_df = add_row_numbers(
        placements_df, ["doc_id", "piece", "sequence_id", "offset"], "number"
    )
    numbered_df = numbered_df.withColumn("alike", null_safe_key("doc_id", "piece"))
    group_starts_df = (
        numbered_df.groupBy("alike")
        .agg(when(F.count("*") > 1, F.min("number")).alias("first"))
        .dropna()
    )
    copy_number = coalesce(col("number") - col("first"), lit(0))
    return lookup(numbered_df, group_starts_df, "alike", "left").select(
        *placements_df.columns, copy_number.alias("copy")
    )


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``PLAN_COLUMNS`` tuple for each length in each pattern, assuming pieces are numbered from 0 by length."""
    lengths = sorted(length_counts)
    next_number = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=0),
        )
    )
    sequence_id = 0
    for pattern, repeats in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_number = next_number[length]
            next_number[length] += count * repeats
            yield length, first_number, next_number[
                length
            ], sequence_id, repeats, offset
            offset += count * length
        sequence_id += repeats
