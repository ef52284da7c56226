"""Exact substring deduplication using a bucketed suffix array.

A substring is duplicated if and only if two suffixes have it as a common prefix. Such tied suffixes
are adjacent in the suffix array. Only ties matter here, so the full array is never built:

1. Partition suffixes into buckets so that tied suffixes are co-located (:mod:`suffix_runs`). This pass
   stores positions only. Buckets whose minimizer occurs once in the corpus have no ties and are dropped.
2. Fetch the bytes for the remaining buckets. Identical runs are collapsed into a count, and buckets
   with too many distinct runs are rebucketed with a longer seed, so no task gets an oversized bucket.
3. Sort each task's buckets block by block using a difference cover (:mod:`suffix_sort`).
4. Join the tied suffixes back to their documents as spans, and remove those spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, expr, struct

from starloom.llm.batches import (
    Batches,
    to_bytes_list,
    to_byte_buffer,
    limit_batch_size,
    split_batches,
    explode_indices,
)
from starloom.llm.corpus import KEY_FIELD, row_key, text_or_empty
from starloom.llm.joins import (
    broadcast_or_skew_join,
    prefiltered_join,
    lookup,
    split_by_bitmap_filter,
    materialize_with_size,
)
from starloom.llm.suffix_runs import partition_suffixes
from starloom.llm.suffix_sort import SuffixSorter, is_tied
from starloom.operators.joins import skew_join
from starloom.operators.layout import get_shuffle_partitions
from starloom.operators.rows import select_as
from starloom.sources.scratch import materialize, release_materialized

RUN_POSITION_SCHEMA = (
    f"{KEY_FIELD}, start bigint, length bigint, bucket bigint, recurs boolean"
)
# In periodic text, one row represents several overlapping copies of a run; the last starts at ``start + stretch``.
RUN_SCHEMA = f"{KEY_FIELD}, start bigint, stretch bigint, bucket bigint, digest binary, bytes binary"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Target size of the block that a task sorts at a time. Buckets are never split across blocks.
BLOCK_BYTES = 1 << 18
# Each rebucketing pass lengthens the seed so that the number of candidate seeds per suffix drops by this factor.
SEED_GROWTH_FACTOR = 20


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_bucket_runs: int = 512
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for each row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs at another position, in the same document or any other. All occurrences are removed, and
    substrings never cross document boundaries. ``spans`` lists the removed (start, end) ranges and
    ``kept`` holds the remaining bytes. Spans are maximal and may end mid-character, so ``kept`` is binary.

    Null text is treated as empty. Duplicate rows count as duplicates of each other, and ids do not
    affect matching. ``max_bucket_runs`` only affects how the work is partitioned, not the result.
    """
    if min_bytes < 2:
        raise ValueError("A passage has at least two bytes")
    limit_batch_size(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    first_seed, *longer_seeds = _seed_lengths(min_bytes)
    materialized_dfs = [_find_candidate_runs(texts, min_bytes, first_seed)]

    finalized_dfs = []
    pending_df = materialized_dfs[0]
    for seed in longer_seeds:
        bucket_sizes = (
            pending_df.select("bucket", "digest").distinct().groupBy("bucket").count()
        )
        oversized_df, oversized_bytes = materialize_with_size(
            bucket_sizes.filter(col("count") > max_bucket_runs).select("bucket")
        )
        if not oversized_bytes:
            break
        finalized_dfs.append(
            broadcast_or_skew_join(
                pending_df, oversized_df, "bucket", "left_anti", oversized_bytes
            )
        )
        pending_df = broadcast_or_skew_join(
            pending_df, oversized_df, "bucket", "left_semi", oversized_bytes
        )
        pending_df = materialize(
            pending_df.mapInArrow(
                partial(_rebucket_runs, depth=min_bytes, seed=seed), RUN_SCHEMA
            )
        )
        materialized_dfs.append(pending_df)

    spans = materialize(
        _find_repeated_spans(
            reduce(DataFrame.unionByName, finalized_dfs, pending_df), min_bytes
        )
    )
    release_materialized(*materialized_dfs)
    candidate_df, unmatched_df = split_by_bitmap_filter(texts, spans)
    schema = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    unchanged_df = select_as(
        unmatched_df,
        "key.doc_id",
        n_bytes=F.length("text").cast("bigint"),
        spans=array().cast(SPANS_TYPE),
        kept="text",
    )
    return (
        candidate_df.join(spans, "key", "left")
        .mapInArrow(_remove_spans, schema)
        .unionByName(unchanged_df)
    )


def _seed_lengths(depth: int) -> Iterator[int]:
    """Yield increasing seed lengths up to ``depth``, at which point each bucket holds only equal suffixes."""
    seeds_per_suffix = depth - depth // 6
    while seeds_per_suffix > 1:
        yield depth - seeds_per_suffix + 1
        seeds_per_suffix //= SEED_GROWTH_FACTOR
    yield depth


def _find_candidate_runs(texts: DataFrame, depth: int, seed: int) -> DataFrame:
    """Materialize and return the runs of every bucket that may contain tied suffixes."""
    positions = materialize(
        texts.mapInArrow(partial(_locate, depth=depth, seed=seed), RUN_POSITION_SCHEMA)
    )
    occurrences = positions.groupBy("bucket").agg(
        F.sum(1 + col("recurs").cast("int")).alias("occurrences")
    )
    candidates = lookup(
        positions,
        occurrences.filter("occurrences > 1").select("bucket"),
        "bucket",
        "left_semi",
    )
    runs_by_key = materialize(
        candidates.groupBy("key").agg(
            collect_set(struct("start", "length", "bucket")).alias("runs")
        )
    )
    release_materialized(positions)
    runs = materialize(
        prefiltered_join(texts, runs_by_key).mapInArrow(_fetch_run_bytes, RUN_SCHEMA)
    )
    release_materialized(runs_by_key)
    return runs


def _find_repeated_spans(runs: DataFrame, depth: int) -> DataFrame:
    """Return the ``spans`` covered by tied suffixes for each ``key``. Spans may overlap."""
    tied_spans = materialize(
        runs.groupBy("bucket", "bytes")
        .agg(F.sum(1 + (col("stretch") > 0).cast("int")).alias("count"))
        .repartition(get_shuffle_partitions(runs.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_tied_spans, depth=depth), f"digest binary, spans {SPANS_TYPE}"
        )
    )
    matched_df = skew_join(
        runs.drop("bucket", "bytes"), tied_spans, "digest"
    ).withColumn("span", explode("spans"))
    span = expr(
        "struct(start + span.start AS start, start + stretch + span.end AS end)"
    )
    return matched_df.groupBy("key").agg(collect_set(span).alias("spans"))


def _locate(batches: Batches, depth: int, seed: int) -> Batches:
    for batch in split_batches(batches):
        row, *columns = partition_suffixes(*to_byte_buffer(batch["text"]), depth, seed)
        yield pa.record_batch(
            [batch["key"].take(row), *columns],
            ["key", "start", "length", "bucket", "recurs"],
        )


def _fetch_run_bytes(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        row, _ = explode_indices(batch["runs"].value_lengths().to_numpy())
        start, length, bucket = (
            column.to_numpy() for column in batch["runs"].flatten().flatten()
        )
        runs = _slice_bytes(data, offsets[row] + start, length)
        yield _build_run_batch(
            batch["key"].take(row), start, np.zeros_like(start), bucket, runs
        )


def _rebucket_runs(batches: Batches, depth: int, seed: int) -> Batches:
    for batch in split_batches(batches, "bytes", BLOCK_BYTES):
        data, offsets = to_byte_buffer(batch["bytes"])
        row, start, length, bucket, _ = partition_suffixes(data, offsets, depth, seed)
        index_ranges = {}
        for i, run_key in enumerate(
            zip(_slice_bytes(data, offsets[row] + start, length), row.tolist())
        ):
            index_ranges.setdefault(run_key, [i, i])[1] = i
        first, last = np.array(list(index_ranges.values())).T
        start = batch["start"].to_numpy()[row] + start
        runs = [run for run, _ in index_ranges]
        # Add the input row's stretch: it may already represent several copies, and each sub-run occurs in all of them.
        stretch = batch["stretch"].to_numpy()[row[first]] + start[last] - start[first]
        yield _build_run_batch(
            batch["key"].take(row[first]), start[first], stretch, bucket[first], runs
        )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]


def _build_run_batch(
    key: pa.Array,
    start: np.ndarray,
    stretch: np.ndarray,
    bucket: np.ndarray,
    runs: list[bytes],
) -> pa.RecordBatch:
    position_columns = {
        "key": key,
        "start": start,
        "stretch": stretch,
        "bucket": bucket,
    }
    return pa.record_batch(
        position_columns
        | {"digest": _hash_runs(runs), "bytes": pa.array(runs, pa.binary())}
    )


def _hash_runs(runs: list[bytes]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, runs), pa.binary())


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup input sorted by bucket into small batches without splitting any bucket."""
    carryover = []
    for batch in split_batches(batches, "bytes", BLOCK_BYTES):
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield batch.slice(0, last_bucket_start)
        carryover = [batch.slice(last_bucket_start)]
    yield from carryover


def _find_tied_spans(batches: Batches, depth: int) -> Batches:
    """Yield the spans covered by tied suffixes for each distinct run that has any, relative to the run's start."""
    for block in _rebatch_by_bucket(batches):
        data, offsets = to_byte_buffer(block["bytes"])
        run_idx, offset_in_run = explode_indices(np.diff(offsets) - depth + 1)
        suffixes = offsets[run_idx] + offset_in_run
        tied_mask = np.zeros(len(data), bool)
        tied_mask[suffixes] = block["count"].to_numpy()[run_idx] > 1
        for bucket, group_start_mask in SuffixSorter(data, depth).buckets(suffixes):
            tied_mask[bucket[is_tied(group_start_mask)]] = True

        tie_starts, tie_ends = (
            np.flatnonzero(np.diff(tied_mask, prepend=False)).reshape(-1, 2).T
        )
        span_rows = np.searchsorted(offsets, tie_starts, side="right") - 1
        bounds = [
            tie_starts - offsets[span_rows],
            tie_ends - offsets[span_rows] + depth - 1,
        ]
        unique_rows, list_starts = np.unique(span_rows, return_index=True)
        spans = pa.ListArray.from_arrays(
            [*list_starts, len(span_rows)],
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )
        yield pa.record_batch(
            {
                "digest": _hash_runs(to_bytes_list(block["bytes"].take(unique_rows))),
                "spans": spans,
            }
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = to_bytes_list(batch["text"])
        spans = [_merged(row_spans or []) for row_spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, SPANS_ARROW_TYPE),
                "kept": pa.array(map(_bytes_outside_spans, texts, spans), pa.binary()),
            }
        )


def _merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
