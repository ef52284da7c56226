"""Partition suffixes into buckets that tasks can sort independently.

The bucket key of a suffix is its minimizer: the minimum hash over all ``seed``-byte windows in its
first ``depth`` bytes. Suffixes with the same ``depth``-byte prefix therefore share a bucket. Adjacent
suffixes in a text usually do too, so they are shuffled as one run of bytes instead of one string each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.batches import mix_bits, is_group_start, explode_indices

# Number of suffixes processed at a time, chosen to keep the working arrays in the CPU cache.
CHUNK_SIZE = 1 << 15


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that share a ``bucket``.

    ``start`` and ``length`` give each run's byte range within the text at index ``row``. If ``recurs``
    is false, the minimizer occurs only once in the run, so all of its suffixes are distinct.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bucket: np.ndarray
    recurs: np.ndarray


def partition_suffixes(
    data: np.ndarray, offsets: np.ndarray, depth: int, seed: int
) -> SuffixRuns:
    """Bucket every suffix with at least ``depth`` bytes left in its text, in runs of at most ``depth`` suffixes."""
    chunks = list(_chunk_runs(data, offsets, depth, seed)) or [
        (*[np.zeros(0, np.int64)] * 3, np.zeros(0, bool))
    ]
    starts, counts, bucket, recurs = map(np.concatenate, zip(*chunks))
    row = np.searchsorted(offsets, starts, side="right") - 1
    counts[starts + depth > offsets[row + 1]] = 0
    run_idx, split_idx = explode_indices(-(-counts // depth))
    n_suffixes = np.minimum(counts[run_idx] - split_idx * depth, depth)
    return SuffixRuns(
        row[run_idx],
        (starts - offsets[row])[run_idx] + split_idx * depth,
        n_suffixes + depth - 1,
        bucket[run_idx],
        recurs[run_idx],
    )


def _chunk_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, seed: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start position, suffix count, bucket and ``recurs`` flag of the runs in each chunk.

    Runs are also split where each text's range of valid suffixes starts and ends.
    """
    seeds_per_suffix = depth - seed + 1
    boundaries = np.union1d(offsets, offsets - depth + 1)
    for chunk_start in range(0, len(data) - depth + 1, CHUNK_SIZE):
        hashes = mix_bits(
            _sliding_reduce(
                _combine_hashes,
                data[chunk_start : chunk_start + CHUNK_SIZE + depth - 1].astype(
                    np.uint64
                )
                + 1,
                seed,
            )
        )
        min_hashes = _sliding_reduce(np.minimum, hashes, seeds_per_suffix)
        is_run_start = is_group_start(min_hashes)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(min_hashes)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)

        is_minimizer = hashes == _sliding_reduce(
            np.maximum, np.pad(min_hashes, seeds_per_suffix - 1), seeds_per_suffix
        )
        minimizers, occurrences = np.unique(hashes[is_minimizer], return_counts=True)
        recurs = occurrences[np.searchsorted(minimizers, min_hashes[run_starts])] > 1
        yield chunk_start + run_starts, np.diff(
            run_starts, append=len(min_hashes)
        ), min_hashes[run_starts].view(np.int64), recurs


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left * 0x9E3779B97F4A7C15
    return (left ^ (left >> 29)) + right


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < window_size:
        step = min(covered_width, window_size - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values
