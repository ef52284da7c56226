"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space", 2007).

A difference cover is a set of residues such that, for any two positions, a small common shift puts
both of their residues in the set. The suffixes at the covered positions (the sample) are ranked once.
All other suffixes are then sorted by prefix one bucket at a time, and a tie of any length is resolved
with two rank lookups. Working memory is limited to the sample and one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from starloom.llm.batches import is_group_start

MAX_PERIOD = 64
SUFFIXES_PER_BUCKET = 1 << 13


def difference_cover(period: int) -> np.ndarray:
    """Return about ``sqrt(2 * period)`` residues whose pairwise differences cover all residues modulo ``period``."""
    step = math.isqrt(period // 2) + 1
    return np.unique(
        np.array([*range(step), *range(2 * step - 1, period // 2 + step, step)])
        % period
    )


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes.

    ``depth`` must be at least 2, and every suffix must be at least ``depth`` bytes long.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        period = self._period = min(MAX_PERIOD, depth // 2)
        self._text = np.concatenate([text, np.zeros(3 * period, np.uint8)])
        # Sample ranks cover as many full periods as fit in the depth after any shift; the tail is compared directly.
        self._ranked_bytes = (depth // period - 1) * period
        self._heads, self._tails = self._strings(period), self._strings(
            depth - self._ranked_bytes
        )

        cover = difference_cover(period)
        is_covered = np.isin(
            (np.arange(period)[:, None] + np.arange(period)) % period, cover
        )
        self._shifts = (is_covered[:, None, :] & is_covered[None, :, :]).argmax(axis=2)
        self._columns = np.searchsorted(cover, np.arange(period))
        self._ranks = self._rank_sample(
            np.arange(0, len(text), period)[:, None] + cover
        )

    def buckets(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array bucket by bucket, each with a mask of suffixes that differ from their predecessor."""
        bucket_keys = (
            self._text[suffixes].astype(np.uint16) << 8 | self._text[suffixes + 1]
        )
        order = np.argsort(bucket_keys, kind="stable")
        bucket_keys = bucket_keys[order]
        split_points = np.unique(
            np.searchsorted(bucket_keys, bucket_keys[::SUFFIXES_PER_BUCKET])
        )
        for bucket in np.split(suffixes[order], split_points[1:]):
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield self._resolve_ties(bucket[order], is_group_start(prefixes[order]))

    def _strings(self, width: int) -> np.ndarray:
        """Return a sliding-window view of the ``width`` bytes starting at each position."""
        return np.ndarray(
            len(self._text) - width + 1, f"S{width}", self._text, strides=(1,)
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample (one row per period) by prefix doubling. Equal prefixes get equal ranks."""
        ranks = np.unique(self._heads[sample], return_inverse=True)[1].reshape(
            sample.shape
        )
        ranked_periods = 1
        target_periods = self._ranked_bytes // self._period
        while ranked_periods < target_periods:
            step = min(ranked_periods, target_periods - ranked_periods)
            rank_pairs = ranks * ranks.size + np.roll(ranks, -step, axis=0)
            ranks = np.unique(rank_pairs, return_inverse=True)[1].reshape(sample.shape)
            ranked_periods += step
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        row, residue = np.divmod(positions, self._period)
        return self._ranks[row, self._columns[residue]]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``period`` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = self._shifts[left % self._period, right % self._period]
        comparison = np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))
        tied_idx = np.flatnonzero((comparison == 0) & (left != right))
        left_tails, right_tails = (
            self._tails[positions[tied_idx] + self._ranked_bytes]
            for positions in (left, right)
        )
        comparison[tied_idx] = (left_tails > right_tails).astype(np.int64) - (
            left_tails < right_tails
        )
        return comparison

    def _resolve_ties(
        self, suffixes: np.ndarray, group_start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort all groups of tied suffixes at once with a vectorized three-way quicksort."""
        tied_idx = np.flatnonzero(is_tied(group_start_mask))
        while len(tied_idx):
            starts = np.flatnonzero(group_start_mask[tied_idx])
            sizes = np.diff(starts, append=len(tied_idx))
            tied_suffixes = suffixes[tied_idx]
            comparison = self._compare(
                tied_suffixes, np.repeat(tied_suffixes[starts + sizes // 2], sizes)
            )
            partition_keys = 3 * np.repeat(starts, sizes) + comparison
            order = np.argsort(partition_keys, kind="stable")
            suffixes[tied_idx], group_start_mask[tied_idx] = tied_suffixes[
                order
            ], is_group_start(partition_keys[order])
            tied_idx = tied_idx[
                (comparison[order] != 0) & is_tied(group_start_mask[tied_idx])
            ]
        return suffixes, group_start_mask


def is_tied(group_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of items equal to a neighbour, given a mask of items that differ from their predecessor."""
    return ~(group_start_mask & np.roll(group_start_mask, -1))
