"""Executor-side operations on word shingles: MinHash signatures, bitmaps and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.batches import (
    Batches,
    to_bytes_list,
    split_lowercase_words,
    split_batches,
    mix_bits,
    is_group_start,
)

BITMAP_WORDS = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Each text is represented as its set of ``shingle_words``-word shingles, with ASCII letters lowercased;
    a shorter text is a single shingle. Two sets are near duplicates if their Jaccard similarity is at
    least ``threshold``. They become a candidate pair if their signatures match in any of ``bands`` bands
    of ``band_bins`` bins each. With the defaults, the false negative rate is about five pairs per million
    at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_bins: int = 6

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons at the boundary are exact."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def sign(self, batches: Batches) -> Batches:
        """Compute the shingle count, shingle set ``digest`` and LSH ``buckets`` for each (``key``, ``text``)."""
        hasher = OnePermutationHasher(self.bands * self.band_bins)
        for batch in split_batches(batches):
            shingle_sets = list(self.shingle_hashes(batch["text"]))
            signatures = np.stack(
                [hasher.signature(hashes) for hashes in shingle_sets]
            ).reshape(len(shingle_sets), self.bands, -1)
            buckets = np.arange(self.bands, dtype=np.uint64)
            for bin_values in signatures.transpose(2, 0, 1):
                buckets = mix_bits(buckets + bin_values)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _matrix_to_list_array(buckets),
                }
            )

    def add_bitmaps(self, batches: Batches) -> Batches:
        """Add a ``bitmap`` column in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        n_bits = 64 * BITMAP_WORDS
        for batch in split_batches(batches):
            shingle_sets = self.shingle_hashes(batch["text"])
            toggle_counts = (
                np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
                for hashes in shingle_sets
            )
            yield batch.append_column(
                "bitmap",
                _matrix_to_list_array(
                    np.stack([np.packbits(counts & 1) for counts in toggle_counts])
                ),
            )

    def list_shingles(self, batches: Batches) -> Batches:
        """Replace the ``text`` column with a ``shingles`` column of shingle hashes."""
        for batch in split_batches(batches):
            shingle_sets = [
                hashes.view(np.int64) for hashes in self.shingle_hashes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    def confirm(self, batches: Batches) -> Batches:
        """Keep the (``src``, ``dst``) pairs whose Jaccard similarity on unhashed shingles meets the threshold."""
        numerator, denominator = self.ratio
        cached_dst_text, dst_shingles = None, set()
        for batch in split_batches(batches, "src_text"):
            match_mask = []
            for src_text, dst_text in zip(
                to_bytes_list(batch["src_text"]), to_bytes_list(batch["dst_text"])
            ):
                if dst_text != cached_dst_text:
                    cached_dst_text = dst_text
                    dst_shingles = self._shingles(dst_text)
                src_shingles = self._shingles(src_text)
                overlap = len(src_shingles & dst_shingles)
                match_mask.append(
                    overlap * denominator
                    >= numerator * (len(src_shingles) + len(dst_shingles) - overlap)
                )
            yield batch.select(["src", "dst"]).filter(match_mask)

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
        words, offsets = split_lowercase_words(texts)
        words = words.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(words.dictionary)), np.uint64
        )
        # Zero-pad each text so that shingles don't span texts and a short text still forms one full shingle.
        pad_length = self.shingle_words - 1
        padded = np.insert(
            word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], pad_length), 0
        )
        shingles = padded[: len(padded) - pad_length]
        for shift in range(1, self.shingle_words):
            shingles = mix_bits(shingles) + padded[shift : shift + len(shingles)]
        shingles = mix_bits(shingles)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            padded_start = start + row * pad_length
            n_shingles = max(end - start - pad_length, min(end - start, 1))
            sorted_hashes = np.sort(shingles[padded_start : padded_start + n_shingles])
            yield sorted_hashes[is_group_start(sorted_hashes)]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )


class OnePermutationHasher:
    """One-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017).

    The range of a single hash function is split into equal-width bins, each of which keeps its minimum
    value. An empty bin probes the others in its own random order, which is the same for every text,
    and copies the value of the first non-empty bin.
    """

    def __init__(self, n_bins: int) -> None:
        self._lower_ends = np.array(
            [(i << 64) // n_bins for i in range(n_bins)], np.uint64
        )
        # _turns[i, j] is the position of bin j in the probe order of bin i.
        random_keys = mix_bits(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)
        self._turns = random_keys.argsort(axis=1).astype(np.uint16)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return one value per bin, or all zeros for empty input. ``hashes`` must be sorted ascending."""
        if not len(hashes):
            return np.zeros_like(self._lower_ends)
        min_indices = np.searchsorted(hashes, self._lower_ends)
        is_empty = min_indices == np.append(min_indices[1:], len(hashes))
        nonempty_bins = np.flatnonzero(~is_empty)
        min_indices[is_empty] = min_indices[
            nonempty_bins[
                self._turns[is_empty].take(nonempty_bins, axis=1).argmin(axis=1)
            ]
        ]
        return hashes[min_indices]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, reinterpreting each row's bytes as 64-bit integers."""
    values = np.ascontiguousarray(matrix).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )
