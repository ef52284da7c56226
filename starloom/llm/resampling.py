"""Sample documents that resemble a target corpus, using importance resampling on hashed word n-grams.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both
corpora are hashed into a fixed number of buckets, so the model is one small array and texts are
scored without a shuffle. Only IDs and scores are ranked, using :mod:`radix_sort`. Logarithms are
stored as fixed-point integers (thousandths), which makes sums and ranks independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from starloom.llm.batches import (
    Batches,
    to_bytes_list,
    to_binary_array,
    to_byte_buffer,
    limit_batch_size,
    split_lowercase_words,
    split_batches,
)
from starloom.llm.corpus import KEY_FIELD, row_key, text_or_empty
from starloom.llm.joins import split_by_bitmap_filter
from starloom.llm.radix_sort import descending_key, radix_rank
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize_with_metrics

SCALE = 1000
# Lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``longest``, joined with spaces and hashed into ``buckets`` with CRC-32.

    Words consist of ASCII letters, ASCII digits and any non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""
        limit_batch_size(docs.sparkSession)
        partial_counts = docs.select(text_or_empty()).mapInArrow(
            self._tally, "bucket bigint, count bigint"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
        return np.array(
            [totals.get(bucket, 0) for bucket in range(self.buckets)], np.int64
        )

    def weigh(self, docs: DataFrame, gains: np.ndarray) -> DataFrame:
        """Return ``key``, ``n_words``, ``n_features`` and ``weight`` for each row.

        ``gains`` holds the log ratio of each bucket. The weight is its mean over the row's n-grams, rounded down.
        """
        limit_batch_size(docs.sparkSession)
        schema = f"{KEY_FIELD}, n_words bigint, n_features bigint, weight bigint"
        return docs.select(row_key(), text_or_empty()).mapInArrow(
            partial(self._weigh, gains=gains), schema
        )

    def _tally(self, batches: Batches) -> Batches:
        counts = np.zeros(self.buckets, np.int64)
        for batch in split_batches(batches):
            for buckets, _ in self._hashed(batch["text"]):
                counts += np.bincount(buckets, minlength=self.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    def _weigh(self, batches: Batches, gains: np.ndarray) -> Batches:
        for batch in split_batches(batches):
            counts, total = [], 0
            for buckets, offsets in self._hashed(batch["text"]):
                counts.append(np.diff(offsets))
                total += np.diff(np.append(0, gains[buckets].cumsum())[offsets])
            columns = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": total // np.maximum(sum(counts), 1),
            }
            yield pa.record_batch({"key": batch["key"], **columns})

    def _hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices of all n-grams and the per-text offsets, for each n starting at 1."""
        data, text_offsets = to_byte_buffer(texts)
        normalized = np.frombuffer(data.tobytes().translate(WORD_BYTE_TABLE), np.uint8)
        words, offsets = split_lowercase_words(
            to_binary_array(normalized, text_offsets).view(pa.string())
        )
        yield self._buckets(words), offsets
        for n in range(2, self.longest + 1):
            starts = np.flatnonzero(
                np.arange(len(words)) + n <= np.repeat(offsets[1:], np.diff(offsets))
            )
            ngrams = pc.binary_join_element_wise(
                *[words.take(starts + i) for i in range(n)], " "
            )
            yield self._buckets(ngrams), np.searchsorted(starts, offsets)

    def _buckets(self, features: pa.Array) -> np.ndarray:
        encoded = features.dictionary_encode()
        hashes = np.fromiter(map(crc32, to_bytes_list(encoded.dictionary)), np.int64)
        return (hashes % self.buckets)[encoded.indices.to_numpy()]


def compute_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source probability, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(seed: int, ids: Column) -> Column:
    """Return fixed-point standard Gumbel noise that depends only on the seed and the ID."""
    hash_prefix = substring(sha2(concat_ws(":", lit(seed), ids), 256), 1, 8)
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless sampled) per row.

    The score is the weight plus Gumbel noise, so taking the top scores samples without replacement.
    The sample size is ``fraction`` of the rows with at least ``min_words`` words, rounded down. Ties
    are broken by ascending ID, nulls last. Duplicate rows have equal scores but distinct ranks. A
    null or empty text has weight 0. ``target`` only needs a ``text`` column; an empty target is
    treated as a uniform distribution over the buckets.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to draw must lie between 0 and 1")
    weighted = features.weigh(
        docs, compute_log_ratios(features.count(docs), features.count(target))
    )
    ids = col("key.doc_id")
    is_eligible = col("n_words") >= min_words
    scored = weighted.withColumn("score", col("weight") + gumbel_noise(seed, ids))
    scored, metrics = materialize_with_metrics(scored, eligible=count_if(is_eligible))
    is_sampled = col("rank") <= math.floor(
        Fraction(str(fraction)) * metrics["eligible"]
    )
    ranked = radix_rank(
        scored.filter(is_eligible), [descending_key(col("score")), ids], "rank"
    )
    ranked = ranked.withColumn("rank", when(is_sampled, col("rank")))
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def select_sampled_documents(docs: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`rank_by_importance`. Most other texts are not shuffled."""
    sampled_keys = ranking.dropna(subset="rank").select("key")
    candidates, _ = split_by_bitmap_filter(
        docs.select(row_key(), struct("*").alias("row")), sampled_keys
    )
    return skew_join(sampled_keys, candidates.dropDuplicates(["key"]), "key").select(
        "row.*"
    )
