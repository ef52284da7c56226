"""Toxicity scoring with a weighted lexicon that can be extended to any language from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    split_part,
    sqrt,
    substring,
)

from starloom.llm.batches import (
    Batches,
    to_bytes_list,
    limit_batch_size,
    split_lowercase_words,
    split_batches,
    is_group_start,
    explode_indices,
)
from starloom.llm.corpus import KEY_FIELD, doc_id, row_key, text_or_empty
from starloom.llm.joins import (
    broadcast_or_skew_join,
    split_by_bitmap_filter,
    materialize_with_size,
)
from starloom.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from starloom.operators.joins import skew_join
from starloom.operators.rows import select_as, union_all
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Word prefixes of these lengths are also counted as stems, so weights generalize to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# Each distinct word matching an entry in a document counts as one use. Above roughly this value the count
# grows only logarithmically, so that a single long document cannot dominate an entry's weight.
USE_DAMPING_SCALE = 5
# Uses are summed as fixed-point integers (thousandths), so totals don't depend on aggregation order.
USE_FIXED_POINT_SCALE = 1000
# Minimum number of toxic documents that a learned entry must occur in, regardless of corpus size.
MIN_DOCUMENTS = 2
# Minimum normalized lift of a learned entry: (share of uses that are toxic - base rate) / (1 - base rate).
MIN_LIFT = 0.5
# Z-score for the Wilson lower bound, which down-weights entries with few observations.
WILSON_Z_SCORE = 2.0
# An entry's learned weight overrides its base weight once it occurs in this many labelled documents.
MIN_DOCUMENTS_TO_OVERRIDE = 20
# Sentinel entry counted for every document, which provides the corpus totals.
ALL_DOCUMENTS_ENTRY = ""
COUNT_COLUMNS = ("documents", "toxic", "uses", "toxic_uses")


@dataclass(frozen=True)
class LearnedLexicon:
    """A base lexicon (``given``) plus materialized ``learned`` entries, in ``parts`` partitions loaded one at a time."""

    given: Lexicon
    learned: DataFrame
    parts: int

    def part(self, partition_id: int) -> Lexicon:
        """Load one partition of the lexicon.

        Entries are hash-partitioned by prefix, so those that can match at the same word share a
        partition. Every partition includes all exceptions.
        """
        prefix = substring(split_part("entry", lit(" "), lit(2)), 1, min(STEM_LENGTHS))
        weights = {
            entry: weight
            for entry, weight in self.given.weights.items()
            if crc32(entry.split(" ")[1][: min(STEM_LENGTHS)].encode()) % self.parts
            == partition_id
        }
        for entry, learned_weight, is_override in self.learned.filter(
            F.crc32(prefix) % self.parts == partition_id
        ).collect():
            weights[entry] = (
                learned_weight
                if is_override
                else max(learned_weight, weights.get(entry, 0.0))
            )
        return Lexicon(
            {entry: weight for entry, weight in weights.items() if weight > 0},
            self.given.exceptions,
        )


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon | LearnedLexicon,
    words_per_hit: int = 500,
    midpoint: float = 1.0,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_words``, ``n_hits``, ``entries``, ``density`` and ``score``.

    ``entries`` lists the distinct normalized entries that matched. ``density`` is the total hit weight
    divided by ``1 + n_words / words_per_hit``, so longer texts tolerate more incidental hits. ``score``
    increases with density from 0 towards 1 and is 0.5 at ``midpoint``. It depends only on the text,
    and is 0 for null or empty text. Duplicate rows and rows with null ids are scored like any other.
    The input is scanned once per lexicon partition.
    """
    limit_batch_size(docs.sparkSession)
    if isinstance(lexicon, Lexicon):
        matched_df = _match_lexicon(docs, lexicon)
    else:
        matched_df = (
            _match_lexicon(docs, lexicon.part(0))
            if lexicon.parts == 1
            else _match_partitioned_lexicon(docs, lexicon)
        )
    density = col("weight") / (1 + col("n_words") / words_per_hit)
    score = density**2 / (density**2 + midpoint**2)
    return select_as(
        matched_df,
        "key.doc_id",
        "n_words",
        "n_hits",
        "entries",
        density=density,
        score=score,
    )


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def match_batches(batches: Batches) -> Batches:
        matcher = LexiconMatcher(lexicon)
        for batch in split_batches(batches):
            texts = _normalize_texts(batch["text"])
            hits = [matcher.hits(text) for text in texts]
            entries = [
                sorted({entry.strip() for _, entry in doc_hits}) for doc_hits in hits
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": pa.array(
                        [text.count(" ") - 1 for text in texts], pa.int64()
                    ),
                    "n_hits": pa.array(map(len, hits), pa.int64()),
                    "entries": pa.array(entries, pa.list_(pa.string())),
                    "weight": pa.array(
                        [sum(weight for weight, _ in doc_hits) for doc_hits in hits],
                        pa.float64(),
                    ),
                }
            )

    schema = f"{KEY_FIELD}, n_words bigint, n_hits bigint, entries array<string>, weight double"
    return docs.select(row_key(), text_or_empty()).mapInArrow(match_batches, schema)


def _match_partitioned_lexicon(docs: DataFrame, lexicon: LearnedLexicon) -> DataFrame:
    match_dfs = [
        materialize(_match_lexicon(docs, lexicon.part(partition_id)))
        for partition_id in range(lexicon.parts)
    ]
    entries = array_sort(flatten(collect_list("entries"))).alias("entries")
    sums = [F.sum(name).alias(name) for name in ("n_hits", "weight")]
    totals = materialize(
        union_all(df.distinct() for df in match_dfs).groupBy("key").agg(entries, *sums)
    )
    return skew_join(match_dfs[0].select("key", "n_words"), totals, "key")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon,
    part_entries: int = 500_000,
) -> Lexicon | LearnedLexicon:
    """Extend a lexicon with the words and stems that are predictive of ``labels.toxic`` being 1.

    All labelled documents are counted, and an entry must occur in at least ``MIN_DOCUMENTS`` toxic
    ones. Its weight, from 0 to 1, reflects the confidence that a document containing it is toxic.
    All qualifying entries are kept, in partitions of about ``part_entries``; partitioning does not
    affect scores. Null ids and null labels are ignored, and an id with conflicting labels is treated
    as toxic. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    limit_batch_size(docs.sparkSession)
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels, label_bytes = materialize_with_size(
        valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    )
    texts, _ = split_by_bitmap_filter(
        docs.select(doc_id(), text_or_empty()), doc_labels, "doc_id"
    )
    counts = (
        broadcast_or_skew_join(texts, doc_labels, "doc_id", "inner", label_bytes)
        .mapInArrow(
            _count_entries,
            ", ".join(["entry string", *[f"{name} bigint" for name in COUNT_COLUMNS]]),
        )
        .groupBy("entry")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    doc_count = col("documents")
    toxic_count = col("toxic")
    uses = col("uses") / USE_FIXED_POINT_SCALE
    toxic_uses = col("toxic_uses") / USE_FIXED_POINT_SCALE
    is_override = col("entry").isin(list(base_lexicon.weights)) & (
        doc_count >= MIN_DOCUMENTS_TO_OVERRIDE
    )
    counts, totals = materialize_with_metrics(
        counts.filter(
            (toxic_count >= MIN_DOCUMENTS)
            | is_override
            | (col("entry") == ALL_DOCUMENTS_ENTRY)
        ),
        documents=F.max(doc_count),
        toxic=F.max(toxic_count),
    )
    if not totals["toxic"] or totals["toxic"] == totals["documents"]:
        return base_lexicon

    base_rate = totals["toxic"] / totals["documents"]
    lift = (toxic_uses / uses - base_rate) / (1 - base_rate)
    weight = (
        greatest(
            (_wilson_lower_bound(toxic_uses, uses) - base_rate) / (1 - base_rate),
            lit(0.0),
        )
        ** 2
    )
    is_predictive = (toxic_count >= MIN_DOCUMENTS) & (lift >= MIN_LIFT)
    selected_df = select_as(
        counts.filter(is_predictive | is_override),
        "entry",
        weight=weight,
        overrules=is_override,
    )
    learned_df, metrics = materialize_with_metrics(selected_df)
    release_materialized(doc_labels, counts)
    return LearnedLexicon(base_lexicon, learned_df, metrics["rows"] // part_entries + 1)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = WILSON_Z_SCORE * sqrt(
        successes / trials * (trials - successes) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


def _normalize_texts(texts: pa.Array) -> list[str]:
    return [
        normalize_text(text.decode(errors="replace")) for text in to_bytes_list(texts)
    ]


def _count_entries(batches: Batches) -> Batches:
    """Yield per-batch partial aggregates of ``COUNT_COLUMNS`` for every word and stem."""
    for batch in split_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        n_rows = batch.num_rows
        yield pa.record_batch(
            [[ALL_DOCUMENTS_ENTRY], *[[n_rows], [int(is_toxic.sum())]] * 2],
            ["entry", *COUNT_COLUMNS],
        )
        words, offsets = split_lowercase_words(
            pa.array(_normalize_texts(batch["text"]), pa.string())
        )
        words, (rows, _) = words.dictionary_encode(), explode_indices(np.diff(offsets))
        pair_keys = np.sort(words.indices.to_numpy().astype(np.int64) * n_rows + rows)
        word_ids, rows = np.divmod(pair_keys[is_group_start(pair_keys)], n_rows)
        for forms in _generate_entry_forms(words.dictionary):
            entries = forms.dictionary_encode()
            codes = entries.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            pair_keys, uses = np.unique(
                (codes * n_rows + rows)[codes >= 0], return_counts=True
            )
            entry_ids, toxic_mask, uses = (
                pair_keys // n_rows,
                is_toxic[pair_keys % n_rows],
                _dampen_counts(uses),
            )
            counts = [
                np.bincount(entry_ids, weights).astype(np.int64)
                for weights in (None, toxic_mask, uses, toxic_mask * uses)
            ]
            yield pa.record_batch(
                [entries.dictionary, *counts], ["entry", *COUNT_COLUMNS]
            )


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(
        USE_FIXED_POINT_SCALE
        * np.arcsinh(counts / USE_DAMPING_SCALE)
        / np.arcsinh(1 / USE_DAMPING_SCALE)
    )


def _generate_entry_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word entries, then the stems of each length (null where the word is too short)."""
    padded_words = pc.binary_join_element_wise("", words, "", " ")
    yield padded_words
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(padded_words, 0, length + 1)
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
