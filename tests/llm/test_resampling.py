"""Test importance resampling against a Python reference, and radix sort against a stable comparison sort."""

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starloom.llm import queries
from starloom.llm.radix_sort import descending_key, radix_rank
from starloom.llm.resampling import (
    HashedNgramFeatures,
    select_sampled_documents,
    rank_by_importance,
)
from tests.llm.corpora import (
    as_multiset,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
)

RESULT_COLUMNS = ["key.doc_id", "n_features", "weight", "score", "rank"]


def reference_ranking(rows, target_texts, sample_percent, features, seed):
    def extract_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = extract_words(text)
        ngram_sizes = range(1, features.longest + 1)
        ngrams = (
            " ".join(words[i : i + n])
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
        )
        return [crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text, *_ in rows for bucket in hash_ngrams(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    scored_rows = []
    for doc_id, text, *_ in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        random_bits = int(
            sha256(
                (f"{seed}" if doc_id is None else f"{seed}:{doc_id}").encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((random_bits + 0.5) / 4294967296))
        )
        sort_key = len(extract_words(text)) < 20, -score, doc_id is None, doc_id or 0
        scored_rows.append((*sort_key, doc_id, len(ratios), weight, score))
    sample_size = sample_percent * sum(not row[0] for row in scored_rows) // 100
    return [
        (*row[4:], rank if rank <= sample_size else None)
        for rank, row in enumerate(sorted(scored_rows), start=1)
    ]


def test_radix_rank_matches_stable_sort_with_nulls_ties_and_extreme_keys(
    spark, many_partitions
):
    rng = Random(5)
    first_key_values = [None, -3, 0, 0, 0, 900]
    second_key_values = [None, -(2**63), 2**63 - 1, -1, 0, 2**40, 2**40 + 1]
    rows = [
        (position, rng.choice(first_key_values), rng.choice(second_key_values))
        for position in range(500)
    ]
    input_df = spark.createDataFrame(rows, "position bigint, digit int, row bigint")
    ranked_df = radix_rank(
        input_df, [descending_key(col("digit")), col("row")], "rank", digit_bits=20
    )
    rows.sort(
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or 0)
    )
    assert as_multiset(ranked_df) == as_multiset(
        (*row, rank) for rank, row in enumerate(rows, start=1)
    )


def test_weights_and_sample_match_reference_on_edge_cases(spark, no_broadcasts):
    rng = Random(6)
    features = HashedNgramFeatures(longest=3, buckets=97)
    rows = [
        *edge_case_rows(),
        *[(n, generate_text(rng, 18 + n).title()) for n in range(40)],
    ]
    rows = [
        (doc_id and doc_id % 10_000, *other_fields) for doc_id, *other_fields in rows
    ]
    target_texts = [None, "", generate_text(rng, 200)]
    docs = table(spark, rows)
    ranking_df = rank_by_importance(
        docs, table(spark, list(enumerate(target_texts))), 0.9, features, seed=7
    )
    expected = reference_ranking(rows, target_texts, 90, features, seed=7)
    assert as_multiset(ranking_df.select(RESULT_COLUMNS)) == as_multiset(expected)
    sampled_df = select_sampled_documents(docs, ranking_df)
    assert sampled_df.columns == docs.columns
    assert as_multiset(sampled_df.select("doc_id")) == as_multiset(
        row[:1] for row in expected if row[-1]
    )


def test_handles_empty_tables_and_rejects_fraction_above_one(spark):
    empty_df = table(spark, [])
    assert (
        rank_by_importance(empty_df, empty_df, 0.5).select(RESULT_COLUMNS).collect()
        == []
    )
    with pytest.raises(ValueError, match="share"):
        rank_by_importance(empty_df, empty_df, 1.5)


def test_report_samples_ten_percent_of_documents(spark, tables_named):
    corpus_dir = tables_named("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
    target_texts = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_ranking(
        rows,
        target_texts,
        10,
        HashedNgramFeatures(longest=1, buckets=10_000),
        seed=2024,
    )
    assert as_multiset(queries.resampling_report(spark, corpus_dir)) == as_multiset(
        expected
    )
