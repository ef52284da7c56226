"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict
from random import Random

import duckdb
import pytest

from starloom.llm.exact_dedup import (
    _split_duplicate_candidates,
    drop_exact_duplicates,
    exact_duplicate_groups,
    text_digest,
)
from starloom.llm.expected_sql import EXACT_DUPLICATE_GROUPS
from starloom.llm.queries import exact_duplicate_report
from tests.llm.corpora import as_multiset, lowest, edge_case_rows, generate_text, table


def corpus():
    rng = Random(1)
    # Include group sizes near the points where a 4-bit counter overflows.
    texts = [
        text
        for group_size in (1,) * 200 + (2, 3, 15, 16, 17, 32, 256)
        for text in [generate_text(rng, 8)] * group_size
    ]
    texts += ["a b", "a \t\n b", "a\nb", " a b", "A b"]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return groups


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_groups_match_reference_even_with_saturated_filter(
    spark, any_size, filter_words
):
    rows = corpus()
    expected = [
        (doc_id, lowest(ids), len(ids), doc_id == lowest(ids), digest)
        for digest, ids in reference_duplicate_groups(rows).items()
        for doc_id in ids
    ]
    assert as_multiset(
        exact_duplicate_groups(table(spark, rows), filter_words)
    ) == as_multiset(expected)


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs = table(spark, corpus())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert as_multiset(deduplicated) <= as_multiset(docs)
    assert as_multiset(deduplicated.select("doc_id")) == as_multiset(
        [lowest(ids)] for ids in reference_duplicate_groups(corpus()).values()
    )


def test_nearly_all_unique_rows_skip_the_shuffle(spark):
    hashed = (
        spark.range(20_000)
        .selectExpr("string(id % 19900) AS text")
        .select(text_digest())
    )
    candidates, unique = _split_duplicate_candidates(hashed, 20_000, 1 << 22)
    assert 200 <= candidates.count() < 260
    assert (
        "hashpartitioning" not in unique._jdf.queryExecution().executedPlan().toString()
    )


def test_report_matches_sql(spark, tables_named):
    input_dir = tables_named("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    assert as_multiset(exact_duplicate_report(spark, input_dir)) == as_multiset(
        connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    )
