"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starloom.llm import near_dedup
from starloom.llm.minhash import OnePermutationHasher, MinHashConfig
from starloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    as_multiset,
    edited,
    ascii_lower,
    lowest,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)


def corpus():
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(60)]
    cluster_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 200)]
    texts += [edited(rng, cluster_text, rng.randint(0, 11)) for _ in range(300)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(40)
    ]
    for _ in range(12):
        edit_chain.append(edited(rng, edit_chain[-1], 3))
    texts += [
        *edit_chain,
        "a b c d e",
        "A  B\nc d e f",
        "p q r s",
        "p q r s t",
        "x",
        "X",
        "x x",
        "x x x",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(3000)]


def reference_near_duplicates(rows, shingle_size):
    """Return each row's shingle set and the row indices of each connected component."""
    word_lists = [split_words(ascii_lower(row[1])) for row in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            labels[a] != labels[b]
            and overlap
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    components = defaultdict(list)
    for i, label in enumerate(labels):
        components[label].append(i)
    return shingles, list(components.values())


def test_components_match_brute_force(spark, any_size):
    rows = corpus()
    shingles, components = reference_near_duplicates(rows, 2)
    expected = [
        (rows[i][0], len(shingles[i]), min_id, rows[i][0] == min_id)
        for members in components
        for min_id in [lowest(rows[i][0] for i in members)]
        for i in members
    ]
    assert as_multiset(
        near_duplicate_groups(table(spark, rows), MinHashConfig(shingle_words=2))
    ) == as_multiset(expected)


def test_keeps_one_unmodified_row_per_component_with_five_word_shingles(spark):
    rows = corpus()
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_multiset(deduplicated_df) <= as_multiset(docs)
    expected_ids = (
        [lowest(rows[i][0] for i in members)]
        for members in reference_near_duplicates(rows, 5)[1]
    )
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(expected_ids)


def test_shared_boilerplate_causes_no_quadratic_comparisons_or_missed_duplicates(
    spark, monkeypatch, record_property
):
    rng = Random(7)
    comparison_counts = []
    original_further_stars = near_dedup._further_stars

    def further_stars_spy(unresolved_df, *args):
        comparison_counts.append(
            unresolved_df.selectExpr("coalesce(sum(stars), 0)").first()[0]
        )
        return original_further_stars(unresolved_df, *args)

    monkeypatch.setattr(near_dedup, "_further_stars", further_stars_spy)
    boilerplate = generate_text(rng, 1500)
    for num_docs in (400, 800):
        texts = [f"{boilerplate} {generate_text(rng, 400)}" for _ in range(num_docs)]
        rows = list(enumerate(texts + [edited(rng, text, 95) for text in texts[:5]]))
        dropped_df = near_duplicate_groups(
            table(spark, rows), MinHashConfig(shingle_words=2)
        ).filter("NOT kept")
        assert as_multiset(dropped_df.select("doc_id", "component_id")) == as_multiset(
            (num_docs + i, i) for i in range(5)
        )
    record_property("compared", comparison_counts)
    assert comparison_counts[1] <= 800 * 20


@pytest.mark.parametrize("union", [10, 100, 5000])
def test_signature_match_rate_estimates_jaccard_similarity(union):
    rng = np.random.default_rng(union)
    hasher = OnePermutationHasher(240)
    match_rates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        left = np.sort(hashes[union // 10 :])
        right = np.sort(hashes[: -union // 10])
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) < 0.04
