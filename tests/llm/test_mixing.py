"""Test source targets against iterative budget reallocation, and sampling against its inclusion probabilities."""

from collections import Counter
from random import Random

import pytest

from starloom.llm.mixing import RANDOM_BITS, MixtureConfig, count_copies, mix_sources
from tests.llm.corpora import (
    as_multiset,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

CYCLIC_MIXTURE = MixtureConfig((3, 1, 2), budget=1.5)


def corpus():
    rng = Random(6)
    sources = (
        ["web"] * 300
        + ["Books"] * 10
        + ["code"] * 80
        + ["é"] * 60
        + ["news"] * 40
        + [None] * 50
    )
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 90)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (800, "", "en", "silent"), *edge_case_rows(2000)]


def reference_budget_allocation(sizes, weights, budget):
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(2 * sizes[source] for source in capped)) / (
            sum(map(weights.get, uncapped)) or 1
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else budget_per_weight * weights[source]
            )
            for source in sizes
        }
        over_cap = {
            source for source in uncapped if targets[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize(
    "mixture",
    [
        CYCLIC_MIXTURE,
        MixtureConfig({"web": 1, "code": 4, None: 1}, 0.6),
        MixtureConfig((1,), 3.0),
    ],
)
def test_sources_meet_reallocated_targets(spark, mixture):
    rows, sizes = corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(mixture.weights, dict):
        weights = {source: mixture.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = dict(zip(sorted_sources, mixture.weights * len(sorted_sources)))

    copy_counts = count_copies(table(spark, rows), mixture).collect()
    assert as_multiset((row.doc_id, row.size) for row in copy_counts) == as_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in reference_budget_allocation(
        sizes, weights, mixture.budget * sizes.total()
    ).items():
        source_rows = [row for row in copy_counts if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_mixed_rows_match_copy_counts_regardless_of_partitioning(spark, no_broadcasts):
    docs = table(spark, corpus())
    mixed_df = mix_sources(docs.repartition(5), CYCLIC_MIXTURE)
    assert mixed_df.dtypes == docs.dtypes
    expected = as_multiset(
        [row.doc_id]
        for row in count_copies(docs, CYCLIC_MIXTURE).collect()
        for _ in range(row.copies)
    )
    assert as_multiset(mixed_df.select("doc_id")) == expected


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    # The longest documents' inclusion probability is capped at 1, so the others split the remaining budget.
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('w ', array(1, 4, 100)[id % 3]) AS text", "'s' source"
    )
    copy_counts_df = count_copies(
        docs, MixtureConfig((1,), budget=(0.3 + 4 * 0.6 + 100) / 105)
    )
    sampling_rates = dict(copy_counts_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == {
        1: pytest.approx(0.3, abs=0.03),
        4: pytest.approx(0.6, abs=0.03),
        100: 1.0,
    }


def test_sample_is_prefix_of_pareto_ranking(spark):
    rng = Random(11)
    docs = table(
        spark,
        [
            (doc_id, generate_text(rng, rng.choice([1, 3, 10, 40, 400])))
            for doc_id in range(200)
        ],
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64(5, doc_id, text), {64 - RANDOM_BITS}) + 0.5D) / {1 << RANDOM_BITS}"
    rows = [
        (doc_id, len(split_words(text)), uniform)
        for doc_id, text, uniform in docs.selectExpr(
            "doc_id", "text", uniform_expr
        ).collect()
    ]
    target_size = 0.93 * sum(size for _, size, _ in rows)
    low = 0.0
    high = 1.0
    while high - low > 1e-14:
        scale = (low + high) / 2
        below_target = (
            sum(size * min(1, scale * size**0.5) for _, size, _ in rows) < target_size
        )
        low, high = (scale, high) if below_target else (low, scale)

    def pareto_key(row):
        _, size, uniform = row
        inclusion_prob = min(1, scale * size**0.5)
        return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

    expected, cumulative_size = {}, 0
    for doc_id, size, _ in sorted(rows, key=pareto_key):
        expected[doc_id] = 1 + (cumulative_size + size / 2 <= target_size)
        cumulative_size += size
    copy_counts_df = count_copies(docs, MixtureConfig((1,), budget=1.93, seed=5))
    assert dict(copy_counts_df.select("doc_id", "copies").collect()) == expected


def test_thousands_of_sources_meet_targets_across_partitions(spark, many_partitions):
    sizes = {f"host{i:04}": 4 * (1 + i % 17) for i in range(3000)}
    text_expr = "repeat('w ', int(1 + id % 3000 % 17)) AS text"
    source_expr = "format_string('host%04d', id % 3000) AS source"
    copy_counts = count_copies(
        spark.range(12_000).selectExpr("id AS doc_id", text_expr, source_expr),
        CYCLIC_MIXTURE,
    ).collect()
    targets = reference_budget_allocation(
        sizes,
        dict(zip(sizes, CYCLIC_MIXTURE.weights * 1000)),
        1.5 * sum(sizes.values()),
    )
    sampled_sizes = Counter()
    for row in copy_counts:
        sampled_sizes[row.source] += row.size * row.copies
    assert {row.source: row.target for row in copy_counts} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= sizes[source] / 8
        for source in sizes
    )
