"""Test text statistics against a Python reference, and robust covariance estimation against NumPy."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.corpus import read_corpus
from starloom.llm.quality import drop_low_quality, evaluate_quality
from starloom.llm.robust_distance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_mcd,
    reweight,
    add_noise_variance,
    with_squared_distance,
)
from tests.llm.corpora import (
    as_multiset,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)


def reference_quality_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def corpus():
    """Return clean documents with IDs below 1,000 and synthetic low-quality ones with IDs from 1,000 to 1,999."""
    rng = Random(7)
    low_quality_texts = [
        generate_text(rng, 100).upper(),
        *[
            generate_text(rng, 100).replace(" ", separator)
            for separator in (" | ", "### ")
        ],
    ]
    return [
        *[(i, generate_text(rng, rng.randint(60, 300))) for i in range(70)],
        *[
            (100 + i, generate_text(rng, 90).upper(), "en", "telegrams")
            for i in range(55)
        ],
        (200, generate_text(rng, 100), "en", "tiny source"),
        (201, generate_text(rng, 100), "tiny language", "web"),
        *enumerate(low_quality_texts, 1000),
        *[(1100 + i, low_quality_texts[1]) for i in range(200)],
        (1400, low_quality_texts[2], "tiny language", "web"),
        (1401, generate_text(rng, 100), "en", "telegrams"),
        *enumerate(
            [
                "a b",
                "a b c",
                "a a a a",
                "x y z\nx y z\n\n \n \nx y z\r\nq",
                "go on " * 40,
            ],
            1500,
        ),
        *edge_case_rows(),
    ]


def test_statistics_match_brute_force_and_outliers_depend_on_cohort(spark):
    rows = corpus()
    results = evaluate_quality(table(spark, rows)).collect()
    assert as_multiset((*row[:6], row.base_failed) for row in results) == as_multiset(
        (row[0], *reference_quality_stats(row[1])) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.doc_id not in range(1000, 2000))
        for row in results
    )
    assert all((row.distance is None) == row.base_failed for row in results)


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark, no_broadcasts):
    rows = corpus()
    clean_rows = [
        row
        for row in rows
        if not reference_quality_stats(row[1])[-1] and row[0] not in range(1000, 2000)
    ]
    assert as_multiset(drop_low_quality(table(spark, rows))) == as_multiset(
        table(spark, clean_rows)
    )


def test_text_with_mostly_duplicate_lines_is_outlier(spark):
    rng = Random(8)
    rows = [(i, generate_text(rng, rng.randint(60, 300))) for i in range(70)]
    # Synthetic data: four normal lines plus a repeated line, so 17, 29, 55, 75 and 90% of lines are duplicates.
    body = "\n".join(generate_text(rng, 25).replace("\n", " ") for _ in range(4))
    rows += [(1000 + copies, body + "\nbacel" * copies) for copies in (2, 3, 7, 16, 46)]
    results = evaluate_quality(table(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {1007, 1016, 1046}


def test_detects_multivariate_outlier_with_typical_individual_statistics(spark):
    rng = Random(10)

    def generate_mixed_text(uppercase_ratio, digit_ratio):
        """Generate 3,000 synthetic words with the given fractions of uppercase and numeric words."""
        words = generate_text(rng, 3000).split(" ")
        uppercase_end = int(uppercase_ratio * len(words))
        digits_start = len(words) - int(digit_ratio * len(words))
        numbers = [
            "".join(rng.choices("0123456789", k=len(word)))
            for word in words[digits_start:]
        ]
        return " ".join(
            [
                *map(str.upper, words[:uppercase_end]),
                *words[uppercase_end:digits_start],
                *numbers,
            ]
        )

    rows = [
        (i, generate_mixed_text(ratio, ratio))
        for i, ratio in enumerate(np.linspace(0.02, 0.45, 60))
    ]
    rows += [
        (1000, generate_mixed_text(0.1, 0.35)),
        (1001, generate_mixed_text(0.35, 0.1)),
    ]
    assert {
        row.doc_id
        for row in evaluate_quality(table(spark, rows)).collect()
        if not row.kept
    } == {1000, 1001}


def test_cohort_baseline_phases_in_with_cohort_size(spark):
    rng = Random(9)
    cohort_sizes = (1, 10, 19, 20, 21, 49, 50, 51)
    uppercase_texts = [generate_text(rng, 90).upper() for _ in range(max(cohort_sizes))]
    rows = [(i, generate_text(rng, 90)) for i in range(1000, 1500)]
    rows += [
        (None if i else size, uppercase_texts[i], "en", f"wire {size}")
        for size in cohort_sizes
        for i in range(size)
    ]
    quality_df = evaluate_quality(table(spark, rows)).filter("doc_id < 1000")
    distance_by_size = dict(quality_df.select("doc_id", "distance").collect())
    assert (
        distance_by_size[1]
        > distance_by_size[10]
        > distance_by_size[20]
        > 7
        > distance_by_size[50]
    )
    assert all(
        abs(distance_by_size[size] - distance_by_size[size + 1]) < 1
        for size in (19, 20, 49, 50)
    )


def test_filter_decisions_match_quality_labels(spark, tables_named):
    corpus_dir = tables_named("sf0.1")
    labeled_df = evaluate_quality(read_corpus(spark, corpus_dir)).join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    assert as_multiset(
        labeled_df.filter("NOT base_failed").select("quality", "kept")
    ).keys() == {(1, True), (0, False)}


def test_chi_square_matches_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_mcd_finds_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(9, 3)) @ rng.normal(size=(3, 3)), rng.normal(30, 9, (6, 3))]
    )
    points_df = spark.createDataFrame(
        pa.table({"cohort": [1] * 15, **{f"x{i}": points[:, i] for i in range(3)}})
    )
    consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 3), 5)

    def compute_covariance(subset):
        return consistency_factor * np.cov(
            np.array(subset).T, bias=True
        ) + 0.01 * np.eye(3)

    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(compute_covariance(subset)),
    )
    deviations = points - np.mean(best_subset, axis=0)
    expected = np.einsum(
        "ij,jk,ik->i",
        deviations,
        np.linalg.inv(compute_covariance(best_subset)),
        deviations,
    )
    distances_df = with_squared_distance(
        points_df.join(fit_mcd(points_df, [0.1] * 3, 0.6), "cohort"), 3
    )
    assert sorted(
        row.squared_distance for row in distances_df.collect()
    ) == pytest.approx(sorted(expected))


def test_reweighting_refits_on_inliers_and_noise_inflates_per_row_covariance(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(40, 2)), rng.normal(20, 1, (5, 2))])
    noise = rng.random(45)
    points_df = spark.createDataFrame(
        pa.table(
            {"cohort": [1] * 45, "x0": points[:, 0], "x1": points[:, 1], "own": noise}
        )
    )
    initial_fit_df = spark.sql(
        "SELECT 1L AS cohort, 0D AS m0, 0D AS m1, 1D AS l0_0, 0D AS l1_0, 1D AS l1_1"
    )
    inliers = points[(points**2).sum(axis=1) <= chi_square_quantile(0.975, 2)]
    consistency_factor = 0.975 / chi_square_cdf(chi_square_quantile(0.975, 2), 4)
    covariance = consistency_factor * np.cov(inliers.T, bias=True) + 0.01 * np.eye(2)
    expected = [
        deviation
        @ np.linalg.solve(covariance + np.diag([noise_variance, 0]), deviation)
        for deviation, noise_variance in zip(points - inliers.mean(axis=0), noise)
    ]
    inflated_df = add_noise_variance(
        points_df.join(reweight(points_df, initial_fit_df, [0.1] * 2), "cohort"),
        ["own", "0D"],
    )
    actual = with_squared_distance(inflated_df, 2).collect()
    assert sorted(row.squared_distance for row in actual) == pytest.approx(
        sorted(expected)
    )
