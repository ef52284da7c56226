"""Test suffix sorting against sorted slices, and substring deduplication against brute-force counting."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest

from starloom.llm.batches import lengths_to_offsets
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_runs import partition_suffixes
from starloom.llm.suffix_sort import SuffixSorter, difference_cover
from tests.llm.corpora import as_multiset, edited, edge_case_rows, generate_text, table


def test_difference_cover_generates_all_residues():
    for period in range(1, 65):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("depth", [2, 3, 7, 50, 129, 400])
def test_suffix_array_matches_sorted_slices(depth):
    rng = Random(depth)
    fragments = [
        bytes(rng.choices(b"\x00a\x80\xff ", k=rng.randint(1, 300))) for _ in range(8)
    ] + [b"ab" * 300]
    text = b"".join(rng.choices(fragments, k=120))
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
            np.arange(len(text) - depth + 1)
        )
    )
    suffix_array, differs_from_previous = map(np.concatenate, zip(*buckets))
    substrings = [text[start : start + depth] for start in suffix_array]
    assert len(buckets) > 1
    assert sorted(suffix_array) == list(range(len(text) - depth + 1))
    assert substrings == sorted(substrings)
    assert differs_from_previous.tolist() == [
        current != previous
        for previous, current in zip([None, *substrings], substrings)
    ]


@pytest.mark.parametrize("seed", [1, 6, 29, 30])
def test_runs_cover_every_suffix_once_and_equal_substrings_share_a_bucket(seed):
    rng = Random(seed)
    texts = [
        b"",
        b"short",
        b"ab" * 200,
        *[generate_text(rng, 40).encode()] * 2,
        generate_text(rng, 7000).encode(),
        b"x" * 30,
    ]
    runs = partition_suffixes(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([*map(len, texts)]),
        30,
        seed,
    )
    positions = []
    buckets_by_substring = defaultdict(set)
    for row, start, length, bucket, may_repeat in zip(*runs):
        offsets = range(start, start + length - 29)
        positions += [(row, offset) for offset in offsets]
        assert may_repeat or len(
            {texts[row][offset : offset + 30] for offset in offsets}
        ) == len(offsets)
        for offset in offsets:
            buckets_by_substring[texts[row][offset : offset + 30]].add(bucket)
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 29)
    ]
    assert all(len(buckets) == 1 for buckets in buckets_by_substring.values())


def brute_force_dedup(rows, depth):
    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        text[offset : offset + depth]
        for text in texts
        for offset in range(len(text) - depth + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - depth + 1):
            if substring_counts[text[offset : offset + depth]] > 1:
                removed_mask[offset : offset + depth] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield row[0], len(text), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained_bytes


def removed(spark, rows, *dedup_args):
    results = remove_repeated_passages(table(spark, rows), *dedup_args).collect()
    return as_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in results
    )


def corpus():
    rng = Random(5)
    passage = generate_text(rng, 100)
    line = generate_text(rng, 25)
    long_text = generate_text(rng, 600)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 500)
    )
    texts = [
        f"{generate_text(rng, 70)}{shared}{generate_text(rng, 70)}"
        for shared in [passage] * 25 + [line] * 25
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        long_text,
        edited(rng, long_text, 4),
        generate_text(rng, 90) * 2,
        "é" * 201,
        "ö" * 200,
        "no " * 400 + "more",
    ]
    texts += [
        f"{generate_text(rng, 9)} {'buy now ' * rng.randint(45, 150)}{generate_text(rng, 9)}"
        for _ in range(10)
    ]
    return [*enumerate(texts), *edge_case_rows(12_000)]


def test_passage_removal_matches_brute_force(spark):
    assert removed(spark, corpus()) == as_multiset(brute_force_dedup(corpus(), 400))


@pytest.mark.parametrize("depth", [12, 400])
def test_repartitioning_skewed_buckets_preserves_results(spark, no_broadcasts, depth):
    assert removed(spark, corpus(), depth, 2) == as_multiset(
        brute_force_dedup(corpus(), depth)
    )


def test_periodic_passages_are_fully_removed_when_bucket_stays_skewed_after_repartitioning(
    spark,
):
    rng, texts = Random(6), []
    for period in (18, 23, 31, 40):
        periodic_text = ("".join(rng.choices("abcdefgh ", k=period - 1)) + "\n") * 70
        for _ in range(12):
            start = rng.randrange(period)
            passage = periodic_text[start : start + rng.randint(450, 1100)]
            texts.append(
                generate_text(rng, rng.randint(1, 30))
                + passage
                + generate_text(rng, rng.choice([0, 20]))
            )
    rows = list(enumerate(texts))
    assert removed(spark, rows, 400, 2) == as_multiset(brute_force_dedup(rows, 400))
