"""Test tokenization against the reference tokenizer, subset sum against brute force, and packing by round trip."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
    tokenize_into_pieces,
)
from starloom.llm.queries import VOCABULARY
from starloom.llm.subwords import Vocabulary
from tests.llm.corpora import as_multiset, edge_case_rows, generate_text, table

SPACES = [
    *" \n\t\r\x1c\x85\xa0",
    "  ",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{OGHAM SPACE MARK}",
]
TEXT_FRAGMENTS = [
    *SPACES,
    *"aZ7.,'!é×ß÷ÿя語😀\x00",
    " ",
    " ",
    "the",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "file", [VOCABULARY, "word_bpe_49k.json", "byte_bpe_50k.tiktoken"]
)
def test_per_word_encoding_matches_reference_tokenizer(file):
    rng, vocabulary = Random(8), Vocabulary(file)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(20_000)
    ]
    ids, offsets = vocabulary.encoder().encode(pa.array(texts), end_id=0)
    tokenizer = Tokenizer.from_str(
        Vocabulary(file.replace(".tiktoken", ".json")).definition
    )
    # tiktoken rank files define no special tokens, so these are encoded as ordinary text.
    tokenizer.encode_special_tokens = file.endswith(".tiktoken")
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 0] for encoding in expected
    ]


def test_subset_sum_solution_is_optimal():
    rng = Random(9)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 30), k=8), rng.randint(0, 70)
        solution = solve_subset_sum(Counter(lengths), capacity)
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        assert solution <= Counter(lengths)
        assert sum(solution.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_each_sequence_minimizes_slack_given_remaining_pieces():
    rng = Random(15)
    for _ in range(100):
        remaining = Counter(rng.choices(range(1, 31), k=10))
        for pattern, repeats in minimum_slack_patterns(dict(remaining), 30):
            for _ in range(repeats):
                *other_lengths, longest = sorted(remaining.elements())
                subset_sums = (
                    longest + sum(subset)
                    for size in range(10)
                    for subset in combinations(other_lengths, size)
                )
                assert pattern <= remaining and longest in pattern
                assert sum(pattern.elements()) == max(
                    total for total in subset_sums if total <= 30
                )
                remaining -= pattern
        assert not remaining


def test_patterns_find_exact_fit_that_greedy_packing_misses():
    patterns = list(
        minimum_slack_patterns({11: 10**9, 8: 2 * 10**9, 5: 10**9, 4: 2 * 10**9}, 20)
    )
    assert patterns == [({11: 1, 5: 1, 4: 1}, 10**9), ({8: 2, 4: 1}, 10**9)]


def test_packing_is_near_optimal_and_round_trips_every_piece(spark, many_partitions):
    rng = Random(10)
    vocabulary = Vocabulary(VOCABULARY)
    texts = [
        " a" * 63,
        " a" * 64,
        *[generate_text(rng, rng.randint(0, 60)) for _ in range(300)],
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected += [
            (doc_id, piece_index, tuple(ids[max(end - 64, 0) : end]))
            for piece_index, end in enumerate(end_offsets)
        ]

    sequences = assemble_sequences(
        pack_pieces(tokenize_into_pieces(table(spark, rows), vocabulary, 64, 0), 64)
    ).collect()
    actual = [
        (piece.doc_id, piece.piece, tuple(ids))
        for row in sequences
        for piece, ids in zip(
            row.pieces,
            np.split(np.frombuffer(row.ids, "<u4"), [p.offset for p in row.pieces])[1:],
        )
    ]
    assert as_multiset(actual) == as_multiset(expected)
    assert max(row.length for row in sequences) == 64
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.005 * sum(row.length for row in sequences) / 64 + 1


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="outside 1 to 4"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 5L AS length"), 4)
