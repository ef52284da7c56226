"""Test tokenizer alignment against a byte-level reference that runs both tokenizer libraries on full texts."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.alignment import align_tokenizers
from starloom.llm.subwords import parse_ranks, resolve_vocabulary_path
from tests.llm.corpora import as_multiset, edge_case_rows, generate_text, table

VOCABULARY_FILES = queries.VOCABULARY, queries.SENTENCEPIECE_VOCABULARY
# Synthetic fragments that the two tokenizers handle differently, or that resemble their special tokens.
TEXT_FRAGMENTS = [
    *" \n\r\t.,;)a1é语😀\x00\xa0",
    "  ",
    "...",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


def reference_alignment(rows):
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per row, and all token pair counts."""
    tokenizer_a = Tokenizer.from_file(str(resolve_vocabulary_path(VOCABULARY_FILES[0])))
    tokenizer_a.encode_special_tokens = True
    a_bytes_by_id = {
        rank: token
        for token, rank in parse_ranks(
            resolve_vocabulary_path("byte_bpe_50k.tiktoken").read_text()
        ).items()
    }
    tokenizer_b = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(VOCABULARY_FILES[1]))
    )

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        token_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_bytes = list(map(a_bytes_by_id.get, token_ids[0])), list(
            map(get_b_bytes, token_ids[1])
        )
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return 0, 0, [], []
        byte_to_token_maps = [
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        ]
        links = [
            (token_ids[0][a], token_ids[1][b]) for a, b in set(zip(*byte_to_token_maps))
        ]
        shared_boundaries = sorted(
            set.intersection(
                *(
                    set(accumulate(map(len, tokens), initial=0))
                    for tokens in token_bytes
                )
            )
        )
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1])
                )
                for ids, byte_to_token in zip(token_ids, byte_to_token_maps)
            )
            for start, end in pairwise(shared_boundaries)
        ]
        return *map(len, token_ids), groups, links

    aligned = [(doc_id, *align(text or "")) for doc_id, text, *_ in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    doc_metrics = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, n_a, n_b, groups, links in aligned:
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        doc_metrics.append(
            (
                doc_id,
                n_a,
                n_b,
                len(groups),
                len(links),
                n_best,
                count_sum,
                ";".join(groups),
            )
        )
    return doc_metrics, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def test_alignment_matches_reference_on_edge_cases_and_duplicates_for_any_shared_pair_limit(
    spark, any_size
):
    rng = Random(4)
    rows = [
        *edge_case_rows(),
        (1, "a mark ▁ that one side reads as a space"),
        (2, " "),
        (3, "\n"),
    ]
    rows += [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))))
        for n in range(600)
    ]
    rows += [
        (1000 + n, duplicate_text)
        for n, duplicate_text in enumerate([generate_text(rng, 40)] * 300)
    ]
    expected, expected_counts = reference_alignment(rows)

    alignment = align_tokenizers(table(spark, rows), *VOCABULARY_FILES)
    assert alignment.texts.count() == len({text or "" for _, text, *_ in rows})
    counts = alignment.pair_counts()
    assert as_multiset(counts) == as_multiset(expected_counts)
    for shared_pair_limit in (0, 200):
        per_text = alignment.measures(counts, shared_pair_limit).join(
            alignment.groups(), "text_id"
        )
        assert as_multiset(alignment.per_document(per_text)) == as_multiset(expected)


def test_handles_empty_table_and_null_text(spark):
    for rows in ([], [(1, None)]):
        alignment = align_tokenizers(table(spark, rows), *VOCABULARY_FILES)
        per_text = alignment.measures(alignment.pair_counts()).join(
            alignment.groups(), "text_id"
        )
        assert as_multiset(alignment.per_document(per_text)) == as_multiset(
            [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
        )


def test_report_matches_reference_metrics_and_group_hashes(spark, tables_named):
    input_dir = tables_named("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{input_dir}/documents.parquet").to_pylist()
    ]
    doc_metrics, _ = reference_alignment(rows)
    expected = [
        (*metrics, groups and sha256(groups.encode()).hexdigest())
        for *metrics, groups in doc_metrics
    ]
    assert as_multiset(
        queries.tokenizer_alignment_report(spark, input_dir)
    ) == as_multiset(expected)
