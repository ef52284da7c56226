"""Test the BPE transducer against naive merging and tiktoken, and incremental decoding against one-shot decoding."""

import sys
import unicodedata
from array import array
from hashlib import sha256
from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import PythonException

from starloom.llm import queries
from starloom.llm.byte_bpe import (
    TransducerEncoder,
    compile_merges,
    decode_documents,
    encode_documents,
)
from starloom.llm.splitting import SPLIT_PATTERN
from starloom.llm.transducer import (
    END_SYMBOL,
    MergeRules,
    Transducer,
    IncrementalUtf8Decoder,
)
from tests.llm.corpora import as_multiset, edge_case_rows, table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Synthetic fragments that exercise edge cases of the split pattern.
TEXT_FRAGMENTS = [
    *" \n\t\r.,'saA1é语😀\x1c\x85\xa0 ",
    "  ",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
    "é",
]


@pytest.fixture(scope="module")
def merges():
    return compile_merges(queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def library(merges):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=merges.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_transducer_matches_reference_bpe_on_random_vocabularies(seed):
    rng, ranks = Random(seed), dict(SINGLE_BYTE_RANKS)
    alphabet = b"abc"[: 1 + seed % 3]
    for _ in range(40):
        if pairs := list(
            pairwise(
                reference_bpe_merge(rng.choices(alphabet, k=rng.randint(2, 14)), ranks)
            )
        ):
            ranks[b"".join(rng.choice(pairs))] = len(ranks)
    transducer = Transducer(MergeRules(ranks), max_arcs=30 if seed % 2 else 10**6)
    for _ in range(200):
        data = rng.choices(alphabet, k=rng.randrange(60))
        split_index = rng.randint(0, len(data))
        ids = array(
            "I",
            transducer.feed(data[:split_index])
            + transducer.feed([*data[split_index:], END_SYMBOL]),
        )
        assert list(ids) == [ranks[part] for part in reference_bpe_merge(data, ranks)]
        assert len(transducer) <= (30 if seed % 2 else 10**6)


def test_lookahead_is_bounded_for_very_long_words(merges):
    rng = Random(1)
    transducer = Transducer(merges)
    max_lookahead = 0
    for word in (
        b"a" * 20_000,
        b"ha" * 10_000,
        b"." * 20_000,
        bytes(rng.choices(b"theringo", k=20_000)),
    ):
        for byte in word:
            transducer.feed([byte])
            max_lookahead = max(max_lookahead, transducer.lookahead)
        transducer.feed([END_SYMBOL])
        assert transducer.lookahead == 0
    assert max_lookahead <= 2 * max(map(len, merges.tokens))


def test_merge_rules_reject_invalid_ranks():
    with pytest.raises(ValueError, match="No merge"):
        MergeRules({**SINGLE_BYTE_RANKS, b"abc": 256})
    with pytest.raises(ValueError, match="single bytes"):
        MergeRules({b"a": 0})


def test_token_ids_match_tiktoken_on_fragments_and_unicode_characters(merges, library):
    rng = Random(2)
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [
        f"a{char}{char} {char}1  {char}'s"
        for char in characters[:0x3100] + rng.sample(characters, 3000)
    ]
    ids, offsets = TransducerEncoder(merges).ids(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library, texts)
    )


def test_incremental_decoding_matches_one_shot_decoding():
    rng, decoder = Random(3), IncrementalUtf8Decoder()
    boundary_bytes = bytes.fromhex(
        "41 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    for _ in range(5000):
        chunks = [
            bytes(rng.choices(boundary_bytes, k=rng.randrange(5))) for _ in range(5)
        ]
        assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
            chunks
        ).decode(errors="replace")
    assert [decoder.feed(bytes([byte])) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_rows_round_trip_without_truncation(spark, merges, library):
    rows = [*edge_case_rows(), (1, "语😀" * 300 + "<|endoftext|>")]
    decoded = decode_documents(
        encode_documents(table(spark, rows), merges), merges, chunk_ids=7
    )
    expected = [
        (doc_id, tuple(library(text or "")), text or "") for doc_id, text, *_ in rows
    ]
    assert as_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded.collect()
    ) == as_multiset(expected)
    assert (
        decode_documents(encode_documents(table(spark, []), merges), merges).collect()
        == []
    )


def test_decode_replaces_invalid_utf8_and_rejects_unknown_ids(spark, merges):
    lead_byte_id = merges.ranks[b"\xc3"]
    continuation_byte_id = merges.ranks[b"\xa9"]
    encoded = spark.createDataFrame(
        [(1, [lead_byte_id]), (2, None), (3, [continuation_byte_id]), (4, [-1])],
        "doc_id bigint, ids array<int>",
    )
    decoded = decode_documents(encoded.filter("doc_id < 4").coalesce(1), merges).select(
        "doc_id", "text"
    )
    assert as_multiset(decoded) == as_multiset([(1, "�"), (2, ""), (3, "�")])
    with pytest.raises(PythonException, match="out of bounds"):
        decode_documents(encoded.coalesce(1), merges).collect()


def test_report_matches_reference_token_id_and_text_hashes(
    spark, tables_named, library
):
    input_dir, expected = tables_named("sf0.001"), []
    for row in pq.read_table(f"{input_dir}/documents.parquet").to_pylist():
        ids = library(row["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert as_multiset(queries.byte_bpe_report(spark, input_dir)) == as_multiset(
        expected
    )
