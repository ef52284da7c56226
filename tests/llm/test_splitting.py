"""Test pre-tokenization and encoding against tiktoken, across Unicode characters and on very long words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from starloom.llm.byte_bpe import TransducerEncoder, compile_merges
from starloom.llm.queries import MULTILINGUAL_VOCABULARY
from starloom.llm.splitting import SPLIT_PATTERN, PreTokenizer
from starloom.llm.subwords import Vocabulary, parse_ranks
from tests.llm.corpora import SYLLABLES

# The four Unicode planes that contain letters and numbers, excluding surrogates.
CHARACTERS = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x40000))]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def plain():
    return build_tiktoken_encoding(
        parse_ranks(Vocabulary(MULTILINGUAL_VOCABULARY).definition)
    )


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_pre_tokenization_matches_tiktoken_for_every_character():
    # After a letter, a number or most whitespace, "'s" is one pre-token; any other character consumes the apostrophe.
    reference_encoding = build_tiktoken_encoding(
        {**{bytes([byte]): byte for byte in range(256)}, b"'s": 256}
    )
    pre_tokenizer = PreTokenizer()
    for text in (f"{character}'s" for character in CHARACTERS):
        assert (pre_tokenizer.split(text)[-1] == "'s") == (
            reference_encoding.encode_ordinary(text)[-1] == 256
        ), ascii(text)


def test_token_ids_match_tiktoken_across_unicode_planes(plain):
    texts = [
        f"a{character}'s 1{character}'ll {character}..."
        for character in CHARACTERS[::97]
    ]
    encoder = TransducerEncoder(compile_merges(MULTILINGUAL_VOCABULARY))
    assert encode_to_id_lists(encoder, texts) == list(map(plain.encode_ordinary, texts))


def test_very_long_words_are_encoded_without_chunking(plain):
    rng = Random(1)
    texts = [
        "".join(rng.choices(fragments, k=6000))
        for fragments in (SYLLABLES, [*SYLLABLES, "7", "-", "'s"], ["the"])
    ]
    assert encode_to_id_lists(
        Vocabulary(MULTILINGUAL_VOCABULARY).encoder(), texts
    ) == list(map(plain.encode_ordinary, texts))
