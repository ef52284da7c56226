"""Encode texts as subword token ids using the vocabulary file of a public tokenizer.

Byte-level BPE never merges across word boundaries, so texts are split into words and each task
tokenizes a distinct word once and caches the result.
"""

from __future__ import annotations

import base64
import os
import re
from abc import ABC, abstractmethod
from array import array
from codecs import charmap_decode
from functools import cache
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import to_bytes_list, to_binary_array, to_byte_buffer
from starloom.llm.splitting import SPLIT_PATTERN, PreTokenizer
from starloom.llm.transducer import END_SYMBOL, MergeRules, Transducer

# A task clears its word-to-ids cache once it exceeds this size.
CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 4096

# tiktoken's regex engine overflows on very long words, so words above this length fall back to the transducer.
MAX_TIKTOKEN_WORD_LENGTH = 4096
# A space followed by Latin letters in UTF-8. Pre-tokenization never splits these words, so it can be skipped.
PLAIN_WORD_PATTERN = re.compile(
    rb" (?:[A-Za-z]{1,64}+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,64}+"
)
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def resolve_vocabulary_path(file: str) -> Path:
    """Return the vocabulary path, resolving a bare file name against the ``TOKENIZER_DIR`` environment variable."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file into a token-to-rank mapping."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, contents.splitlines())
    }


class Vocabulary:
    """A ``tokenizers`` JSON file or a ``.tiktoken`` rank file, read on the driver and shipped to executors."""

    def __init__(self, file: str) -> None:
        path = resolve_vocabulary_path(file)
        self.definition = path.read_text(encoding="utf-8")
        self._kind = TiktokenEncoder if path.suffix == ".tiktoken" else JsonEncoder

    def encoder(self) -> Encoder:
        """Create an encoder for use within a single task."""
        return self._kind(self.definition)


class Encoder(ABC):
    """Encodes texts as token ids below ``size``. Tokenizes word by word if ``by_word`` is set, else whole texts."""

    def __init__(self, size: int, by_word: bool) -> None:
        self.size, self.by_word = size, by_word
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, with ``end_id`` appended to each text, and the text offsets."""
        ids, offsets = self.ids(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets like :meth:`encode`, but without end-of-text tokens."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = (
            self._borders(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, where splitting leaves the token ids unchanged."""
        return _find_word_boundaries(data)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses.

        The cache is stored in Arrow arrays, which use a fifth of the memory of a dict.
        """
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        id_chunks = [self._ids]
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        for start in range(0, len(uncached_words), WORDS_PER_CALL):
            word_batch = to_bytes_list(uncached_words[start : start + WORDS_PER_CALL])
            id_chunks.append(
                pa.array(
                    list(map(self._tokenize(word_batch).get, word_batch)), pa.binary()
                )
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays(id_chunks)
        return self._ids.take(cache_idx)

    @abstractmethod
    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its token ids, packed as uint32 bytes."""


class JsonEncoder(Encoder):
    """Produces the same ids as the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"<[^\s.,]*>", token.content) for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        super().__init__(tokenizer.get_vocab_size(), is_plain_byte_level)

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        apply_merges = self._tokenizer.model.tokenize
        ids_by_word = {}
        for word in words:
            if self.by_word and PLAIN_WORD_PATTERN.fullmatch(word):
                ids = [
                    token.id
                    for token in apply_merges(
                        charmap_decode(word, "strict", BYTE_TO_CHAR)[0]
                    )
                ]
            else:
                ids = self._tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            ids_by_word[word] = array("I", ids).tobytes()
        return ids_by_word


class TiktokenEncoder(Encoder):
    """Produces the same ids as the ``tiktoken`` library, and also handles words that are too long for it."""

    def __init__(self, definition: str) -> None:
        ranks = parse_ranks(definition)
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        super().__init__(encoding.n_vocab, by_word=True)
        self._encode = encoding.encode_ordinary
        self._machines = cache(lambda: (PreTokenizer(), Transducer(MergeRules(ranks))))
        self._opens_word = np.isin(
            np.arange(self.size),
            [ranks[token] for token in ranks if token.startswith(b" ")],
        )

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        # Tokenize all plain words in one call, then split the result at tokens that start with a space.
        plain_words = list(filter(PLAIN_WORD_PATTERN.fullmatch, words))
        ids = np.array(self._encode(b"".join(plain_words).decode()), np.uint32)
        word_offsets = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        ids_by_word = dict(
            zip(
                plain_words,
                to_bytes_list(to_binary_array(ids, word_offsets)),
                strict=True,
            )
        )
        for word in filterfalse(ids_by_word.__contains__, words):
            text = word.decode(errors="replace")
            is_long = len(text) > MAX_TIKTOKEN_WORD_LENGTH
            ids_by_word[word] = (
                self._transduce(text)
                if is_long
                else array("I", self._encode(text)).tobytes()
            )
        return ids_by_word

    def _transduce(self, text: str) -> bytes:
        pre_tokenizer, transducer = self._machines()
        return b"".join(
            transducer.feed(chain(pre_token.encode(), [END_SYMBOL]))
            for pre_token in pre_tokenizer.split(text)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the tokenizer always splits and pre-splitting affects no other boundary."""
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    precedes_word = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_single_newline = (
        (curr_byte == ord("\n"))
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & precedes_word
    )
    is_trailing_punct = (
        ((curr_byte == ord(".")) | (curr_byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (curr_byte == ord(" ")) & precedes_word | is_trailing_punct | is_single_newline
    )
    is_boundary[2:-1] |= is_single_newline
    return is_boundary
