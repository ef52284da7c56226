"""Encoders that expose the bytes of each token, so that tokens can be mapped to offsets in the text."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import to_bytes_list, to_binary_array
from starloom.llm.subwords import (
    BYTE_TO_CHAR,
    PLAIN_WORD_PATTERN,
    Encoder,
    JsonEncoder,
    resolve_vocabulary_path,
)
from starloom.llm.transducer import NUM_BYTES, MergeRules

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Texts are split into words before these bytes, wherever the vocabulary allows it.
SEPARATORS = list(b" \n.,")
CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_TO_CHAR)}
WORDS_PER_LINE = 16


class ByteLevelEncoder(JsonEncoder):
    """Encoder for a byte-level ``tokenizers`` file. Special token strings are treated as ordinary text.

    If the first ``num_ranked_ids`` token IDs are merge ranks, plain words are batch-encoded with ``tiktoken``.
    """

    def __init__(self, definition: bytes, num_ranked_ids: int = 0) -> None:
        super().__init__(definition.decode())
        self._tokenizer.encode_special_tokens = True
        token_bytes = [
            _token_to_bytes(self._tokenizer.id_to_token(token_id) or "")
            for token_id in range(self.size)
        ]
        self.spellings = pa.array(token_bytes)
        self._by_rank = None
        if self.by_word and num_ranked_ids:
            ranks = {
                token: token_id
                for token_id, token in enumerate(token_bytes[:num_ranked_ids])
            }
            self._by_rank = tiktoken.Encoding(
                "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
            )
            self._opens_word = np.array(
                [token.startswith(b" ") for token in token_bytes]
            )

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        if self._by_rank is None:
            return super()._tokenize(words)
        plain_words = list(filter(PLAIN_WORD_PATTERN.fullmatch, words))
        ids_by_word = _group_ids_by_word(
            plain_words,
            self._by_rank.encode_ordinary(b"".join(plain_words).decode()),
            self._opens_word,
        )
        return ids_by_word | super()._tokenize(
            list(filterfalse(ids_by_word.__contains__, words))
        )


class SentencePieceEncoder(Encoder):
    """Encoder for a non-normalising ``sentencepiece`` model. Texts must include the leading space that it would add."""

    def __init__(self, definition: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=definition)
        super().__init__(model.get_piece_size(), by_word=True)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(self.size))))
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        # A merge cannot span two bytes that are never adjacent in any piece.
        never_adjacent = np.ones((256, 256), bool)
        for left, right in {pair for token in token_bytes for pair in pairwise(token)}:
            never_adjacent[left, right] = False
        self._may_cut = never_adjacent & np.isin(np.arange(256), SEPARATORS)

        probe = "  A\N{LATIN SMALL LIGATURE FI}\n "
        if (
            not model.normalize(probe).endswith(probe.replace(" ", SPACE_MARKER))
            or not never_adjacent[ord("\n")].all()
        ):
            raise ValueError(
                "The model must neither normalise text nor merge a line feed with what follows it"
            )
        # Prefix each word with a line feed so that the model's automatic leading space does not attach to it.
        self._lead = len(model.encode("\n"))
        self._opens_word = np.array([token.startswith(b" ") for token in token_bytes])
        self._spaces_part_words = np.delete(never_adjacent[:, ord(" ")], ord(" ")).all()

    def _borders(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[1:] <= max(SEPARATORS)) + 1
        is_boundary[positions] = self._may_cut[data[positions - 1], data[positions]]
        return is_boundary

    def _tokenize(self, words: list[bytes]) -> dict[bytes, bytes]:
        plain_words = (
            list(filter(PLAIN_WORD_PATTERN.fullmatch, words))
            if self._spaces_part_words
            else []
        )
        encoded_lines = self._encode(
            map(b"".join, batched(plain_words, WORDS_PER_LINE))
        )
        ids_by_word = _group_ids_by_word(
            plain_words, list(chain.from_iterable(encoded_lines)), self._opens_word
        )
        remaining_words = list(filterfalse(ids_by_word.__contains__, words))
        return ids_by_word | {
            word: array("I", ids).tobytes()
            for word, ids in zip(remaining_words, self._encode(remaining_words))
        }

    def _encode(self, texts: Iterable[bytes]) -> list[list[int]]:
        encoded = self._model.encode(
            ["\n" + text.decode(errors="replace") for text in texts], num_threads=1
        )
        return [ids[self._lead :] for ids in encoded]


TokenBytesEncoder = ByteLevelEncoder | SentencePieceEncoder


def load_tokenizer(file: str) -> Callable[[], TokenBytesEncoder]:
    """Read a ``.model`` or ``.json`` file on the driver and return a factory that tasks call to build the encoder."""
    path = resolve_vocabulary_path(file)
    definition = path.read_bytes()
    if path.suffix == ".model":
        return partial(SentencePieceEncoder, definition)
    return partial(
        ByteLevelEncoder, definition, _count_ranked_ids(json.loads(definition)["model"])
    )


def _count_ranked_ids(model: dict) -> int:
    """Return the number of byte and merge tokens if merging by lowest ID reproduces the model's merge list, else 0."""
    vocabulary = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", [])
    ]
    if model["type"] != "BPE" or model.get("dropout"):
        return 0
    try:
        merge_rules = MergeRules(
            {
                _token_to_bytes(token): token_id
                for token, token_id in vocabulary.items()
                if token_id < NUM_BYTES + len(merges)
            }
        )
    except ValueError:
        return 0
    expected_merges = [(vocabulary[left], vocabulary[right]) for left, right in merges]
    return (
        len(merge_rules.tokens)
        if list(merge_rules.halves.values()) == expected_merges
        else 0
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CHAR_TO_BYTE).encode("latin-1", "replace")


def _group_ids_by_word(
    words: list[bytes], ids: list[int], is_word_start: np.ndarray
) -> dict[bytes, bytes]:
    """Split the token IDs of concatenated words back into per-word IDs. Each word must have one leading space."""
    id_array = np.array(ids, np.uint32)
    offsets = np.append(np.flatnonzero(is_word_start[id_array]), len(id_array))
    return dict(
        zip(words, to_bytes_list(to_binary_array(id_array, offsets)), strict=True)
    )
