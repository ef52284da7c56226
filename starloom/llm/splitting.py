"""Pre-tokenization for byte-level BPE: split text into pre-tokens that are encoded independently."""

from __future__ import annotations

import regex
import tiktoken

# Pre-tokenization regex for byte-level BPE. Defined here because rank files don't include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# One placeholder per character class in the pattern, chosen to have no other meaning in it.
CHAR_CLASS_PLACEHOLDERS = {
    r"\p{L}": "x",
    r"\p{N}": "0",
    r"\s": "\t",
    r"[^\s\p{L}\p{N}]": "#",
}


class PreTokenizer:
    """Splits text of any length on ``SPLIT_PATTERN``, producing the same matches as ``tiktoken``.

    ``regex`` and ``tiktoken`` may use different Unicode versions. If they classify a character
    differently, it is replaced for matching by a placeholder from the class ``tiktoken`` assigns it.
    """

    def __init__(self) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stand_ins = _PlaceholderTable()

    def split(self, text: str) -> list[str]:
        """Return the pre-tokens of ``text``. Concatenating them reproduces the input."""
        translated = text if text.isascii() else text.translate(self._stand_ins)
        if translated == text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(translated)
        ]


class _PlaceholderTable(dict):
    """Lazily populated ``str.translate`` table that maps each code point to the character used for matching."""

    def __init__(self) -> None:
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._probes = {
            char_class: tiktoken.Encoding(
                "class",
                pat_str=char_class,
                mergeable_ranks=byte_ranks,
                special_tokens={},
            )
            for char_class in CHAR_CLASS_PLACEHOLDERS
        }

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        char_class = next(
            char_class
            for char_class, encoding in self._probes.items()
            if encoding.encode_ordinary(char)
        )
        return self.setdefault(
            code_point,
            (
                char
                if regex.match(char_class, char)
                else CHAR_CLASS_PLACEHOLDERS[char_class]
            ),
        )
