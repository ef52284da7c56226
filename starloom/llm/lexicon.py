"""A weighted lexicon of abusive terms, matched with Aho-Corasick on text normalized to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick

# English insults. Terms that are rarely used harmlessly have higher weights.
INSULT_WEIGHTS = {
    **dict.fromkeys(
        (
            "asshole",
            "bastard",
            "bitch",
            "cretin",
            "dumbass",
            "idiot",
            "idiots",
            "imbecile",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("moron", "morons", "scumbag", "fuck you", "go to hell", "kill yourself"), 1.0
    ),
    **dict.fromkeys(
        (
            "disgusting",
            "dumb",
            "jerk",
            "loser",
            "pathetic",
            "scum",
            "stupid",
            "worthless",
        ),
        0.7,
    ),
    **dict.fromkeys(("clown", "fool", "freak", "garbage", "trash", "shut up"), 0.5),
}
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "april fool",
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Maps each Latin letter to the Cyrillic, Greek and other letters that resemble it in upper or lower case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "ηո",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
HOMOGLYPH_TO_LATIN = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
# Leetspeak substitutions. The digit 1 is handled separately because it can mean either i or l.
LEET_TO_LETTERS = str.maketrans("0345789@$!", "oeastbgasi")
I_OR_L = "1"

HOMOGLYPH_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS.values())}]+")
# Combining accents left by Unicode decomposition, and zero-width characters.
INVISIBLE_CHAR_PATTERN = re.compile(r"[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]")
# Symbols are part of a word only if letters or digits follow. An exclamation mark never starts a word.
OBFUSCATED_WORD_PATTERN = re.compile(r"[@$]?[^\W_]+(?:[@$!]{1,2}[^\W_]+)*")


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces, with a leading and a trailing space.

    Accents are stripped, and homoglyphs and leetspeak are mapped to Latin letters. Numbers are kept.
    So is the ambiguous digit ``1``, which :class:`LexiconMatcher` matches as either ``i`` or ``l``.
    """
    text = unicodedata.normalize("NFKD", text).casefold()
    if not text.isascii():
        text = HOMOGLYPH_PATTERN.sub(
            lambda match: match[0].translate(HOMOGLYPH_TO_LATIN),
            INVISIBLE_CHAR_PATTERN.sub("", text),
        )
    words = OBFUSCATED_WORD_PATTERN.findall(text)
    normalized_words = [
        word if word.isalpha() or word.isdigit() else word.translate(LEET_TO_LETTERS)
        for word in words
    ]
    return " ".join(["", *normalized_words, ""])


@dataclass(frozen=True)
class Lexicon:
    """Normalized entries with their ``weights``, and normalized ``exceptions`` that suppress matches inside them.

    An entry without a trailing space is a prefix: it matches every word that starts with it.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str]

    @classmethod
    def of(
        cls,
        phrases: Mapping[str, float] = INSULT_WEIGHTS,
        exceptions: Iterable[str] = EXCEPTIONS,
    ) -> Lexicon:
        """Build a lexicon from unnormalized whole words and phrases. Exceptions also cover their plurals."""
        normalized_exceptions = frozenset(
            normalize_text(phrase + suffix)
            for phrase in exceptions
            for suffix in ("", "s", "es")
        )
        return cls(
            {normalize_text(phrase): weight for phrase, weight in phrases.items()},
            normalized_exceptions,
        )


class LexiconMatcher:
    """Finds all entries and exceptions of a lexicon in a single pass over normalized text.

    The automaton treats ``i``, ``l`` and ``1`` as the same character. Each candidate match is then
    verified against the entry, so ``1oser`` matches ``loser`` but ``fall`` does not match ``fail``.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for entry, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions),
        }.items():
            self._automaton.add_word(
                _collapse_ambiguous_chars(entry),
                (
                    *self._automaton.get(_collapse_ambiguous_chars(entry), ()),
                    (weight, entry),
                ),
            )
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> list[tuple[float, str]]:
        """Return the highest-weight ``(weight, entry)`` match starting at each word not covered by an exception."""
        best_hits, excluded_positions = {}, set()
        for start, weight, entry in self._occurrences(normalized_text):
            if weight is None:
                excluded_positions.update(range(start, start + len(entry) - 1))
            else:
                best_hits[start] = max((weight, entry), best_hits.get(start, (0.0, "")))
        return [
            hit for start, hit in best_hits.items() if start not in excluded_positions
        ]

    def _occurrences(
        self, normalized_text: str
    ) -> Iterator[tuple[int, float | None, str]]:
        for end_index, candidates in (
            self._automaton.iter(_collapse_ambiguous_chars(normalized_text))
            if len(self._automaton)
            else ()
        ):
            for weight, entry in candidates:
                start = end_index - len(entry) + 1
                if _matches_entry(normalized_text[start : end_index + 1], entry):
                    yield start, weight, entry


def _collapse_ambiguous_chars(normalized_text: str) -> str:
    return normalized_text.replace("i", I_OR_L).replace("l", I_OR_L)


def _matches_entry(matched_text: str, entry: str) -> bool:
    if matched_text == entry:
        return True
    return not matched_text.strip().isdigit() and all(
        a == b or I_OR_L in (a, b) for a, b in zip(matched_text, entry)
    )
