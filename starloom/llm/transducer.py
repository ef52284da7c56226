"""State machines for streaming byte-level BPE: a bytes-to-tokens transducer and an incremental UTF-8 decoder."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Mapping

NUM_BYTES = 256
# Input symbol that marks the end of a pre-token. Tokens never span it.
END_SYMBOL = NUM_BYTES
NUM_SYMBOLS = NUM_BYTES + 1
START_STATE = 0
# A transducer clears its cached states and arcs when it reaches this many arcs (about 100 MB).
MAX_ARCS = 400_000

# UTF-8 state machine. Each state lists the valid ranges for the remaining bytes of the current character.
CONTINUATION_BYTES = range(0x80, 0xC0)
CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (CONTINUATION_BYTES, CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF0, 0xF5), (CONTINUATION_BYTES, CONTINUATION_BYTES, CONTINUATION_BYTES)
    ),
    0xE0: (range(0xA0, 0xC0), CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), CONTINUATION_BYTES, CONTINUATION_BYTES),
}


class MergeRules:
    """BPE merge rules recovered from a rank table, viewed as a nondeterministic transducer.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
    of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The transducer
    can therefore choose a token boundary nondeterministically and emit the token if it :meth:`may_follow`
    the previous one. Every input has exactly one accepting path.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        self.tokens = sorted(ranks, key=ranks.get)
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or list(map(len, self.tokens[:NUM_BYTES])) != [1] * NUM_BYTES
        ):
            raise ValueError(
                "Ranks must count up from 0 and start with the 256 single bytes"
            )
        self.halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens[NUM_BYTES:], NUM_BYTES):
            candidate_pairs = (
                (ranks.get(token[:i], rank), ranks.get(token[i:], rank))
                for i in range(1, len(token))
            )
            pair = next(
                (
                    pair
                    for pair in candidate_pairs
                    if max(pair) < rank and self.may_follow(*pair)
                ),
                None,
            )
            if pair is None:
                raise ValueError(f"No merge of earlier tokens gives {token!r}")
            self.halves[rank], self._merged[pair] = pair, rank

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse rank order, and rejects the pair if two sub-tokens at the boundary
        would have merged while they were adjacent. Merges of equal rank apply left to right.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < NUM_BYTES and right < NUM_BYTES:
                return True
            if left > right:
                left, rank_limit = self.halves[left][1], left
            else:
                right, rank_limit = self.halves[right][0], right + 1
        return False


class Transducer(dict):
    """The deterministic form of :class:`MergeRules`, with arcs built lazily as input is read.

    Maps ``state + symbol`` to the next state and the emitted token ids. A state represents all candidate
    tokenizations that are still viable. It stores the pending bytes on which they differ and, for each
    of those bytes, the last token if the input were to end there. Tokens are emitted as soon as all
    candidates agree on them, so the lookahead depends on the vocabulary, not on the input length.
    """

    def __init__(self, merges: MergeRules, max_arcs: int = MAX_ARCS) -> None:
        self._merges, self._max_arcs = merges, max_arcs
        self._unfinished = {
            token[:end] for token in merges.tokens for end in range(len(token))
        }
        self._forget()
        self._state = START_STATE

    @property
    def lookahead(self) -> int:
        """Number of bytes consumed but not yet emitted as tokens."""
        return len(self._states[self._state // NUM_SYMBOLS][0])

    def feed(self, symbols: Iterable[int]) -> bytes:
        """Consume bytes or ``END_SYMBOL`` and return the newly finalized token ids, packed as uint32 bytes."""
        state, ids = self._state, bytearray()
        for symbol in symbols:
            state, output = self[state + symbol]
            ids += output
        self._state = state
        return bytes(ids)

    def __missing__(self, arc: int) -> tuple[int, bytes]:
        state_idx, symbol = divmod(arc, NUM_SYMBOLS)
        pending, last_tokens = self._states[state_idx]
        if symbol == END_SYMBOL:
            n_finalized = len(pending)
        else:
            pending += symbol.to_bytes()
            last_tokens += (self._last_token(pending, last_tokens),)
            n_finalized = self._common_border(pending, last_tokens)
        if is_full := len(self) >= self._max_arcs:
            self._forget()
        transition = self._state_of(
            pending[n_finalized:], last_tokens[n_finalized:]
        ), self._ids_before(n_finalized, last_tokens)
        if not is_full:
            self[arc] = transition
        return transition

    def _forget(self) -> None:
        self.clear()
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", ())]
        self._numbers = {b"": START_STATE}

    def _state_of(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) * NUM_SYMBOLS
            self._states.append((pending, last_tokens))
        return self._numbers[pending]

    def _last_token(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        ranks = self._merges.ranks
        may_follow = self._merges.may_follow
        for start in range(len(pending) - 1):
            token = ranks.get(pending[start:])
            if token is not None and (
                not start or may_follow(last_tokens[start - 1], token)
            ):
                return token
        return ranks[pending[-1:]]

    def _common_border(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all candidate tokenizations.

        Backtracks token by token from every possible start of an incomplete token until the paths converge.
        """
        tokens = self._merges.tokens
        token_prefixes = self._unfinished
        boundaries = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in token_prefixes
        }
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - len(tokens[last_tokens[rightmost - 1]]))
        return boundaries.pop()

    def _ids_before(self, end: int, last_tokens: tuple[int, ...]) -> bytes:
        reversed_ids = []
        while end:
            reversed_ids.append(last_tokens[end - 1])
            end -= len(self._merges.tokens[reversed_ids[-1]])
        return array("I", reversed_ids[::-1]).tobytes() if reversed_ids else b""


class IncrementalUtf8Decoder:
    """Decodes a UTF-8 byte stream incrementally, buffering each character until it is complete.

    Invalid bytes are replaced with U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters that it completes."""
        data = self._held + chunk
        expected_ranges = ()
        n_pending = 0
        # A lead byte resets the state machine, so the last three bytes determine its state.
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                n_pending = n_pending + 1
            else:
                expected_ranges = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected_ranges else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD for any incomplete character, and reset the decoder for reuse."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
