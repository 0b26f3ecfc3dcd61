"""Exact byte-pair encoding (BPE) in linear time, without replaying the merges (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
the pair's bytes alone encode to those two tokens. The encoder greedily takes the longest token at each position,
falls back to shorter ones until one is compatible with the previous token, and backtracks if none is. Dead-end
positions are never revisited.
"""

from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np

from tallyard.llm.arrays import is_run_start

MAX_CACHED_PAIRS = 1 << 19

_NO_TOKEN = -1
# Separator between pieces. Bytes are matched as Latin-1 characters, so it cannot occur in any token.
_GAP = "Ā"


class BacktrackingEncoder:
    """BPE encoder that outputs token ranks: 0 to 255 for single bytes, then one per merge in ``merges`` order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.tokens = [bytes([byte]) for byte in range(256)]
        self._parts = [(rank, rank) for rank in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        reachable = {token: rank for rank, token in enumerate(self.tokens)}
        for left, right in merges:
            pair = reachable.get(left), reachable.get(right)
            if None not in pair and self.compatible(*pair):
                reachable[left + right] = self._merged[pair] = len(self.tokens)
            self.tokens.append(left + right)
            self._parts.append(pair)

        self._gap = len(self.tokens)
        self._sizes = [*map(len, self.tokens), 1]
        self._shorter = [
            *(_longest_prefix(token, reachable) for token in self.tokens),
            _NO_TOKEN,
        ]
        self._known_pairs: dict[int, bool] = {}
        # Match on reversed text, where the longest match ending at a position is the longest token starting there.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # One- and two-byte tokens match almost everywhere, so use a lookup table for them instead of the automaton.
        self._short = np.repeat(
            np.r_[:256, self._gap].astype(np.int32)[:, None], 257, axis=1
        )
        for token, rank in reachable.items():
            if len(token) == 2:
                self._short[token[0], token[1]] = rank
            elif len(token) > 2:
                self._automaton.add_word(token[::-1].decode("latin-1"), rank)
        self._automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing the tokens' merges latest first."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ranks and the offsets: each piece's start, then the total token count."""
        text = "".join(piece.decode("latin-1") + _GAP for piece in pieces)
        ranks = np.array(self._search(self._longest_tokens(text).tolist()), np.int32)
        separator_indices = np.flatnonzero(ranks == self._gap)
        return ranks[ranks != self._gap], separator_indices - np.arange(
            len(separator_indices)
        )

    def _longest_tokens(self, text: str) -> np.ndarray:
        """Return the rank of the longest token starting at each position."""
        codes = np.frombuffer((text + _GAP).encode("utf-16-le"), "<u2")
        longest = self._short[codes[:-1], codes[1:]]
        matches = self._automaton.iter(text[::-1]) if len(self._automaton) else ()
        ends, ranks = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        is_longest = is_run_start(ends)
        longest[::-1][ends[is_longest]] = ranks[is_longest]
        return longest

    def _search(self, longest: list[int]) -> list[int]:
        """Tokenize by backtracking from the longest token at each position. The result starts with a separator."""
        if len(self._known_pairs) > MAX_CACHED_PAIRS:
            self._known_pairs.clear()
        separator = self._gap
        sizes = self._sizes
        next_prefix = self._shorter
        pair_cache = self._known_pairs
        length = len(longest)
        stack = []
        prev_token = separator
        position = 0
        dead_end = bytearray(length + 1)
        longest.append(_NO_TOKEN)
        token = longest[0]
        while position < length:
            if token == _NO_TOKEN:
                dead_end[position] = True
                position -= sizes[prev_token]
                token = next_prefix[prev_token]
                prev_token = stack.pop()
                continue
            pair_key = prev_token << 32 | token
            is_compatible = pair_cache.get(pair_key)
            if is_compatible is None:
                is_compatible = pair_cache[pair_key] = separator in (
                    prev_token,
                    token,
                ) or self.compatible(prev_token, token)
            if is_compatible and not dead_end[position + sizes[token]]:
                stack.append(prev_token)
                position += sizes[token]
                prev_token, token = token, longest[position]
            else:
                token = next_prefix[token]
        return [*stack, prev_token]


def _longest_prefix(token: bytes, ranks: dict[bytes, int]) -> int:
    return next(
        (
            ranks[token[:size]]
            for size in range(len(token) - 1, 0, -1)
            if token[:size] in ranks
        ),
        _NO_TOKEN,
    )
