"""Vectorised pre-tokenization of text batches for byte-level BPE.

A pre-token is an English contraction; a run of letters, numbers or other symbols, each with an optional leading space;
or a run of whitespace. Added tokens such as ``<|endoftext|>`` are extracted first and form their own pre-tokens.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import tokenizers

from tallyard.llm.texts import Texts

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Return the character class of every code point, using ``tokenizers`` itself because Unicode versions differ."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for chunk in np.array_split(code_points, 32):
        characters = chunk.tobytes().decode("utf-32-le")
        for char_class, pattern in {
            LETTER: r"\P{L}+",
            NUMBER: r"\P{N}+",
            SPACE: r"\S+",
        }.items():
            splitter = tokenizers.pre_tokenizers.Split(
                tokenizers.Regex(pattern), "removed"
            )
            for _, (start, end) in splitter.pre_tokenize_str(characters):
                classes[chunk[start:end]] = char_class
    return classes


class Pretokenizer:
    """Finds pre-token boundaries in valid UTF-8 texts."""

    def __init__(self, added_tokens: Iterable[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes = character_classes()

    def boundaries(self, texts: Texts) -> np.ndarray:
        """Return the starting byte offset of every pre-token, followed by the end offset of the last one."""
        added_spans = self._added_spans(texts)
        is_hard_boundary = np.zeros(len(texts.data) + 3, bool)
        is_hard_boundary[texts.offsets] = True
        is_hard_boundary[np.array(added_spans, np.int64)] = True
        data = np.frombuffer(texts.data + bytes(3), np.uint8)
        classes = self._byte_classes(texts)

        is_start = is_hard_boundary.copy()
        is_start[1 : len(classes)] |= classes[1:] != classes[:-1]
        last_space_idx = np.flatnonzero(
            (classes[:-1] == SPACE)
            & (classes[1:] != SPACE)
            & ~is_hard_boundary[1 : len(classes)]
        )
        is_start[last_space_idx[data[last_space_idx] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_space_idx] >> 6 == 2).any():
            last_space_idx -= is_continuation_byte
        is_start[last_space_idx] = True

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == letter)
                    & ~is_hard_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _added_spans(self, texts: Texts) -> list[tuple[int, int]]:
        if not self._added or not self._added.search(texts.data):
            return []
        ranges = pairwise(texts.offsets.tolist())
        return [
            match.span()
            for start, end in ranges
            for match in self._added.finditer(texts.data, start, end)
        ]

    def _byte_classes(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = texts.codes(self._classes[:256].tobytes()).copy()
        non_ascii_idx = np.flatnonzero(texts.codes() >= 0x80)
        non_ascii_bytes = texts.codes()[non_ascii_idx]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_idx] = self._classes[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes
