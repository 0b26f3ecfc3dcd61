"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999), in sorted hash arrays.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to one space. Symbols are
16 bits, so an n-gram packs into a 64-bit integer: shifting gives its context, and masking gives the lower-order n-gram.
"""

import unicodedata

import numpy as np

from tallyard.llm.arrays import lookup_sorted, hash64, sizes_to_offsets, segment_sums
from tallyard.llm.texts import Texts

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75

_SPACE = ord(" ")
# Letters that do not fit in 16 bits are mapped into the Unicode surrogate range, where they may collide.
_SURROGATES = range(0xD800, 0xE000)


def extract_character_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and the per-text offsets. Texts must be valid UTF-8.

    N-grams are zero-padded at the start of a text. Texts without letters produce no n-grams.
    """
    decoded = [f" {text.decode()} " for text in texts]
    offsets = sizes_to_offsets(np.fromiter(map(len, decoded), np.int64))
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<i4")
    symbol_table, is_letter = _symbol_tables(code_points)
    symbols = symbol_table[code_points]

    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]), np.diff(offsets)
    )
    symbols = symbols[keep_mask]
    offsets = sizes_to_offsets(segment_sums(keep_mask.astype(np.int32), offsets))

    padded = np.concatenate([np.zeros(ORDER - 1, np.uint16), symbols]).astype(">u2")
    grams = np.ndarray(len(symbols), ">u8", padded, strides=(2,)).astype(np.uint64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for length in range(1, ORDER):
        grams[starts + length - 1] &= suffix_mask(length)
    # The leading space of each text is only used as context.
    return np.delete(grams, starts), offsets - np.searchsorted(starts, offsets)


def _symbol_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each observed code point to its symbol and to whether it is a letter."""
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    symbol_table = np.full(len(is_present), _SPACE, np.uint16)
    is_letter = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lower = ord(chr(code_point).lower()[0])
            symbol_table[code_point] = (
                lower
                if lower < 1 << SYMBOL_BITS
                else _SURROGATES[lower % len(_SURROGATES)]
            )
            is_letter[code_point] = category == "L"
    return symbol_table, is_letter


def suffix_mask(length: int) -> np.uint64:
    """Return a bitmask selecting the last ``length`` symbols of an n-gram."""
    return np.uint64((1 << SYMBOL_BITS * length) - 1)


class SortedHashArray:
    """A key-value lookup table stored as two parallel arrays sorted by key hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = hash64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = np.append(values[order], default).astype(np.float32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[lookup_sorted(self._hashes, hash64(keys))]


class CharacterModel:
    """A character model for one language, built from the counts of its distinct highest-order n-grams.

    Each order subtracts ``DISCOUNT`` per n-gram and redistributes that mass to the next lower order. Lower orders use
    continuation counts (the number of distinct longer n-grams they occur in) instead of raw frequencies.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = grams, counts
        self._orders: dict[int, tuple[SortedHashArray, SortedHashArray]] = {}
        for length in range(ORDER, 0, -1):
            contexts, context_indices = np.unique(
                grams >> SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = SortedHashArray(
                grams, (counts - DISCOUNT) / totals[context_indices], default=0
            )
            backoff_weights = SortedHashArray(
                contexts, DISCOUNT * np.bincount(context_indices) / totals, default=1
            )
            self._orders[length] = discounted_probs, backoff_weights
            grams, counts = np.unique(
                grams & suffix_mask(length - 1), return_counts=True
            )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probability = np.full(len(grams), 0.5**SYMBOL_BITS)
        for length in range(1, ORDER + 1):
            discounted_probs, backoff_weights = self._orders[length]
            suffixes = grams & suffix_mask(length)
            probability = (
                discounted_probs[suffixes]
                + backoff_weights[suffixes >> SYMBOL_BITS] * probability
            )
        return probability
