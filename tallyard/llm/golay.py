"""Fuzzy-match keys for 64-bit fingerprints using the perfect (23, 12) Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23 neighbours
yields one or six codeword indices. Two words within distance 2 share a neighbour, and therefore an index.

A fingerprint is split into six blocks, paired into three segments. A probe decodes one segment and appends other blocks
that must match exactly, which makes the keys long enough for billions of fingerprints. Probes are chosen so that, for
any distribution of the allowed bit errors, some probe has at most two in its segment and none in its exact blocks.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement

import numpy as np

from tallyard.llm.arrays import hash64

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
SEGMENT_ERRORS = 2

# Start bit of each block, followed by the end of the last block.
BLOCK_EDGES = (0, 11, 22, 33, 43, 54, 64)
BLOCKS, SEGMENTS = range(6), range(3)

Probe = tuple[int, tuple[int, ...]]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. The syndrome of a codeword is 0."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (GENERATOR << shift)
    return words


class GolayCode:
    """Syndrome decoder for the Golay code. A codeword's index is its leading 12 bits."""

    def __init__(self):
        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        error_patterns = np.array(
            [
                sum(masks)
                for weight in range(4)
                for masks in combinations(bit_masks, weight)
            ]
        )
        error_patterns = error_patterns[np.argsort(syndromes(error_patterns))]
        bit_flips = np.array([0, *bit_masks])
        correction_masks = (
            bit_flips
            ^ error_patterns[
                np.arange(len(error_patterns))[:, None] ^ syndromes(bit_flips)
            ]
        )
        self._corrections = np.full((len(error_patterns), 6), -1)
        for row, corrections in zip(
            self._corrections, map(np.unique, correction_masks >> CHECK_BITS)
        ):
            row[: len(corrections)] = corrections

    def nearby_indices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each word and its one-bit neighbours, returning parallel arrays of row and codeword indices."""
        corrections = self._corrections[syndromes(words)]
        rows, columns = np.nonzero(corrections >= 0)
        return rows, words[rows] >> CHECK_BITS ^ corrections[rows, columns]


def probes_for(max_distance: int) -> list[Probe]:
    """Greedily select ``(segment, exact blocks)`` probes that cover every error distribution, maximising key length."""

    def covers(probe: Probe, errors: Counter) -> bool:
        segment, blocks = probe
        return errors[2 * segment] + errors[
            2 * segment + 1
        ] <= SEGMENT_ERRORS and not any(map(errors.get, blocks))

    for num_exact_blocks in (2, 1, 0):
        uncovered = list(
            map(Counter, combinations_with_replacement(BLOCKS, max_distance))
        )
        candidates = [
            (segment, exact_blocks)
            for segment in SEGMENTS
            for exact_blocks in combinations(
                [block for block in BLOCKS if block // 2 != segment], num_exact_blocks
            )
        ]
        if all(
            any(covers(probe, errors) for probe in candidates) for errors in uncovered
        ):
            selected = []
            while uncovered:
                selected.append(
                    max(
                        candidates,
                        key=lambda probe: sum(
                            covers(probe, errors) for errors in uncovered
                        ),
                    )
                )
                uncovered = [
                    errors for errors in uncovered if not covers(selected[-1], errors)
                ]
            return selected
    raise ValueError(
        f"three Golay segments cannot absorb {max_distance} differing bits; the most is 8"
    )


class FuzzyKeys:
    """Generates blocking keys. Fingerprints within ``max_distance`` bits always share a key; others rarely do."""

    def __init__(self, max_distance: int):
        self._code = GolayCode()
        self._probes = probes_for(max_distance)

    def of(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of keys and their fingerprints for each probe."""
        bits = fingerprints.view(np.uint64)
        for probe_id, (segment, exact_blocks) in enumerate(self._probes):
            words = (bits & _block_mask(2 * segment, 2 * segment + 1)) >> BLOCK_EDGES[
                2 * segment
            ]
            rows, codeword_indices = self._code.nearby_indices(words.view(np.int64))
            exact_hashes = hash64(bits & _block_mask(*exact_blocks)).view(np.int64)
            yield exact_hashes[rows] ^ (
                probe_id << INDEX_BITS | codeword_indices
            ), fingerprints[rows]


def _block_mask(*blocks: int) -> np.uint64:
    return np.uint64(
        sum(
            (1 << BLOCK_EDGES[block + 1]) - (1 << BLOCK_EDGES[block])
            for block in blocks
        )
    )
