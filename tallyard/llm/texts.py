"""A batch of texts stored in one contiguous buffer, with byte-level and word-level views."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import chain_hashes, members, sizes_to_offsets, segment_sums

# Lookup table for ``bytes.translate``: 0 for ASCII whitespace (space, tab, LF, VT, FF, CR), 1 for all other bytes.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))


class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as a uint8 array, optionally mapped through a 256-entry translation table."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte ranges as a binary column. Ranges may overlap."""
        parts = map(self.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        return Texts(b"".join(parts), sizes_to_offsets(ends - starts)).column()


class ByteSequences:
    """Byte-level view of texts. Text ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    def __init__(self, texts: Texts):
        self.texts, self.offsets = texts, texts.offsets

    def values(self) -> np.ndarray:
        """Return the numeric value of each byte."""
        return self.texts.codes()

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each byte range."""
        return self.texts.slices(starts, ends)


class WordSequences:
    """Word-level view of texts. A word is a maximal run of bytes that ``word_byte_table`` maps to 1.

    Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive); ``starts`` and ``ends`` are byte offsets.
    """

    def __init__(self, texts: Texts, word_byte_table: bytes = NOT_WHITE_SPACE):
        in_word = texts.codes(word_byte_table).view(bool)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[texts.offsets] = True
        self.texts = texts
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __getitem__(self, index: int) -> bytes:
        return self.texts.data[self.starts[index] : self.ends[index]]

    def values(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.texts.data), "<u8", self.texts.data + bytes(8), strides=(1,)
        )
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = members(chunk_counts)
        chunk_starts = self.starts[word_idx] + (chunk_idx << 3)
        remaining_bytes = (self.ends[word_idx] - chunk_starts).view(np.uint64)
        masked_chunks = uint64_view[chunk_starts] & np.uint64(2**64 - 1) >> (
            64 - (np.minimum(remaining_bytes, 8) << 3)
        )
        return segment_sums(
            chain_hashes(remaining_bytes, masked_chunks), sizes_to_offsets(chunk_counts)
        )

    def column(self) -> pa.Array:
        """Return the words as a binary column."""
        words_and_gaps = Texts(
            self.texts.data,
            np.r_[0, np.stack([self.starts, self.ends], axis=1).ravel()],
        )
        return words_and_gaps.column().take(np.arange(1, len(words_and_gaps), 2))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each range of word indices, including the whitespace between words."""
        return self.texts.slices(self.starts[starts], self.ends[ends - 1])
