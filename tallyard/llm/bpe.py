"""Byte-level BPE encoding and decoding of a corpus. Token ids match those of the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.errors import ConfigurationError, SourceError
from tallyard.llm.arrays import sizes_to_offsets, chunk_ranges
from tallyard.llm.backtracking import BacktrackingEncoder
from tallyard.llm.pretokenizer import Pretokenizer
from tallyard.llm.tasks import broadcast_model, sanitize_utf8, with_arrow_columns
from tallyard.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
PIECE_CACHE_BYTES = 32 << 20

_BYTES_PER_SEARCH = 1 << 16


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle. No special tokens, truncation or padding apply.

    The ids are an array, or a binary value of little-endian 32-bit integers if ``packed`` is set. ``tokenizer_path``
    is a ``tokenizer.json`` readable from the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Null and empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and added tokens found in the text
    map to their own ids. Rows are encoded independently, so duplicate rows and null ids do not affect the result.
    """
    vocabulary = _broadcast_vocabulary(
        documents.sparkSession, _read_definition(tokenizer_path)
    )

    def encode_batch(column: pa.Array) -> tuple:
        ids, offsets = vocabulary.value.encode(Texts.of(column))
        if packed:
            return Texts(
                ids.astype("<u4").tobytes(), offsets * ID_BYTES
            ).column(), np.diff(offsets)
        return pa.LargeListArray.from_arrays(offsets, ids), np.diff(offsets)

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_arrow_columns(
        documents, output_schema, encode_batch, sanitize_utf8(text_column)
    )


def decode_tokens(
    df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column from the array or packed token ids produced by ``encode_texts``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and incomplete characters become U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(
        df.sparkSession, _read_definition(tokenizer_path)
    )

    def decode_batch(column: pa.Array) -> tuple:
        if pa.types.is_nested(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        else:
            packed = Texts.of(column)
            ids, offsets = np.frombuffer(packed.data, "<u4"), packed.offsets // ID_BYTES
        return (
            [
                text.decode(errors="replace")
                for text in vocabulary.value.decode(ids, offsets)
            ],
        )

    return with_arrow_columns(df, "decoded_text string", decode_batch, col(ids_column))


class Vocabulary:
    """A byte-level BPE tokenizer. Caches the ids of recent pre-tokenized pieces, since most repeat within a corpus."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added_tokens: dict[bytes, int],
    ):
        self._added = added_tokens
        self._pretokenizer = Pretokenizer(self._added)
        self._encoder = BacktrackingEncoder(merges)
        self._id_of_rank = np.array(
            [ids[token] for token in self._encoder.tokens], np.int32
        )

        # The last entry of the lookup table is an empty token, used as the fallback for unknown ids.
        by_id = {
            token_id: token for token, token_id in [*ids.items(), *self._added.items()]
        }
        self._token_table = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.large_binary()
        )
        self._forget_pieces()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        boundaries = self._pretokenizer.boundaries(texts)
        pieces = Texts(texts.data, boundaries).column().dictionary_encode()
        piece_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            piece_ids.values.to_numpy(),
            piece_ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode each range of ids to bytes using the token lookup table."""
        unknown_id = len(self._token_table) - 1
        tokens = Texts.of(
            self._token_table.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return Texts(tokens.data, tokens.offsets[offsets])

    def _forget_pieces(self) -> None:
        self._pieces = pa.array(list(self._added), pa.large_binary())
        self._piece_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.large_list(pa.int32())
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._piece_ids.nbytes > PIECE_CACHE_BYTES:
            self._forget_pieces()
        matches = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(cache_misses)) + len(
            self._pieces
        )
        encoded = [self._piece_ids]
        for start, end in chunk_ranges(
            pc.binary_length(cache_misses).to_numpy(), _BYTES_PER_SEARCH
        ):
            ranks, offsets = self._encoder.encode(
                list(Texts.of(cache_misses[start:end]))
            )
            encoded.append(
                pa.LargeListArray.from_arrays(offsets, self._id_of_rank[ranks])
            )
        self._pieces, self._piece_ids = pa.concat_arrays(
            [self._pieces, cache_misses]
        ), pa.concat_arrays(encoded)
        return self._piece_ids.take(cache_indices)


def parse_vocabulary(definition: dict) -> Vocabulary:
    """Build a tokenizer from a parsed ``tokenizer.json``. Raises ``SourceError`` unless it is plain byte-level BPE."""
    _require_plain_byte_bpe(definition)
    alphabet = _byte_alphabet()
    model = definition["model"]

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    added_tokens = {
        token["content"]: token["id"] for token in definition.get("added_tokens", [])
    }
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merges = [
        tuple(map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge))
        for merge in model["merges"]
    ]
    _validate_merges(merges, ids)
    return Vocabulary(
        ids,
        merges,
        {token.encode(): token_id for token, token_id in added_tokens.items()},
    )


def _read_definition(tokenizer_path: str | None) -> str:
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "name a tokenizer file, or set TOKENIZER_DIR to a folder with "
            + DEFAULT_TOKENIZER
        )
    return Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def _broadcast_vocabulary(spark: SparkSession, definition: str) -> Broadcast:
    return broadcast_model(spark, parse_vocabulary(json.loads(definition)))


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from token characters to bytes. Unprintable bytes are stored as U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(unprintable, 256))


def _require_plain_byte_bpe(definition: dict) -> None:
    model = definition["model"]
    pretokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in definition.get("added_tokens", [])
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise SourceError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )


def _validate_merges(merges: list[tuple[bytes, bytes]], ids: dict[bytes, int]) -> None:
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise SourceError(
                f"the merge of {left!r} and {right!r} is repeated or comes before one of its parts"
            )
        known_tokens.add(left + right)
    if not known_tokens <= ids.keys():
        raise SourceError("the vocabulary lacks a byte or the result of a merge")
