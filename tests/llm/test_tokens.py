"""Tests for encoding and decoding against the ``tokenizers`` library, and for sequence packing invariants."""

import hashlib
import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.errors import SourceError
from tallyard.llm import jobs
from tallyard.llm.backtracking import BacktrackingEncoder
from tallyard.llm.bpe import (
    DEFAULT_TOKENIZER,
    decode_tokens,
    encode_texts,
    parse_vocabulary,
)
from tallyard.llm.corpus import read_table
from tallyard.llm.genetic import Island
from tallyard.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tallyard.llm.texts import Texts
from tests.llm.corpora import create_df, edge_case_rows, add_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"'stmd 1²!é😀\n\t\x00\x1c\x85 　́",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return parse_vocabulary(json.loads(tokenizer_file.read_text()))


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_valid_packing(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_edge_case_texts_match_reference_ids_and_round_trip(library, vocabulary, texts):
    ids, offsets = vocabulary.encode(Texts.of(pa.array(texts, pa.string())))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library.encode(text).ids for text in texts
    ]
    assert [text.decode() for text in vocabulary.decode(ids, offsets)] == texts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = BacktrackingEncoder(merges)
    for _ in range(30):
        parts = rng.choices([b"a", b"b"], k=rng.randint(1, 40))
        ranks, _ = encoder.encode([b"".join(parts)])
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert [encoder.tokens[rank] for rank in ranks] == parts


def test_edge_case_rows_and_very_long_word_round_trip_without_shuffle(spark, library):
    rows = [*edge_case_rows(), (11, "ab" * 50_000), (12, " " * 5000)]
    documents = add_conflicting_columns(
        create_df(spark, rows), "token_ids", "decoded_text"
    )
    result = decode_tokens(encode_texts(documents))
    assert "Exchange" not in physical_plan(result)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert collect_rows(result, "doc_id", "token_ids", "decoded_text") == expected
    assert decode_tokens(encode_texts(documents.limit(0))).collect() == []


def test_invalid_ids_decode_like_reference_tokenizer(spark, library):
    partial_emoji = library.encode("😀").ids[:1]
    df = create_df(
        spark,
        [(None,), ([],), ([64, None, -5, 999_999, 65],), (partial_emoji,)],
        "token_ids array<int>",
    )
    assert [row.decoded_text for row in decode_tokens(df).collect()] == [
        "",
        "",
        "ab",
        library.decode(partial_emoji),
    ]


def test_rejects_unsupported_tokenizer(tokenizer_file):
    with pytest.raises(SourceError, match="byte-level"):
        parse_vocabulary(
            json.loads(tokenizer_file.read_text())
            | {"normalizer": {"type": "Lowercase"}}
        )


def test_round_trip_job_matches_reference_digests(spark, small_dir, library):
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        ids = library.encode(row.text).ids
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (serialize_token_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(jobs.token_round_trip(spark, small_dir)), expected)


def test_packing_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, medium_dir, library
):
    expected = []
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = [*library.encode(row.text).ids, 2]
        for piece, (start, end) in enumerate(
            pairwise([0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)])
        ):
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(serialize_token_ids(ids[start:end])),
                )
            )
    rows = jobs.packed_pieces(spark, medium_dir).collect()
    assert_same_rows((row[:5] for row in rows), expected)
    assert assert_valid_packing(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_packing_and_assembly_preserve_all_tokens_of_edge_case_rows(spark, library):
    rows = [*edge_case_rows(), (11, "a" + " a" * 62), (12, "a" + " a" * 63)]
    pieces = add_conflicting_columns(
        split_into_pieces(
            add_conflicting_columns(create_df(spark, rows), "piece"), 64, end_token=2
        ),
        "offset",
    )
    packed_df = pack_pieces(
        pieces, 64, evolution=EvolutionConfig(shard_pieces=500, epochs=2, generations=1)
    )
    lengths = {
        doc_id: collect_rows(
            packed_df.filter(f"doc_id = {doc_id}").orderBy("piece"), "length"
        )
        for doc_id in (1, 11, 12)
    }
    assert lengths == {1: [(1,)], 11: [(64,)], 12: [(1,), (64,)]}
    sequences = assemble_sequences(packed_df).collect()
    assert assert_valid_packing(packed_df.collect(), 64) == len(sequences)
    tokens = np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4")
    assert Counter(tokens.tolist()) == Counter(
        token for _, text in rows for token in [*library.encode(text or "").ids, 2]
    )
    assert pack_pieces(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SourceError, match="1 piece"):
        pack_pieces(create_df(spark, [(3,), (length,)], "length int"), 10)


def test_evolved_packing_uses_fewer_bins_than_initial_population():
    rng = np.random.default_rng(3)
    island = Island(np.sort(rng.integers(250, 500, 120))[::-1], 1000, rng)
    initial_population = island.founders(4)
    best = island.evolve(initial_population, size=8, generations=300)[0]
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert island.cost(best)[0] < island.cost(initial_population[0])[0]
    assert (
        best.min() == 0
        and 0 < island.fills(best).min()
        and island.fills(best).max() <= 1000
    )
