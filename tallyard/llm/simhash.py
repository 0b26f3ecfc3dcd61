"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code blocking keys.

Fingerprints are deduplicated first, so exact copies add no further work. Distinct fingerprints are grouped by blocking
key and verified by Hamming distance. Each task emits only a spanning forest of the edges it finds, never all pairs.
Hot keys are split into tiles, and every tile pair is verified separately, so no edge is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyard.llm.arrays import lookup_sorted, members, hash64, is_run_start
from tallyard.llm.golay import FuzzyKeys
from tallyard.llm.tasks import (
    Batches,
    map_batches,
    broadcast_model,
    repartition_and_sort,
    temp_column_name,
    materialize_durably,
    utf8,
    with_arrow_columns,
    working_tables,
)
from tallyard.llm.texts import Texts
from tallyard.operators.core.graphs import connected_components
from tallyard.operators.core.joins import skew_join_aggregate

SHINGLE_SEED = 42
TILE_FINGERPRINTS = 2048
MAX_HOT_KEYS = 1 << 20

_SAMPLED_PER_TILE = 32
_SHINGLES_PER_CHUNK = 1 << 15
_MAX_BUFFERED_EDGES = 1 << 20


def with_simhash(
    documents: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Append each text's 64-bit ``fingerprint``: the bits set in over half of the XXH64 hashes of its shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(column: pa.Array) -> tuple:
        return (
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in Texts.of(column)),
                np.int64,
            ),
        )

    return with_arrow_columns(
        documents, "fingerprint long", compute_fingerprints, utf8(text_column)
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so null and blank texts share a group.
    Duplicate input rows are preserved. Rows with a null id are matched like any other; a group that contains only such
    rows has a null ``component_id``.
    """
    hashed = with_simhash(documents, shingle_words, text_column).select(
        col(id_column).alias("member"), "fingerprint"
    )
    return _with_min_member(hashed, max_distance).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving the input columns.

    Ties are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    member = struct(
        col(id_column).isNull().alias("nameless"),
        col(id_column).alias("id"),
        xxhash64(utf8(text_column)).alias("variant"),
    )
    hashed = with_simhash(documents, shingle_words, text_column).select(
        member.alias("member"), "fingerprint"
    )
    join_key = temp_column_name()
    representatives = (
        _with_min_member(hashed, max_distance)
        .filter("member = first")
        .select(col("member").alias(join_key))
    )
    representatives = materialize_durably(representatives, "staying")
    # Cast to the exact materialized type so that the join can reuse the shuffle from dropDuplicates.
    keyed = documents.withColumn(
        join_key, member.cast(representatives.schema[join_key].dataType)
    )
    return (
        keyed.dropDuplicates([join_key])
        .join(representatives, join_key, "left_semi")
        .drop(join_key)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_FINGERPRINTS
) -> DataFrame:
    """Build ``(source, target)`` edges over deduplicated fingerprints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    """
    fuzzy = FuzzyKeys(max_distance)
    hot_keys = broadcast_model(
        fingerprints.sparkSession, _detect_hot_keys(fingerprints, fuzzy, tile_size)
    )

    def generate_tiled_keys(batches: Batches) -> Iterator[tuple]:
        return (
            _replicate_to_tile_pairs(*keyed, *hot_keys.value)
            for keyed in _generate_blocking_keys(batches, fuzzy)
        )

    keyed = map_batches(
        fingerprints,
        "key long, meeting long, side byte, fingerprint long",
        generate_tiled_keys,
    )
    verify = partial(_find_verified_edges, max_distance=max_distance)
    return map_batches(
        repartition_and_sort(keyed, ["key", "meeting"]),
        "source long, target long",
        verify,
    ).distinct()


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _with_min_member(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Append ``first``, the minimum member of the connected component, to each ``(member, fingerprint)`` row."""
    hashed = materialize_durably(hashed, "fingerprints")
    with working_tables(hashed.sparkSession) as materialize_temp:
        deduplicated = materialize_temp(
            hashed.groupBy("fingerprint").agg(F.min("member").alias("member")),
            "classes",
        )
        edges = materialize_temp(
            build_fingerprint_edges(deduplicated.select("fingerprint"), max_distance),
            "links",
        )
        components = connected_components(edges, materialize_temp).toDF(
            "fingerprint", "component"
        )
        labelled = deduplicated.join(components, "fingerprint", "left")
        labelled = materialize_durably(
            labelled.withColumn("component", coalesce("component", "fingerprint")),
            "components",
        )
    min_members = labelled.groupBy("component").agg(F.min("member").alias("first"))
    by_fingerprint = skew_join_aggregate(
        labelled.drop("member"), min_members, "component"
    ).drop("component")
    return hashed.join(by_fingerprint, "fingerprint").select(
        "member", "fingerprint", "first"
    )


def _generate_blocking_keys(
    batches: Batches, fuzzy: FuzzyKeys
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        keyed
        for batch in batches
        for keyed in fuzzy.of(batch["fingerprint"].to_numpy())
    )


def _detect_hot_keys(
    fingerprints: DataFrame, fuzzy: FuzzyKeys, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hot keys and their tile counts, estimated from a sample. This only affects load balancing."""
    sample_modulus = max(1, tile_size // _SAMPLED_PER_TILE)
    sample = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    )
    hot_keys = (
        map_batches(
            sample,
            "key long, fingerprint long",
            partial(_generate_blocking_keys, fuzzy=fuzzy),
        )
        .groupBy("key")
        .agg(ceil(count("*") * sample_modulus / tile_size).alias("tiles"))
        .filter("tiles > 2")
        .orderBy(desc("tiles"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )
    return hot_keys["key"].to_numpy(), hot_keys["tiles"].to_numpy()


def _replicate_to_tile_pairs(
    keys: np.ndarray,
    fingerprints: np.ndarray,
    hot_keys: np.ndarray,
    hot_tile_counts: np.ndarray,
) -> tuple:
    """Replicate each fingerprint to every tile pair of its key that includes its own tile. Most keys have one tile."""
    tile_counts = np.append(hot_tile_counts, 1)[lookup_sorted(hot_keys, keys)]
    row, other_tile = members(tile_counts)
    tile = (hash64(fingerprints).view(np.int64) % tile_counts)[row]
    return (
        keys[row],
        np.minimum(tile, other_tile) << 32 | np.maximum(tile, other_tile),
        np.sign(tile - other_tile),
        fingerprints[row],
    )


def _rebatch_by_tile_pair(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield batches aligned to tile pair boundaries, along with a group id for each row's tile pair."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_ids = np.cumsum(
            is_run_start(rows["key"].to_numpy(), rows["meeting"].to_numpy())
        )
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        yield group_ids[:last_group_start], rows[:last_group_start]
        pending = [rows[last_group_start:]]
    for rows in pending:
        yield np.zeros(len(rows), np.int64), rows


def _find_verified_edges(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    edges = [np.empty((2, 0), np.int64)]
    buffered_count = 0
    for group_ids, rows in _rebatch_by_tile_pair(batches):
        fingerprints = rows["fingerprint"].to_numpy()
        side = rows["side"].to_numpy()
        group_ids = np.append(group_ids, -1)
        left = np.arange(len(rows))
        offset = 1
        while len(left := left[group_ids[left] == group_ids[left + offset]]):
            hamming_distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matches = left[hamming_distances <= max_distance]
            matches = matches[side[matches] + side[matches + offset] == 0]
            edges.append(fingerprints[np.stack([matches, matches + offset])])
            buffered_count = buffered_count + len(matches)
            offset = offset + 1
            if buffered_count >= _MAX_BUFFERED_EDGES:
                yield _contract_to_stars(np.hstack(edges))
                edges, buffered_count = edges[:1], 0
    yield _contract_to_stars(np.hstack(edges))


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to stars that connect the minimum node of each component to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (
        endpoints := parent[endpoints[:, parent[endpoints[0]] != parent[endpoints[1]]]]
    ).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[np.stack([parent[non_roots], non_roots])]
