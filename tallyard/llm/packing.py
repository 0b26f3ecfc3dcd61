"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so every shard has the same length
distribution and packs about as efficiently as the whole corpus would. Each shard is packed by an island-model genetic
algorithm, with one Spark group per island. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring topology.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.errors import SourceError
from tallyard.llm.bpe import ID_BYTES, encode_texts
from tallyard.llm.genetic import Island
from tallyard.llm.tasks import (
    Batches,
    iter_groups,
    map_batches,
    repartition_and_sort,
    temp_column_name,
    materialize_durably,
)
from tallyard.sources.scratch import temporary_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SHARDS_PER_POOL = 256

_INDIVIDUAL_SCHEMA = (
    "shard long, island int, sizes binary, packing binary, bins long, spread long"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters. Packing is deterministic for the same settings, pieces and partitioning."""

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    generations: int = 8
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_token`` and return one row per piece.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and all others are full.
    The columns are the id, a zero-based ``piece``, ``start``, ``length`` and ``token_ids`` as little-endian 32-bit
    integers. A null or empty text yields only the end token. Duplicate rows and rows with a null id are kept.
    """
    encoded_df = encode_texts(documents, tokenizer_path, text_column, packed=True)
    ids_with_eos = concat("token_ids", lit(end_token.to_bytes(ID_BYTES, "little")))
    return (
        encoded_df.select(
            col(id_column).alias("id"), ids_with_eos.alias("ids"), "n_tokens"
        )
        .withColumn(
            "piece", expr(f"explode(sequence(0, int(n_tokens DIV {capacity})))")
        )
        .withColumn(
            "end", expr(f"n_tokens % {capacity} + 1 + bigint(piece) * {capacity}")
        )
        .withColumn("start", expr(f"greatest(end - {capacity}, 0)"))
        .select(
            col("id").alias(id_column),
            "piece",
            "start",
            expr("end - start AS length"),
            expr(
                f"substring(ids, int(start * {ID_BYTES} + 1), int((end - start) * {ID_BYTES})) AS token_ids"
            ),
        )
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    length_column: str = "length",
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces into as few sequences as the search finds, appending ``sequence_id`` and ``offset`` columns.

    Each sequence holds at most ``capacity`` contiguous tokens, longest piece first. Every row is placed, including
    duplicates. Raises ``SourceError`` if a length is null, below 1 or above the capacity. The search uses only lengths.
    """
    size_column = temp_column_name()
    shard_column = temp_column_name()
    slot_column = temp_column_name()
    with temporary_table(
        pieces_df.withColumn(size_column, col(length_column).cast("int")), "pieces"
    ) as staged_df:
        num_pieces, num_valid = staged_df.agg(
            count("*"), count_if(col(size_column).between(1, capacity))
        ).first()
        if num_valid < num_pieces:
            raise SourceError(
                f"{num_pieces - num_valid} piece(s) have no length between 1 and {capacity}"
            )
        sharded_df = materialize_durably(
            _assign_shards(
                staged_df,
                num_pieces,
                size_column,
                shard_column,
                slot_column,
                evolution.shard_pieces,
            ),
            "dealt",
        )

    sorted_sizes = sort_array(collect_list(size_column), asc=False)
    packings_df = _evolve(
        sharded_df.groupBy(col(shard_column).alias("shard")).agg(
            sorted_sizes.alias("sizes")
        ),
        capacity,
        evolution,
    )
    placements_df = map_batches(
        packings_df,
        "shard long, slot int, sequence_id long, offset long",
        _decode_placements,
    )
    placements_df = placements_df.toDF(
        shard_column, slot_column, "sequence_id", "offset"
    )
    return (
        sharded_df.drop(size_column, "sequence_id", "offset")
        .join(placements_df, [shard_column, slot_column])
        .drop(shard_column, slot_column)
    )


def build_packing_plan(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each piece's placement with a checksum of its token ids. The token ids themselves are not shuffled."""
    pieces_df = split_into_pieces(documents, capacity, tokenizer_path=tokenizer_path)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        capacity,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``token_ids`` and ``piece_lengths`` for an attention mask."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(`offset`, length, token_ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.length AS piece_lengths",
        )
    )


def _assign_shards(
    pieces_df: DataFrame,
    num_pieces: int,
    size_column: str,
    shard_column: str,
    slot_column: str,
    pieces_per_shard: int,
) -> DataFrame:
    """Assign each piece a shard and slot. Pieces are hashed into pools, then sharded round-robin within each pool."""
    num_pools = max(1, math.ceil(num_pieces / (pieces_per_shard * SHARDS_PER_POOL)))
    shards_per_pool = max(1, math.ceil(num_pieces / (pieces_per_shard * num_pools)))
    pool_column = temp_column_name()
    hash_column = temp_column_name()
    keyed_df = pieces_df.withColumn(hash_column, xxhash64(struct("*").cast("string")))
    # Salt the hash with the row id from the materialized table, or duplicate rows would all land in one pool.
    keyed_df = keyed_df.withColumn(
        pool_column,
        pmod(xxhash64(hash_column, monotonically_increasing_id()), lit(num_pools)),
    )
    sorted_df = keyed_df.repartitionByRange(
        pool_column, size_column, hash_column
    ).sortWithinPartitions(pool_column, size_column, hash_column)
    sharded_df = sorted_df.withColumn(
        shard_column,
        col(pool_column) * shards_per_pool
        + monotonically_increasing_id() % shards_per_pool,
    )
    shard_window = Window.partitionBy(shard_column).orderBy(
        desc(size_column), hash_column
    )
    return sharded_df.withColumn(slot_column, row_number().over(shard_window) - 1).drop(
        pool_column, hash_column
    )


def _evolve(
    shards_df: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return each shard's best packing across all its islands."""
    population_df = shards_df.withColumn(
        "island", explode(sequence(lit(0), lit(evolution.islands - 1)))
    )
    for epoch in range(evolution.epochs):
        epoch_fn = partial(
            _run_epoch, epoch=epoch, capacity=capacity, evolution=evolution
        )
        population_df = map_batches(
            repartition_and_sort(population_df, ["shard", "island"]),
            _INDIVIDUAL_SCHEMA,
            epoch_fn,
        )
    best_df = population_df.groupBy("shard").agg(
        expr("min(struct(bins, spread, packing, sizes)) AS best")
    )
    return materialize_durably(
        best_df.select("shard", "best.sizes", "best.packing"), "packings"
    )


def _run_epoch(
    batches: Batches, epoch: int, capacity: int, evolution: EvolutionConfig
) -> Iterator[list]:
    """Yield each island's population after one epoch, plus a copy of its best packing keyed to the next island."""
    for (shard_id, island_id), group_batches in iter_groups(batches, "shard", "island"):
        batch = pa.concat_batches(list(group_batches))
        sizes = (
            _decode_int32(batch["sizes"][0].as_py())
            if epoch
            else batch["sizes"][0].values.to_numpy()
        )
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            population = [
                _decode_int32(packing)
                for packing in sorted(batch["packing"].to_pylist())
            ]
        else:
            population = island.founders(evolution.population)
        population = island.evolve(
            population, evolution.population, evolution.generations
        )
        assignments = [
            *((island_id, packing) for packing in population),
            ((island_id + 1) % evolution.islands, population[0]),
        ]
        yield list(
            zip(
                *(
                    (
                        shard_id,
                        target_id,
                        _encode_int32(sizes),
                        _encode_int32(packing),
                        *island.cost(packing),
                    )
                    for target_id, packing in assignments
                )
            )
        )


def _decode_placements(batches: Batches) -> Iterator[tuple]:
    for solution in (row for batch in batches for row in batch.to_pylist()):
        sizes = _decode_int32(solution["sizes"])
        packing = _decode_int32(solution["packing"])
        slots = np.argsort(packing, kind="stable")
        bins = packing[slots]
        prefix_sums = np.cumsum(sizes[slots]) - sizes[slots]
        offsets = prefix_sums - prefix_sums[np.searchsorted(bins, bins)]
        yield np.full(len(slots), solution["shard"]), slots, solution[
            "shard"
        ] << 32 | bins, offsets


def _encode_int32(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def _decode_int32(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<i4").astype(np.int64)
