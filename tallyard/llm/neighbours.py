"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Vectors and queries are range-partitioned and sorted together on each curve, which gives every query a position among
the vectors. Each query is scored against the vectors in a window around each of its positions, and the top candidates
from all windows are merged. The required window size depends on how clustered the vectors are, so it is calibrated:
brute-force search gives the ground truth for a sample of queries, and the window is sized to meet the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyard.llm.hilbert import HilbertCurves
from tallyard.llm.tasks import (
    Batches,
    Materializer,
    iter_groups,
    map_batches,
    broadcast_model,
    repartition_and_sort,
    materialize_durably,
    with_arrow_columns,
    working_tables,
)
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.operators.core.ordering import top_k_per_group
from tallyard.session import shuffle_partitions, create_literal_df

log = logging.getLogger(__name__)

MIN_WINDOW = 64

_BLOCK_COMPONENTS = 1 << 21
_SCORES_PER_CHUNK = 1 << 21
_CANDIDATE_SCHEMA = "probe long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. The curves are fitted on ``fit_sample`` vectors; all vectors are indexed.

    ``window`` is the number of vectors to search on each side of a query. If unset, it is calibrated to reach the
    target ``recall`` on a sample of ``trial_queries`` queries.
    """

    curves: int = 8
    recall: float = 0.95
    window: int | None = None
    fit_sample: int = 4096
    trial_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    The vector with the query's own id is excluded. The score is the double-precision inner product, summed in component
    order; ties go to the smaller id. Rows are dropped if the id is null, or if the vector is null, all zeros, has a null
    or non-finite component, or does not have the most common dimension. Duplicate ids keep the lexicographically
    smallest vector. The result is empty if there are no vectors or no queries.
    """
    spark = vectors_df.sparkSession
    vectors_df, queries_df = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (vectors_df, queries_df)
    )
    max_norm = expr("max(aggregate(vector, 0D, (norm, x) -> hypot(norm, x))) AS norm")
    stats_df = vectors_df.groupBy(size("vector").alias("length")).agg(
        F.count("*").alias("rows"), max_norm
    )
    stats = stats_df.orderBy(desc("rows"), "length").first()
    if stats is None:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    vectors_df, queries_df = (
        _deduplicate_by_id(df.filter(size("vector") == stats.length))
        for df in (vectors_df, queries_df)
    )

    # Duplicate vectors always tie, so only the first k + 1 can appear in a result. Duplicate queries are searched once.
    index_df = top_k_per_group(vectors_df, ["vector"], ["id"], k + 1, "copy").select(
        "id", "vector", lit(False)
    )
    probes_df = (
        queries_df.groupBy("vector")
        .agg(F.min("id").alias("id"))
        .select("id", "vector", lit(True))
    )
    with working_tables(spark) as materialize:
        points_df = materialize(
            index_df.union(probes_df).toDF("id", "vector", "is_query"), "points"
        )
        neighbours_df = materialize_durably(
            _neighbour_lists(points_df, stats, k, config, materialize), "neighbours"
        )

    non_self_matches = expr(
        "transform(filter(found, one -> one.vec_id != id), one -> struct(-one.score AS cost, one))"
    )
    return (
        skew_join_aggregate(queries_df, neighbours_df, "vector")
        .select("id", posexplode(F.slice(sort_array(non_self_matches), 1, k)))
        .selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.one.vec_id", "col.one.score"
        )
    )


def _neighbour_lists(
    points_df: DataFrame,
    stats: Row,
    k: int,
    config: SearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return each query ``vector`` with its top k + 1 candidates in ``found``, since one may be a self-match."""
    sample = _to_matrix(
        _collect_sample(points_df.filter("NOT is_query"), config.fit_sample)[
            "vector"
        ].combine_chunks()
    )
    positions_df = _compute_curve_positions(
        points_df,
        HilbertCurves(sample, stats.norm, config.curves, config.seed),
        materialize,
    )
    window = max(
        config.window or _calibrate_window(points_df, positions_df, k, config), k + 1
    )
    log.info(
        "searching %d of %d vectors to each side, on %d curves",
        window,
        stats.rows,
        config.curves,
    )
    candidates_df = _search_windows(
        points_df.join(positions_df, ["is_query", "id"]),
        window,
        stats.rows,
        stats.length,
        k + 1,
    )
    top_k_df = (
        _top_k_per_query(candidates_df.distinct(), k + 1)
        .groupBy("probe")
        .agg(expr("collect_list(struct(vec_id, score)) AS found"))
    )
    return (
        points_df.filter("is_query")
        .join(top_k_df, col("id") == col("probe"))
        .select("vector", "found")
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    ).filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _collect_sample(points_df: DataFrame, sample_size: int) -> pa.Table:
    return points_df.orderBy(xxhash64("id")).limit(sample_size).toArrow()


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _top_k_per_query(candidates_df: DataFrame, count: int) -> DataFrame:
    return top_k_per_group(
        candidates_df, ["probe"], [desc("score"), "vec_id"], count, "rank"
    )


def _compute_curve_positions(
    points_df: DataFrame, curves: HilbertCurves, materialize: Materializer
) -> DataFrame:
    """Compute each point's ``positions``: the number of preceding vectors on each curve, excluding queries."""

    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> tuple:
        curve_keys = curves.keys(
            _to_matrix(vectors), is_query.to_numpy(zero_copy_only=False)
        )
        return (
            pa.FixedSizeListArray.from_arrays(curve_keys.ravel(), curve_keys.shape[1]),
        )

    sort_keys = ["curve", "key", "tie", desc("is_query"), "id"]
    sorted_df = (
        with_arrow_columns(
            points_df, "keys array<long>", compute_keys, col("vector"), col("is_query")
        )
        .select(
            "id",
            "is_query",
            F.hash("vector").alias("tie"),
            posexplode("keys").alias("curve", "key"),
        )
        .repartitionByRange(shuffle_partitions(points_df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("run"), "curve", "id", "is_query")
    )
    sorted_df = materialize(
        map_batches(
            sorted_df,
            "run int, curve int, id long, is_query boolean, before long",
            _count_preceding_vectors,
        ),
        "curves",
    )
    partition_offset = F.sum("vectors").over(
        Window.partitionBy("curve").orderBy("run")
    ) - col("vectors")
    partition_sizes_df = sorted_df.groupBy("curve", "run").agg(
        expr("count_if(NOT is_query) AS vectors")
    )
    return materialize(
        sorted_df.join(
            materialize(
                partition_sizes_df.withColumn("earlier", partition_offset), "runs"
            ),
            ["curve", "run"],
        )
        .groupBy("is_query", "id")
        .agg(
            expr(
                "sort_array(collect_list(struct(curve, earlier + before AS position))).position AS positions"
            )
        ),
        "positions",
    )


def _count_preceding_vectors(batches: Batches) -> Iterator[list]:
    for _, group_batches in iter_groups(batches, "run", "curve"):
        running_count = 0
        for batch in group_batches:
            is_vector = ~batch["is_query"].to_numpy(zero_copy_only=False)
            yield [*batch.columns, running_count + np.cumsum(is_vector) - is_vector]
            running_count += int(is_vector.sum())


def _calibrate_window(
    points_df: DataFrame, positions_df: DataFrame, k: int, config: SearchConfig
) -> int:
    """Return the window size that meets the target recall on sampled queries, counting a hit on any curve."""
    query_sample = _collect_sample(
        points_df.filter("is_query"), config.trial_queries
    ).combine_chunks()
    if not len(query_sample):
        return MIN_WINDOW
    broadcast_queries = broadcast_model(
        points_df.sparkSession, query_sample.to_batches()[0]
    )

    def brute_force_search(batches: Batches) -> Iterator[tuple]:
        return (
            candidates
            for block in batches
            for candidates in _top_k_in_block(broadcast_queries.value, block, k + 1)
        )

    candidates_df = map_batches(
        points_df.filter("NOT is_query"), _CANDIDATE_SCHEMA, brute_force_search
    )
    ground_truth_df = _top_k_per_query(candidates_df.filter("probe != vec_id"), k)
    query_positions_df = positions_df.filter("is_query").selectExpr(
        "id AS probe", "positions AS asked_at"
    )
    vector_positions_df = positions_df.filter("NOT is_query").selectExpr(
        "id AS vec_id", "positions"
    )
    min_distance = expr(
        "array_min(zip_with(asked_at, positions, (one, other) -> abs(one - other))) AS apart"
    )
    # Both broadcasts have at most k rows per sampled query.
    pairs_df = query_positions_df.join(broadcast(ground_truth_df), "probe")
    distances = (
        vector_positions_df.join(broadcast(pairs_df), "vec_id")
        .select(min_distance)
        .toArrow()["apart"]
        .to_numpy()
    )
    return max(
        MIN_WINDOW, math.ceil(np.quantile(np.append(distances, 0), config.recall))
    )


def _search_windows(
    points_df: DataFrame, window: int, num_vectors: int, dimension: int, count: int
) -> DataFrame:
    """Split each curve into blocks of vectors, and score each query against the blocks that its window overlaps."""
    block_size = max(1, min(window // 2, _BLOCK_COMPONENTS // dimension))
    radius = when(col("is_query"), window).otherwise(0)
    start = greatest(col("position") - radius, lit(0))
    end = least(col("position") + radius, lit(num_vectors))
    blocks_df = (
        points_df.select(
            "id",
            "is_query",
            "vector",
            posexplode("positions").alias("curve", "position"),
        )
        .withColumn(
            "block",
            explode(sequence(floor(start / block_size), floor(end / block_size))),
        )
        .drop("position")
    )
    search_fn = partial(_search_blocks, count=count)
    return map_batches(
        repartition_and_sort(blocks_df, ["curve", "block"], "is_query"),
        _CANDIDATE_SCHEMA,
        search_fn,
    )


def _search_blocks(batches: Batches, count: int) -> Iterator[tuple]:
    """Buffer each block's vectors, which sort first, then score its queries against them batch by batch."""
    for _, group_batches in iter_groups(batches, "curve", "block"):
        block = []
        for batch in group_batches:
            num_vectors = batch["is_query"].false_count
            block = (
                [pa.concat_batches([*block, batch[:num_vectors]])]
                if num_vectors
                else block
            )
            if block and num_vectors < len(batch):
                yield from _top_k_in_block(batch[num_vectors:], block[0], count)


def _top_k_in_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, count: int
) -> Iterator[tuple]:
    """Yield the top ``count`` vectors in a block for each query.

    Candidates are selected by matrix multiplication. Its rounding error depends on a vector's position in the block, so
    the scores used for ranking and output are recomputed by summing in component order.
    """
    vectors = _to_matrix(block["vector"])
    ids = block["id"].to_numpy()
    count = min(count, len(ids))
    chunk_size = max(1, _SCORES_PER_CHUNK // len(ids))
    tolerance = 2 * vectors.shape[1] * np.finfo(np.float64).eps * np.abs(vectors).max()
    for chunk in (
        queries[start : start + chunk_size]
        for start in range(0, len(queries), chunk_size)
    ):
        query_matrix = _to_matrix(chunk["vector"])
        approx_scores = query_matrix @ vectors.T
        threshold = np.partition(approx_scores, -count, axis=1)[
            :, -count
        ] - tolerance * np.abs(query_matrix).sum(axis=1)
        query_idx, vector_idx = np.nonzero(~(approx_scores < threshold[:, None]))
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(query_matrix.T, vectors.T):
            scores += query_component[query_idx] * vector_component[vector_idx]
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        yield chunk["id"].take(query_idx[top_k]), ids[vector_idx[top_k]], scores[top_k]
