"""Graph algorithms on edge tables: hierarchy ancestors, connected components and random walk with restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.arrow_steps import local_leaders
from tallyard.functions.columns import literal
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.session import map_concurrently, create_literal_df
from tallyard.sources.scratch import materialize

EDGES_AT_HAND = 1_000_000
EDGES_PER_ROW = 4096
CHECKPOINT_INTERVAL = 2


def ancestors(hierarchy: DataFrame) -> DataFrame:
    """Return the distinct ``(node, ancestor)`` pairs of a ``(node, parent)`` hierarchy, including self-pairs.

    A path ends at a null parent, an unknown parent or a cycle. Uses pointer jumping: each iteration doubles the
    distance covered by extending a node's paths with those of its farthest known ancestor.
    """
    edges = hierarchy.join(
        hierarchy.selectExpr("node AS parent"), "parent", "left_semi"
    ).filter("node != parent")
    paths = hierarchy.selectExpr("node", "node AS ancestor", "0 AS distance").union(
        edges.selectExpr("node", "parent", "1")
    )
    depth = 1
    while depth == 1 or not paths.filter(f"distance = {depth}").isEmpty():
        frontier = paths.filter(f"distance = {depth}").selectExpr(
            "node AS descendant", "ancestor AS node"
        )
        extended = frontier.join(paths, "node").selectExpr(
            "descendant", "ancestor", f"distance + {depth}"
        )
        shortest = (
            paths.union(extended)
            .groupBy("node", "ancestor")
            .agg(expr("min(distance) AS distance"))
        )
        paths = materialize(shortest, "ancestors")
        depth = 2 * depth
    return paths.drop("distance")


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame, str], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` with its ``component``, given materialized undirected edges ``(source, target)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the candidate with the
    lowest hash, and the process repeats on the contracted graph. Candidates include the node's neighbours and any
    node connected to it within the bounded batch of edges a task holds in memory. The number of iterations is at
    most logarithmic in the component size, regardless of its diameter.

    ``checkpoint`` writes each iteration's tables under a name and controls their lifetime. The result reads from them.
    """
    graph, mappings = edges.select("source", "target"), []
    while not mappings or not graph.isEmpty():
        priorities = (
            f"xxhash64({len(mappings)}, {endpoint}) AS {endpoint}_priority"
            for endpoint in graph.columns
        )
        mapping = checkpoint(
            graph.selectExpr("*", *priorities)
            .mapInArrow(
                partial(local_leaders, max_edges=EDGES_AT_HAND),
                "node bigint, leader bigint, priority bigint",
            )
            .groupBy("node")
            .agg(expr("min_by(leader, priority) AS component")),
            f"merges-{len(mappings)}",
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            graph = graph.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
        endpoints = "new_source, new_target"
        graph = graph.selectExpr(
            f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
        )
        graph = checkpoint(
            graph.filter("source != target").distinct(), f"graph-{len(mappings)}"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(later_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _adjacency_lists(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each source node's ``degree`` and neighbour array (``takers``). High-degree nodes span several rows."""
    degrees = edges.groupBy(src_col).agg(expr("count(*) AS degree"))
    adjacency = (
        skew_join_aggregate(edges, degrees, src_col)
        .withColumn(
            "piece", expr(f"pmod(hash({dst_col}), ceil(degree / {EDGES_PER_ROW}))")
        )
        .repartition(src_col, "piece")
        .groupBy(src_col, "piece", "degree")
        .agg(expr(f"collect_list({dst_col}) AS takers"))
    )
    return materialize(adjacency.drop("piece"), "adjacency")


def random_walk_with_restart(
    edges: DataFrame,
    node_col: str,
    via_col: str,
    start: int | None,
    steps: int,
    restart_prob: float,
) -> DataFrame:
    """Compute each ``node_col`` node's ``score`` by random walk from ``start`` on a bipartite graph.

    Edges must be distinct. Each step distributes a node's score evenly to its ``via_col`` neighbours and from there
    back to their ``node_col`` neighbours, then returns a ``restart_prob`` fraction to the start node. Nothing is
    pruned, so the scores sum to 1. The result is empty if the start node has no edges.

    Adjacency lists are built once for both directions, so a step joins one row per node rather than per edge, and
    scores are partially aggregated before the shuffle. Scores are checkpointed every few steps to keep the plan
    small and limit recomputation after an executor is lost.
    """
    forward, backward = map_concurrently(
        edges.sparkSession,
        lambda cols: _adjacency_lists(edges, *cols),
        [(node_col, via_col), (via_col, node_col)],
    )
    has_edges = not edges.filter(f"{node_col} = {literal(start)}").isEmpty()

    def create_start_df(score: float) -> DataFrame:
        rows = [{node_col: start, "score": score}] if has_edges else []
        return create_literal_df(
            edges.sparkSession, rows, f"{node_col} bigint, score double"
        )

    def propagate(
        scores: DataFrame,
        adjacency: DataFrame,
        src_col: str,
        dst_col: str,
        damping: float = 1.0,
    ) -> DataFrame:
        messages = skew_join_aggregate(adjacency, scores, src_col).selectExpr(
            "takers", f"score * {damping}D / degree AS score"
        )
        return messages.selectExpr(f"explode(takers) AS {dst_col}", "score")

    def sum_scores(messages: DataFrame, key: str) -> DataFrame:
        return messages.groupBy(key).agg(expr("sum(score) AS score"))

    scores, restart_scores = create_start_df(1.0), create_start_df(restart_prob)
    for step in range(1, steps + 1):
        via_scores = sum_scores(propagate(scores, forward, node_col, via_col), via_col)
        scores = sum_scores(
            propagate(via_scores, backward, via_col, node_col, 1 - restart_prob).union(
                restart_scores
            ),
            node_col,
        )
        if step % CHECKPOINT_INTERVAL == 0 and step < steps:
            scores = materialize(scores, "weights")
    return scores.filter("score > 0")
