"""Graph algorithms built on joins and map-side aggregation, without collecting adjacency lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_summary
from faunaflow.session import register_module_by_value
from faunaflow.storage.scratch import materialize, materialized

register_module_by_value(__name__)

CHECKPOINT_INTERVAL = 5


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column integer edge list, ignoring self-loops.

    Each component is labelled by its smallest node ID. Uses randomised contraction (Bögeholz et al.
    2020) until no edges remain: each node merges into the lowest-hash node reachable within any
    single batch of edges, which covers at least its direct neighbours. Each step removes a constant
    fraction of the nodes on average, so even a long chain takes O(log n) steps. The first step
    ranks by node ID instead of hash, which immediately collapses any star centred on its lowest ID.
    """
    return _contract_graph(_normalize_edges(edges), step=0)


def bipartite_pagerank(
    edges: DataFrame, node_col: str, neighbour_col: str, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on distinct undirected ``edges`` and return (``node_col``, degree, score).

    In a bipartite graph, each side's scores depend only on the other side's previous scores. Half
    of the updates therefore cannot affect the final ``node_col`` scores and are skipped.
    """
    sides = (node_col, neighbour_col)
    # Scores stay scaled by the node count, which is only needed for the final normalization.
    scores = edges.groupBy(sides[iterations % 2]).agg(
        F.count("*").alias("degree"), F.lit(1.0).alias("score")
    )
    for remaining in reversed(range(iterations)):
        dst_col = sides[remaining % 2]
        src_col = sides[1 - remaining % 2]
        contribs = F.sum(F.expr("score / degree"))
        scores = (
            join_summary(edges, scores, src_col)
            .groupBy(dst_col)
            .agg(
                F.count("*").alias("degree"),
                (1 - damping + damping * contribs).alias("score"),
            )
        )
        if remaining and remaining % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    num_nodes = edges.agg(
        F.count_distinct(node_col) + F.count_distinct(neighbour_col)
    ).scalar()
    return scores.withColumn("score", F.col("score") / num_nodes)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
    return materialize(
        edges.toDF("a", "b").filter("a <> b").selectExpr(*endpoints).distinct()
    )


def _contract_graph(edges: DataFrame, step: int) -> DataFrame:
    merges = materialize(_find_merge_targets(edges, step))
    remapped = edges.join(merges.toDF("a", "new_a"), "a").join(
        merges.toDF("b", "new_b"), "b"
    )
    remaining_edges = _normalize_edges(remapped.select("new_a", "new_b"))
    if remaining_edges.isEmpty():
        return merges.toDF("node", "component")
    labels = materialize(_contract_graph(remaining_edges, step + 1))
    if step == 0:
        # The first step preserves each component's smallest node, so it is still in labels.
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = join_summary(labels, min_nodes, "component").select("node", "smallest")
    labelled = merges.join(labels.toDF("target", "component"), "target", "left")
    return labelled.selectExpr("node", "coalesce(component, target) AS component")


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    ranks = {
        f"rank_{col}": F.xxhash64(F.lit(step), col) if step else F.col(col)
        for col in "ab"
    }
    ranked = edges.sortWithinPartitions("a", "b").withColumns(ranks)
    local_roots = ranked.mapInArrow(
        _find_local_component_roots, "node long, rank long, target long"
    )
    return local_roots.groupBy("node").agg(F.min_by("target", "rank").alias("target"))


def _find_local_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([batch["rank_a"], batch["rank_b"]]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([batch["a"], batch["b"]])[first_indices]
        roots = update_component_roots(endpoints.reshape(2, -1), np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[roots], "target": nodes[roots]}
        )


def update_component_roots(endpoints: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return each node's smallest connected node after adding edges, using union-find.

    ``endpoints`` has shape (2, num_edges), and ``parents`` holds each node's current root.
    """
    parents = parents.copy()
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
