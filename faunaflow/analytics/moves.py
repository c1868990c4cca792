"""Exact (non-approximate) reports on the links between creatures and moves."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.analytics.types import creature_types
from faunaflow.functions.arrays import format_id_set
from faunaflow.operators.baskets import co_occurrences, frequent_itemsets
from faunaflow.operators.graphs import bipartite_pagerank
from faunaflow.operators.joins import join_summary
from faunaflow.operators.similarity import find_similar_sets
from faunaflow.session import tune_for_narrow_rows
from faunaflow.storage.scratch import materialize


def move_type_affinity(
    history: DataFrame, links: DataFrame, min_creatures: int = 5
) -> DataFrame:
    """Compute each move's lift per current type: its share within the type over its overall share."""
    current_types = materialize(
        creature_types(history)
        .select("creature_id", "type_ids")
        .join(links.select("creature_id").distinct(), "creature_id")
    )
    # A null type stands for any type, so one aggregation also counts each move's creatures.
    counts = materialize(
        links.distinct()
        .join(current_types, "creature_id")
        .select("move_id", F.explode(F.array_append("type_ids", None)).alias("type_id"))
        .groupBy("move_id", "type_id")
        .agg(F.count("*").alias("creature_count"))
    )
    per_move = counts.filter("type_id IS NULL").selectExpr(
        "move_id", "creature_count AS knowers"
    )
    per_type = (
        current_types.select(F.explode("type_ids").alias("type_id"))
        .groupBy("type_id")
        .count()
    )
    overall_share = F.col("knowers") / current_types.agg(F.count("*")).scalar()
    frequent = counts.filter(F.col("creature_count") >= min_creatures).join(
        per_move, "move_id"
    )
    return (
        join_summary(frequent, per_type, "type_id")
        .withColumn("share_of_type", F.expr("creature_count / count"))
        .withColumn("lift", F.col("share_of_type") / overall_share)
        .select("move_id", "type_id", "creature_count", "share_of_type", "lift")
    )


def move_pairs(links: DataFrame, min_creatures: int = 5) -> DataFrame:
    """Return move pairs with support of at least ``min_creatures`` and their Jaccard similarity."""
    pairs = co_occurrences(
        _distinct_links(links), "creature_id", "move_id", min_creatures
    )
    return pairs.selectExpr(
        "item_a AS move_a",
        "item_b AS move_b",
        "support AS creature_count",
        "support / (support_a + support_b - support) AS jaccard",
    )


def frequent_move_sets(
    links: DataFrame, min_creatures: int = 10, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the frequent itemsets of moves, of any size, that meet the minimum support."""
    itemsets = frequent_itemsets(
        _distinct_links(links), "creature_id", "move_id", min_creatures, min_share
    )
    return itemsets.select(
        format_id_set("items").alias("move_ids"),
        F.array_size("items").cast("long").alias("set_size"),
        F.col("support").alias("creature_count"),
    )


def move_centrality(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each move's PageRank in the undirected bipartite graph of creatures and moves."""
    ranks = bipartite_pagerank(
        _distinct_links(links), "move_id", "creature_id", iterations, damping
    )
    return ranks.withColumnRenamed("degree", "creature_count")


def similar_movesets(
    links: DataFrame, threshold: Fraction = Fraction(4, 5), min_moves: int = 5
) -> DataFrame:
    """Return all creature pairs whose move sets have at least the given Jaccard similarity."""
    pairs = find_similar_sets(
        _distinct_links(links), "creature_id", "move_id", threshold, min_moves
    )
    return pairs.toDF("creature_a", "creature_b", "shared_moves", "jaccard")


def _distinct_links(links: DataFrame) -> DataFrame:
    tune_for_narrow_rows(links)
    return materialize(links.select("move_id", "creature_id").distinct())
