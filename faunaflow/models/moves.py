"""Cluster-based move recommendations.

Creatures are grouped by their full move sets into a fixed number of clusters (the ``taste``
column). A move's score is the smoothed fraction of the cluster that knows it. All members of a
cluster share one ranking, so a creature's top ten unknown moves are found exactly without scoring
it against every move. No move pairs or creature pairs are generated.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.models.evaluation import EvaluationResult
from faunaflow.models.votes import collect_features_by_creature, predict_labels
from faunaflow.operators.positions import with_row_index
from faunaflow.session import tune_for_narrow_rows
from faunaflow.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)

LINK_KEYS = ["creature_id", "move_id"]
HOLDOUT_MODULUS = 10
NUM_CLUSTERS = 48
REFINEMENT_ITERATIONS = 2
# Pseudocount that shrinks move frequencies in small clusters toward the global frequencies.
SMOOTHING = 20


def recommend_moves(links: DataFrame, limit: int = 10) -> EvaluationResult:
    """Recommend moves with 10% of the links held out, and report recall on the holdout."""
    is_holdout = F.expr(
        f"(move_id % {HOLDOUT_MODULUS} + creature_id % {HOLDOUT_MODULUS}) % {HOLDOUT_MODULUS} = 0"
    )
    suggestions = suggest_moves(links.filter(~is_holdout), limit)
    holdout = (
        links.filter(is_holdout)
        .distinct()
        .join(suggestions.filter(is_holdout), LINK_KEYS, "left")
    )
    recall = holdout.selectExpr("try_divide(count(place), count(*))").first()[0]
    log.info("share of hidden links among the suggestions: %s", recall)
    return EvaluationResult(suggestions, recall)


@materialized
def suggest_moves(
    links: DataFrame, limit: int = 10, tastes: int = NUM_CLUSTERS
) -> DataFrame:
    """Return (creature_id, place, move_id, score) for the top moves each creature does not know."""
    tune_for_narrow_rows(links)
    move_sets = materialize(
        collect_features_by_creature(
            links.selectExpr("creature_id", "move_id AS feature")
        )
    )
    frequency = (F.count("*") / move_sets.count()).alias("share")
    frequencies = materialize(
        _explode_moves(move_sets).groupBy("move_id").agg(frequency)
    )
    members = _assign_clusters(move_sets, frequencies, tastes)
    # A creature that knows n moves only needs the top limit + n moves of its cluster's ranking.
    depth = F.array_size("features") + limit
    rankings = materialize(
        _rank_moves_per_cluster(members.withColumn("depth", depth), frequencies)
    )
    ranked_moves = F.expr(
        "sort_array(collect_list(struct(pos, move_id))).move_id AS chart"
    )
    top_moves = F.slice(
        F.array_except(F.slice("chart", 1, depth), "features"), 1, limit
    )
    return (
        members.join(materialize(rankings.groupBy("taste").agg(ranked_moves)), "taste")
        .select(
            "creature_id", "taste", F.posexplode(top_moves).alias("index", "move_id")
        )
        .join(rankings, ["taste", "move_id"])
        .selectExpr("creature_id", "bigint(index + 1) AS place", "move_id", "score")
    )


def _explode_moves(creatures: DataFrame, *keys: str) -> DataFrame:
    return creatures.select(*keys, F.explode("features").alias("move_id"))


def _assign_clusters(
    move_sets: DataFrame, frequencies: DataFrame, num_clusters: int
) -> DataFrame:
    """Add a ``taste`` column with each creature's cluster ID.

    Clusters are seeded from the creature's move whose frequency is closest to 1 / ``num_clusters``
    on a log scale, then refined by feature voting.
    """
    ranked = with_row_index(
        frequencies, [F.expr(f"abs(ln(share * {num_clusters}))"), "move_id"]
    )
    # Pack a move's rank and cluster ID into one integer so min() picks the seed without a sort.
    seed = f"pos * {num_clusters} + pmod(xxhash64(move_id), {num_clusters}) AS seed"
    initial_labels = (
        _explode_moves(move_sets, "creature_id")
        .join(ranked.selectExpr("move_id", seed), "move_id", "left")
        .groupBy("creature_id")
        .agg((F.min("seed") % num_clusters).alias("label"))
    )
    members = materialize(move_sets.join(initial_labels, "creature_id"))
    for _ in range(REFINEMENT_ITERATIONS):
        labelled = members.select(
            "creature_id", "features", F.array("label").alias("labels")
        )
        members = materialize(predict_labels(labelled))
    return members.withColumnRenamed("label", "taste")


def _rank_moves_per_cluster(members: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each cluster's top moves with ``score`` and ``pos``, up to its maximum ``depth``.

    Moves that no cluster member knows are ranked by global frequency, so only the most popular
    of them need to be considered as candidates.
    """
    cluster_sizes = materialize(
        members.groupBy("taste").agg(
            F.count("*").alias("size"), F.max("depth").alias("depth")
        )
    )
    popular_moves = (
        with_row_index(frequencies, [F.desc("share"), "move_id"])
        .join(F.broadcast(cluster_sizes), F.expr("pos < depth"))
        .selectExpr("taste", "move_id", "0 AS count")
    )
    scored = (
        _explode_moves(members, "taste")
        .withColumn("count", F.lit(1))
        .unionByName(popular_moves)
        .groupBy("taste", "move_id")
        .agg(F.sum("count").alias("count"))
        .join(frequencies, "move_id")
        .join(F.broadcast(cluster_sizes), "taste")
        .selectExpr(
            "taste",
            "move_id",
            "depth",
            f"(count + {SMOOTHING} * share) / (size + {SMOOTHING}) AS score",
        )
    )
    ranked = with_row_index(scored, [F.desc("score"), "move_id"], by=["taste"])
    return ranked.filter("pos < depth").drop("depth").hint("rebalance")
