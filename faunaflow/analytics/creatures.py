"""Denormalized reports with one row per creature, species or identity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.analytics.strength import max_total_stats
from faunaflow.analytics.types import creature_types
from faunaflow.functions.arrays import or_empty
from faunaflow.operators.graphs import connected_components
from faunaflow.operators.joins import tiled_join, join_summary
from faunaflow.operators.keys import first_per_key, min_key_per_name
from faunaflow.session import tune_for_narrow_rows


def creature_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one nested row per creature, with its species, total stats, current types and moves."""

    def collect_names(links: DataFrame, dimension: str) -> DataFrame:
        grouped = links.join(tables[f"{dimension}s"], f"{dimension}_id").groupBy(
            "creature_id"
        )
        return grouped.agg(
            F.sort_array(F.collect_set(f"{dimension}_name")).alias(f"{dimension}_names")
        )

    dedup_order = [
        F.col("species_id"),
        F.isnull("creature_name"),
        F.col("creature_name"),
    ]
    type_links = creature_types(tables["type_history"]).withColumn(
        "type_id", F.explode("type_ids")
    )
    return (
        first_per_key(tables["creatures"], ["creature_id"], dedup_order)
        .join(tables["species"], "species_id", "left")
        .join(max_total_stats(tables["stats"]), "creature_id", "left")
        .join(collect_names(type_links, "type"), "creature_id", "left")
        .join(collect_names(tables["creature_moves"], "move"), "creature_id", "left")
        .select(
            "creature_id",
            "creature_name",
            "species_name",
            "first_generation",
            "total_stats",
            or_empty("type_names").alias("type_names"),
            or_empty("move_names").alias("move_names"),
        )
    )


def species_summary(
    species: DataFrame, creatures: DataFrame, stats: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each species' creature count, strongest creature and move counts.

    ``move_count`` covers moves known by any of its creatures, and ``common_move_count`` those
    known by all of them.
    """
    tune_for_narrow_rows(creatures, stats, links)
    members = creatures.select("species_id", "creature_id").distinct()
    # Bitwise NOT reverses the id order, so max_by breaks ties by smallest id.
    rank_key = F.expr(
        "if(total_stats IS NULL, NULL, struct(total_stats, ~creature_id))"
    )
    per_species = (
        join_summary(members, max_total_stats(stats), "creature_id", "left")
        .groupBy("species_id")
        .agg(
            F.count("*").alias("creature_count"),
            F.max_by("creature_id", rank_key).alias("best_creature_id"),
            F.max("total_stats").alias("best_total"),
        )
    )
    move_counts = (
        tiled_join(members, links.distinct(), ["creature_id"])
        .groupBy("species_id", "move_id")
        .agg(F.count("*").alias("knowers"))
        .groupBy("species_id", "knowers")
        .count()
        .groupBy("species_id")
        .agg(
            F.sum("count").alias("move_count"),
            F.max(F.struct("knowers", "count")).alias("widest"),
        )
    )
    return (
        species.join(per_species, "species_id", "left")
        .join(move_counts, "species_id", "left")
        .selectExpr(
            "species_id",
            "species_name",
            "coalesce(creature_count, 0) AS creature_count",
            "best_creature_id",
            "best_total",
            "coalesce(move_count, 0) AS move_count",
            "if(widest.knowers = creature_count, widest.count, 0) AS common_move_count",
        )
    )


def identity_clusters(creatures: DataFrame) -> DataFrame:
    """Cluster creature ids that are transitively connected by shared names.

    Each id is linked only to the smallest id for each of its names, so the edge count grows
    linearly rather than quadratically when many ids share a name.
    """
    min_ids = min_key_per_name(creatures, "creature_name", "creature_id").toDF(
        "creature_name", "hub"
    )
    edges = join_summary(creatures, min_ids, "creature_name").select(
        "creature_id", "hub"
    )
    components = connected_components(edges).toDF("creature_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        creatures.select("creature_id")
        .distinct()
        .join(
            join_summary(components, cluster_sizes, "cluster_id"), "creature_id", "left"
        )
        .selectExpr(
            "creature_id",
            "coalesce(cluster_id, creature_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
