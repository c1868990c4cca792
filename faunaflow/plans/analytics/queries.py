"""Exact and approximate reports on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from faunaflow.analytics import creatures, estimates, moves, strength, types
from faunaflow.sources.dataset import Dataset


def creature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize all seven tables into one nested row per creature."""
    return creatures.creature_profile(Dataset(spark, data_dir).warehouse())


def species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each species: its creatures, strongest creature, and known and shared moves."""
    tables = Dataset(spark, data_dir).stored(
        "species", "creatures", "stats", "creature_moves"
    )
    return creatures.species_summary(*tables)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of creature ids linked by shared names."""
    return creatures.identity_clusters(*Dataset(spark, data_dir).stored("creatures"))


def type_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation ranges in which each creature had each type."""
    return types.type_validity_ranges(*Dataset(spark, data_dir).stored("type_history"))


def active_types_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per type as of each generation."""
    tables = Dataset(spark, data_dir).stored("type_history", "types")
    return types.active_types_by_generation(*tables)


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize creature type changes by previous and new type."""
    return types.type_transitions(*Dataset(spark, data_dir).stored("type_history"))


def type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per exact combination of current types."""
    return types.type_combinations(*Dataset(spark, data_dir).stored("type_history"))


def total_stats_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creature's overall rank and percentile by total stats."""
    return strength.total_stats_rank(
        *Dataset(spark, data_dir).stored("creatures", "stats")
    )


def top_creatures_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest creatures of each current type."""
    tables = Dataset(spark, data_dir).stored("type_history", "stats", "creatures")
    return strength.top_creatures_per_type(*tables)


def total_stats_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total stats by current type and debut generation, with subtotals."""
    return strength.total_stats_cube(
        *Dataset(spark, data_dir).stored("type_history", "stats")
    )


def stat_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures on the Pareto frontier of the six stats."""
    return strength.stat_pareto_frontier(*Dataset(spark, data_dir).stored("stats"))


def move_type_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each move and each current type."""
    tables = Dataset(spark, data_dir).stored("type_history", "creature_moves")
    return moves.move_type_affinity(*tables)


def move_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of moves co-occurs in a creature's moveset."""
    return moves.move_pairs(*Dataset(spark, data_dir).stored("creature_moves"))


def frequent_move_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from creature movesets."""
    return moves.frequent_move_sets(*Dataset(spark, data_dir).stored("creature_moves"))


def move_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each move's PageRank in the creature-move graph."""
    return moves.move_centrality(*Dataset(spark, data_dir).stored("creature_moves"))


def similar_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creatures with highly similar movesets."""
    return moves.similar_movesets(*Dataset(spark, data_dir).stored("creature_moves"))


def approx_creatures_per_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct creature count per move name."""
    tables = Dataset(spark, data_dir).stored("creature_moves", "moves")
    return estimates.approx_creatures_per_move(*tables)


def approx_popular_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves that account for at least one percent of all creature-move links."""
    return estimates.approx_popular_moves(
        *Dataset(spark, data_dir).stored("creature_moves")
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each stat and of the stat total."""
    return estimates.approx_stat_quantiles(*Dataset(spark, data_dir).stored("stats"))


def approx_staged_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of staged creatures."""
    return estimates.approx_staged_creatures(
        Dataset(spark, data_dir).read("staged_changes")
    )
