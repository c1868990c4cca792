"""Rankings and summaries of creatures by their stats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.analytics.types import creature_types
from faunaflow.functions.arrays import row_total
from faunaflow.operators.positions import with_row_index
from faunaflow.operators.skyline import skyline
from faunaflow.schemas import STATS
from faunaflow.storage.scratch import materialize


def max_total_stats(stats: DataFrame) -> DataFrame:
    """Return each creature's highest ``total_stats``, ignoring rows with any null stat."""
    max_totals = stats.groupBy("creature_id").agg(
        F.max(row_total(STATS)).alias("total_stats")
    )
    return max_totals.filter("total_stats IS NOT NULL")


def total_stats_rank(creatures: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each creature's row number, rank (with ties) and percentile by total stats.

    Row numbers come from a distributed sort that can split even the most frequent total across
    partitions. The other metrics are derived from the first and last row number of each total.
    """
    totals = max_total_stats(stats).join(
        creatures.select("creature_id").distinct(), "creature_id"
    )
    indexed = with_row_index(
        totals, [F.desc("total_stats"), "creature_id"], size="ranked"
    )
    tie_groups = materialize(
        indexed.groupBy("total_stats").agg(
            F.min("pos").alias("above"), F.count("*").alias("tied")
        )
    )
    next_higher = tie_groups.selectExpr(
        "above + tied AS above", "total_stats AS higher_total"
    )
    return (
        indexed.join(tie_groups, "total_stats")
        .join(next_higher, "above", "left")
        .selectExpr(
            "creature_id",
            "total_stats",
            "pos + 1 AS place",
            "above + 1 AS total_rank",
            "(ranked - above - tied) / ranked AS share_below",
            "higher_total - total_stats AS gap_to_higher",
        )
    )


def top_creatures_per_type(
    history: DataFrame, stats: DataFrame, creatures: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` creatures by total stats for each current type.

    Spark applies the limit within each task first, so a large type shuffles only ``limit`` rows
    per task into its window partition.
    """
    names = creatures.groupBy("creature_id").agg(
        F.min("creature_name").alias("creature_name")
    )
    window = Window.partitionBy("type_id").orderBy(F.desc("total_stats"), "creature_id")
    return (
        creature_types(history)
        .join(max_total_stats(stats), "creature_id")
        .join(names, "creature_id")
        .withColumn("type_id", F.explode("type_ids"))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= limit)
        .selectExpr(
            "type_id",
            "bigint(place) AS place",
            "creature_id",
            "creature_name",
            "total_stats",
        )
    )


def total_stats_cube(history: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate total stats by current type and debut generation, with null marking subtotals.

    ``cube`` would double-count a creature with two types in the subtotals, so the subtotal keys
    are added manually. Each cell is reduced to a histogram, which gives the exact median.
    """
    return (
        creature_types(history)
        .join(max_total_stats(stats), "creature_id")
        .withColumn("type_id", F.explode(F.array_append("type_ids", None)))
        .withColumn(
            "debut_generation", F.explode(F.array("debut_generation", F.lit(None)))
        )
        .groupBy("type_id", "debut_generation", "total_stats")
        .count()
        .groupBy("type_id", "debut_generation")
        .agg(
            F.sum("count").alias("creature_count"),
            F.min("total_stats").alias("min_total"),
            F.max("total_stats").alias("max_total"),
            F.expr("sum(double(total_stats) * count) / sum(count) AS mean_total"),
            F.percentile("total_stats", 0.5, F.col("count")).alias("median_total"),
        )
    )


def stat_pareto_frontier(stats: DataFrame) -> DataFrame:
    """Return the non-dominated stat rows, ignoring rows with nulls.

    A row is dominated if another is at least as high in all six stats and higher in at least one.
    """
    return skyline(stats.dropna(), STATS)
