"""Reports on the type history.

Each creature's rows are first aggregated map-side to its distinct types per generation. Even for
a heavily skewed creature, the result is bounded by the small number of types and generations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.functions.arrays import or_empty, format_id_set
from faunaflow.storage.scratch import materialize


def creature_types(history: DataFrame) -> DataFrame:
    """Return each creature's current ``type_ids`` and ``debut_generation``.

    Versions with a null ``first_generation`` are ignored.
    """
    return (
        history.filter("first_generation IS NOT NULL")
        .groupBy("creature_id")
        .agg(
            F.collect_set(F.struct("first_generation", "type_id")).alias("held"),
            F.min("first_generation").alias("debut_generation"),
            F.max("first_generation").alias("latest"),
        )
        .selectExpr(
            "creature_id",
            "sort_array(filter(held, pair -> pair.first_generation = latest).type_id) AS type_ids",
            "debut_generation",
        )
    )


def type_validity_ranges(history: DataFrame) -> DataFrame:
    """Return the contiguous generation ranges in which each creature had each type.

    ``last_generation`` is null if the creature still has the type.
    """
    window = Window.partitionBy("creature_id", "type_id").orderBy("generation")
    return (
        _type_change_events(history)
        .withColumn("last_generation", F.lead("generation").over(window) - 1)
        .filter("step = 1")
        .selectExpr(
            "creature_id",
            "type_id",
            "generation AS first_generation",
            "last_generation",
        )
    )


def active_types_by_generation(history: DataFrame, types: DataFrame) -> DataFrame:
    """Count the creatures that have each type as of each generation.

    A running sum of type gains and losses avoids exploding each creature per generation.
    """
    events = _type_change_events(history)
    net_changes = events.groupBy("type_id", "generation").agg(
        F.sum("step").alias("net")
    )
    generations = history.agg(F.collect_set("first_generation")).scalar()
    type_generations = (
        types.select("type_id").distinct().withColumn("generations", generations)
    )
    window = Window.partitionBy("type_id").orderBy("generation")
    return (
        type_generations.select("type_id", F.explode("generations").alias("generation"))
        .join(net_changes, ["type_id", "generation"], "left")
        .fillna({"net": 0})
        .select(
            "type_id",
            "generation",
            F.sum("net").over(window).alias("creature_count"),
            F.when(F.row_number().over(window) > 1, F.col("net")).alias("net_change"),
        )
    )


def type_transitions(history: DataFrame) -> DataFrame:
    """Count creatures whose type set changed, by generation and (from, to) type pair.

    Identical changes are aggregated before the old and new type sets are exploded into pairs.
    """
    changes = _versions_with_previous(history).filter("type_ids <> previous")
    return (
        changes.groupBy("generation", "previous", "type_ids")
        .count()
        .withColumn("from_type_id", F.explode("previous"))
        .withColumn("to_type_id", F.explode("type_ids"))
        .groupBy("generation", "from_type_id", "to_type_id")
        .agg(F.sum("count").alias("creature_count"))
    )


def type_combinations(history: DataFrame) -> DataFrame:
    """Return the count and share of creatures for each distinct set of current types."""
    grouped = creature_types(history).groupBy("type_ids")
    counts = materialize(grouped.agg(F.count("*").alias("creature_count")))
    total_creatures = counts.agg(F.sum("creature_count")).scalar()
    return counts.select(
        format_id_set("type_ids").alias("type_ids"),
        "creature_count",
        (F.col("creature_count") / total_creatures).alias("share"),
    )


def _versions_with_previous(history: DataFrame) -> DataFrame:
    """Return each version's ``type_ids`` with the ``previous`` version's (empty for the first)."""
    window = Window.partitionBy("creature_id").orderBy("generation")
    return (
        history.filter("first_generation IS NOT NULL")
        .groupBy("creature_id", F.col("first_generation").alias("generation"))
        .agg(F.sort_array(F.collect_set("type_id")).alias("type_ids"))
        .withColumn("previous", or_empty(F.lag("type_ids").over(window)))
    )


def _type_change_events(history: DataFrame) -> DataFrame:
    """Return one row per type a creature gains (``step`` = 1) or loses (``step`` = -1)."""
    events_sql = """concat(
        transform(array_except(type_ids, previous), id -> struct(id AS type_id, 1 AS step)),
        transform(array_except(previous, type_ids), id -> struct(id AS type_id, -1 AS step)))"""
    return _versions_with_previous(history).selectExpr(
        "creature_id", "generation", f"inline({events_sql})"
    )
