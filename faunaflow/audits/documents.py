"""Audits for source documents that are complete but would be loaded incorrectly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import pluck_present, cast_variant
from faunaflow.ingest.normalize import filter_complete_documents, past_generations
from faunaflow.operators.flatten import compute_once, flatten_array
from faunaflow.operators.joins import join_summary
from faunaflow.schemas import LONG, STATS, STRING

# Stat names as they appear in the source documents.
STAT_LABELS = tuple(stat.replace("_", "-") for stat in STATS)


def audit_stat_positions(documents: DataFrame) -> DataFrame:
    """Find stats whose value by array position differs from their value by name."""
    stats = F.col("creature.stats")
    creatures = compute_once(
        filter_complete_documents(documents, "creature"),
        by_position=pluck_present(stats, "$.base_stat", LONG),
        labels=F.transform(
            stats, lambda stat: cast_variant(stat, STRING, "$.stat.name")
        ),
        values=F.transform(stats, lambda stat: cast_variant(stat, LONG, "$.base_stat")),
    )
    per_stat = creatures.select(
        "*", F.posexplode(F.lit(list(STAT_LABELS))).alias("k", "stat_name")
    )
    return per_stat.selectExpr(
        "url",
        "creature.id",
        "stat_name",
        "get(by_position, k) AS positional_value",
        "get(values, int(array_position(labels, stat_name)) - 1) AS named_value",
    ).filter("NOT positional_value <=> named_value")


def audit_type_versions(documents: DataFrame) -> DataFrame:
    """Find creatures whose past types are ``unsorted``, ``repeated`` or predate their species."""
    generations = filter_complete_documents(documents, "generation").select(
        "generation.*"
    )
    species_debuts = (
        flatten_array(generations, ["id"], "creature_species.name", "species")
        .groupBy("species")
        .agg(F.min("id").alias("birth"))
    )
    creatures = (
        filter_complete_documents(documents, "creature")
        .filter("array_size(creature.past_types) > 0")
        .select(
            "url",
            "creature.id",
            F.col("creature.species.name").alias("species"),
            past_generations(F.col("creature.past_types")).alias("ends"),
        )
    )
    problems = _version_problems(F.col("ends"), F.col("birth"))
    creatures_with_debut = join_summary(creatures, species_debuts, "species", "left")
    return flatten_array(creatures_with_debut, ["url", "id"], problems, "problem")


def _version_problems(last_generations: Column, debut_generation: Column) -> Column:
    return F.array(
        F.when(last_generations != F.sort_array(last_generations), "unsorted"),
        F.when(last_generations != F.array_distinct(last_generations), "repeated"),
        F.when(F.array_min(last_generations) < debut_generation, "predates_species"),
    )
