"""Transformations that compute the rows to insert for each of the seven loads.

Every load inserts only unseen natural keys, so retrying an interrupted load is idempotent.
``candidates`` are creature or type records already deduplicated by id, and tables come from
``Table.read_numbered``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import array_to_columns
from faunaflow.operators.flatten import flatten_array
from faunaflow.operators.joins import (
    join_summary,
    lookup_key,
    matching,
    anti_join_table,
    anti_join_existing,
)
from faunaflow.operators.keys import (
    assign_surrogate_keys,
    first_per_key,
    min_key_per_name,
)
from faunaflow.schemas import STATS, WAREHOUSE_SCHEMAS
from faunaflow.sources.records import FEED_ORDER
from faunaflow.storage.scratch import materialize
from faunaflow.storage.table import BASE_BATCH, BATCH_COLUMN

# Sentinel version key that resolves to the first generation of the creature's species.
INITIAL_VERSION = 0


def extract_stat_rows(candidates: DataFrame) -> DataFrame:
    """Expand each record's positional stats array into the six stat columns."""
    return candidates.select(
        F.col("id").alias("creature_id"), *array_to_columns("stats", STATS)
    )


def extract_move_rows(candidates: DataFrame) -> DataFrame:
    """Return the distinct (creature_id, move_name) pairs of each record."""
    records = candidates.withColumnRenamed("id", "creature_id")
    return flatten_array(records, ["creature_id"], "moves", "move_name")


def extract_version_rows(candidates: DataFrame) -> DataFrame:
    """Explode each record's type versions into (creature_id, first_generation, type_name)."""
    versions = candidates.selectExpr("id AS creature_id", "inline(types_by_generation)")
    return flatten_array(
        versions, ["creature_id", "first_generation"], "types", "type_name"
    )


def filter_by_creature_ids(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Semi-join a table on the candidates' ids. Like ``matching``, but for already unique ids."""
    return table.join(
        candidates.selectExpr("id AS creature_id"), "creature_id", "left_semi"
    )


def join_parents(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Join child and parent tables on a surrogate key. Both must include batch numbers.

    An orphaned row from the base data is not matched to an unrelated species or move that a
    later load happens to assign the same key.
    """
    joined = children.join(
        parents.withColumnRenamed(BATCH_COLUMN, "keyed_in"), join_key
    )
    is_valid_match = f"{BATCH_COLUMN} <> {BASE_BATCH} OR keyed_in = {BASE_BATCH}"
    return joined.filter(is_valid_match).drop(BATCH_COLUMN, "keyed_in")


def new_species(generations: DataFrame, species: DataFrame) -> DataFrame:
    """Return new species, each with a surrogate key and the first generation record listing it."""
    records = generations.withColumnRenamed("id", "first_generation")
    keys = ["first_generation", *FEED_ORDER]
    exploded = flatten_array(records, keys, "creature_species", "species_name")
    deduplicated = first_per_key(exploded, ["species_name"], FEED_ORDER)
    unseen = anti_join_table(deduplicated, species, ["species_name"])
    return assign_surrogate_keys(unseen, species, "species_name", "species_id")


def new_types(candidates: DataFrame, types: DataFrame) -> DataFrame:
    """Return new types keyed by their source ids. Existing types are never renamed."""
    return anti_join_existing(
        candidates.selectExpr("id AS type_id", "name AS type_name"), types, ["type_id"]
    )


def new_moves(records: DataFrame, moves: DataFrame) -> DataFrame:
    """Return new move names from all creature records, each with a surrogate key."""
    names = flatten_array(records, [], "moves", "move_name").distinct()
    return assign_surrogate_keys(
        anti_join_table(names, moves, ["move_name"]), moves, "move_name", "move_id"
    )


def new_stats(candidates: DataFrame, stats: DataFrame) -> DataFrame:
    """Return stats for creatures that have none yet, whether or not their species is known."""
    return anti_join_existing(
        extract_stat_rows(candidates),
        filter_by_creature_ids(stats, candidates),
        ["creature_id"],
    )


def unstored_creatures(candidates: DataFrame, creatures: DataFrame) -> DataFrame:
    """Return (creature_id, creature_name, species_name) of new creatures with non-null species."""
    incoming = candidates.filter("species IS NOT NULL").selectExpr(
        "id AS creature_id", "name AS creature_name", "species AS species_name"
    )
    return anti_join_existing(
        incoming, filter_by_creature_ids(creatures, candidates), ["creature_id"]
    )


def new_creatures(
    candidates: DataFrame, species: DataFrame, creatures: DataFrame
) -> DataFrame:
    """Return new creatures whose species is known, with the resolved species key."""
    matched_species = matching(
        species, candidates.selectExpr("species AS species_name"), ["species_name"]
    )
    species_keys = min_key_per_name(matched_species, "species_name", "species_id")
    return join_summary(
        unstored_creatures(candidates, creatures), species_keys, "species_name"
    )


def existing_move_links(
    candidates: DataFrame, moves: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the candidates' existing move links with ``move_name``, excluding null names."""
    return join_parents(
        filter_by_creature_ids(links, candidates),
        moves.filter("move_name IS NOT NULL"),
        "move_id",
    )


def new_creature_moves(
    candidates: DataFrame, moves: DataFrame, links: DataFrame
) -> DataFrame:
    """Return creature-move links that do not yet exist under any key with the same move name."""
    incoming = extract_move_rows(candidates)
    matched_moves = materialize(matching(moves, incoming, ["move_name"]))
    missing = anti_join_existing(
        incoming,
        existing_move_links(candidates, matched_moves, links),
        ["creature_id", "move_name"],
    )
    return lookup_key(
        missing, min_key_per_name(matched_moves, "move_name", "move_id"), "move_name"
    )


def new_type_history(
    candidates: DataFrame,
    types: DataFrame,
    creatures: DataFrame,
    species: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return new history rows from ``extract_version_rows`` whose type and creature both exist."""
    with_species = join_parents(
        filter_by_creature_ids(creatures, candidates), species, "species_id"
    )
    initial_generations = with_species.selectExpr(
        "creature_id", "first_generation AS birth"
    ).distinct()
    effective_from = F.expr(
        f"if(first_generation = {INITIAL_VERSION}, birth, first_generation)"
    )
    columns = WAREHOUSE_SCHEMAS["type_history"].names
    resolved = (
        extract_version_rows(candidates)
        .join(types.drop(BATCH_COLUMN).distinct(), "type_name")
        .join(initial_generations, "creature_id")
        .withColumn("first_generation", effective_from)
        .select(*columns)
        .distinct()
    )
    return anti_join_existing(
        resolved,
        filter_by_creature_ids(history, candidates),
        columns,
        nullable=["first_generation"],
    )


def missing_species_lookups(candidates: DataFrame, creatures: DataFrame) -> DataFrame:
    """Return (id, lookup, missing_name) for creatures skipped because of an unknown species."""
    return unstored_creatures(candidates, creatures).selectExpr(
        "creature_id AS id", "'species' AS lookup", "species_name AS missing_name"
    )


def missing_type_lookups(candidates: DataFrame, types: DataFrame) -> DataFrame:
    """Return (id, lookup, missing_name) for each reference to an unknown type."""
    return anti_join_existing(
        extract_version_rows(candidates), types, ["type_name"]
    ).selectExpr("creature_id AS id", "'type' AS lookup", "type_name AS missing_name")
