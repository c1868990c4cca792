"""Merge jobs that update or delete existing rows, unlike the insert-only loads.

Each job writes a new table version and publishes it atomically, so an interrupted job leaves the
previous version intact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_summary, matching, anti_join_table
from faunaflow.operators.keys import (
    assign_surrogate_keys,
    last_per_key,
    min_key_per_name,
)
from faunaflow.schemas import LONG, STRING
from faunaflow.sources.records import FEED_ORDER, parse_staged_records
from faunaflow.storage.scratch import materialize
from faunaflow.storage.table import Table
from faunaflow.warehouse.loads import (
    existing_move_links,
    extract_move_rows,
    extract_stat_rows,
)
from faunaflow.warehouse.tables import Warehouse

LINK_KEY = ["move_id", "creature_id"]
LINK_NATURAL_KEY = ["creature_id", "move_name"]


def upsert_stats(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each staged creature's stats from its latest record.

    Returns the merged table with an extra ``outcome`` column: inserted, replaced or kept.
    """
    existing = warehouse.read("stats")
    updates = materialize(extract_stat_rows(_get_latest_records(changes, "stats")))
    matched = matching(existing, updates, ["creature_id"])
    matched_ids = matched.select(
        "creature_id", F.lit("replaced").alias("outcome")
    ).distinct()
    upserts = updates.join(matched_ids, "creature_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged = existing.join(updates, "creature_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return (
        warehouse["stats"]
        .widened(outcome=STRING)
        .replace(upserts.unionByName(unchanged))
    )


def sync_creature_moves(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync each staged creature's move links with its latest record.

    Returns (creature_id, move_name, change_kind) for each link that was added or removed.
    """
    moves = warehouse.read("moves")
    links = warehouse.read("creature_moves")
    latest = materialize(_get_latest_records(changes, "moves"))
    incoming = extract_move_rows(latest).withColumn("wanted", F.lit(True))
    numbered_tables = (
        warehouse[name].read_numbered() for name in ("moves", "creature_moves")
    )
    existing = existing_move_links(latest, *numbered_tables).distinct()
    link_diff = materialize(
        incoming.join(existing, LINK_NATURAL_KEY, "full").filter(
            "wanted IS NULL OR move_id IS NULL"
        )
    )
    added = link_diff.filter("wanted").drop("move_id")
    removed = link_diff.filter("wanted IS NULL")

    # Reserve the keys of orphaned links too, or those links would resolve to unrelated new moves.
    used_keys = moves.select("move_id").unionByName(links.select("move_id"))
    new_names = anti_join_table(
        added.select("move_name").distinct(), moves, ["move_name"]
    )
    warehouse["moves"].append(
        assign_surrogate_keys(new_names, used_keys, "move_name", "move_id")
    )

    move_keys = min_key_per_name(warehouse.read("moves"), "move_name", "move_id")
    new_links = join_summary(added, move_keys, "move_name").select(*LINK_KEY)
    unchanged_links = links.join(removed, LINK_KEY, "left_anti")
    warehouse["creature_moves"].replace(unchanged_links.unionByName(new_links))
    change_kind = "if(wanted, 'added', 'removed') AS change_kind"
    return link_diff.selectExpr(*LINK_NATURAL_KEY, change_kind).distinct()


def merge_duplicate_moves(warehouse: Warehouse) -> DataFrame:
    """Deduplicate moves by name, keeping the smallest key; remap and return the links."""
    return _merge_duplicates_by_name(
        warehouse["moves"], warehouse["creature_moves"], "move_name", "move_id"
    )


def merge_duplicate_species(warehouse: Warehouse) -> DataFrame:
    """Deduplicate species by name, keeping the smallest key; remap and return the creatures."""
    species = warehouse["species"]
    creatures = warehouse["creatures"]
    return _merge_duplicates_by_name(species, creatures, "species_name", "species_id")


def _merge_duplicates_by_name(
    dimension: Table, child: Table, name_col: str, key_col: str
) -> DataFrame:
    """Deduplicate a dimension by name and remap the child table's foreign keys.

    Returns the distinct child rows, each with the number of ``source_rows`` merged into it.
    The child is published first, so a failure between the two writes orphans none of its keys.
    """
    members = dimension.read()
    canonical_keys = min_key_per_name(members, name_col, key_col).toDF(
        name_col, "survivor"
    )
    key_mapping = materialize(
        join_summary(members, canonical_keys, name_col)
        .filter(f"{key_col} <> survivor")
        .select(key_col, "survivor")
    )
    remapped = (
        child.read()
        .join(key_mapping, key_col, "left")
        .withColumn(key_col, F.coalesce("survivor", key_col))
        .groupBy(*child.schema.names)
        .agg(F.count("*").alias("source_rows"))
    )
    written = child.widened(source_rows=LONG).replace(remapped)
    dimension.replace(members.join(key_mapping, key_col, "left_anti"))
    return written


def _get_latest_records(changes: DataFrame, field: str) -> DataFrame:
    records = parse_staged_records(changes, "creature", ["id", field]).filter(
        "id IS NOT NULL"
    )
    return last_per_key(records.select("id", field, *FEED_ORDER), ["id"], FEED_ORDER)
