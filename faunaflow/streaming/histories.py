"""Streaming jobs that maintain one row per creature or per creature version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faunaflow.functions.arrays import or_empty
from faunaflow.operators.flatten import flatten_array
from faunaflow.operators.joins import key_range_filter, join_summary, matching
from faunaflow.operators.keys import first_per_key
from faunaflow.operators.versions import collapse_runs
from faunaflow.schemas import LONG, STRING, TIMESTAMP_NTZ, struct_of
from faunaflow.sources.records import (
    FEED_ORDER,
    parse_staged_creatures,
    parse_staged_records,
)
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize
from faunaflow.storage.table import KeyedTable, Table
from faunaflow.streaming.job import AggregatingJob, StreamJob

# A row with a null ``creature_id`` records the first listing of the species in ``listed_name``.
FIRST_SEEN_SCHEMA = struct_of(
    creature_id=LONG, listed_name=STRING, species_name=STRING, seen_in=LONG
)
SPECIES_MATCH_SCHEMA = struct_of(
    creature_id=LONG,
    species_name=STRING,
    creature_change_id=LONG,
    species_change_id=LONG,
    state=STRING,
)

TRACKED_FIELDS_SCHEMA = struct_of(
    creature_name=STRING, species_name=STRING, stats=ArrayType(LONG)
)
OBSERVATION_SCHEMA = struct_of(
    TRACKED_FIELDS_SCHEMA,
    creature_id=LONG,
    amnd_date=TIMESTAMP_NTZ,
    change_id=LONG,
    filename=STRING,
    pos=LONG,
)
RECORD_VERSION_SCHEMA = struct_of(
    struct_of(creature_id=LONG, version_no=LONG),
    TRACKED_FIELDS_SCHEMA,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    record_count=LONG,
)


class LateArrivingSpecies(AggregatingJob):
    """Classifies each creature as ready, late or waiting, based on when its species arrived.

    A stream-stream join would hold all creatures of a large species under one state key, and could
    not emit unmatched creatures without a watermark. Instead, the state holds the first occurrence
    of each creature and species, and each batch rejoins only the affected creatures.
    """

    def __init__(self, folder: Folder, stored_species: DataFrame):
        super().__init__(folder)
        self.stored_species = stored_species
        self.sightings = KeyedTable(
            folder / "sightings", FIRST_SEEN_SCHEMA, ["creature_id", "listed_name"]
        )
        self.matches = KeyedTable(
            folder / "matches",
            SPECIES_MATCH_SCHEMA,
            ["creature_id"],
            sorted_by=["species_name"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        creatures_df = parse_staged_creatures(stream_df, ["species"]).selectExpr(
            "creature_id", "species AS species_name", *FEED_ORDER
        )
        generations_df = parse_staged_records(
            stream_df, "generation", ["creature_species"]
        )
        listings_df = flatten_array(
            generations_df, FEED_ORDER, "creature_species", "listed_name"
        )
        combined_df = creatures_df.unionByName(listings_df, allowMissingColumns=True)
        occurrences_df = combined_df.withColumn("seen_in", F.col("change_id"))
        return first_per_key(occurrences_df, self.sightings.keys, FEED_ORDER)

    def write(self, batch_df: DataFrame, batch: int) -> None:
        updates_df = self.sightings.upsert(batch_df, batch)
        creatures_df = updates_df.filter("creature_id IS NOT NULL")
        rematch_df = self._woken(updates_df.filter("creature_id IS NULL"))
        affected_df = materialize(
            creatures_df.unionByName(
                rematch_df.join(creatures_df, "creature_id", "left_anti")
            ).selectExpr("creature_id", "species_name", "seen_in AS creature_change_id")
        )
        state_col = F.expr(
            """CASE WHEN is_stored OR species_change_id < creature_change_id THEN 'ready'
                    WHEN species_change_id IS NOT NULL THEN 'late'
                    ELSE 'waiting' END"""
        )
        joined_df = join_summary(
            affected_df, self._known_species(affected_df), "species_name", "left"
        )
        self.matches.upsert(joined_df.withColumn("state", state_col), batch)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _woken(self, listings_df: DataFrame) -> DataFrame:
        """Return the first-seen rows of creatures whose species has a new earliest listing."""
        species_df = listings_df.selectExpr("listed_name AS species_name", "seen_in")
        creature_ids_df = materialize(
            self.matches.log.read()
            .filter(key_range_filter(species_df, "species_name"))
            .join(species_df, "species_name")
            .filter("species_change_id IS NULL OR species_change_id > seen_in")
            .select("creature_id")
        )
        return self.sightings.read(matching=creature_ids_df)

    def _known_species(self, creatures_df: DataFrame) -> DataFrame:
        stored_df = self.stored_species.selectExpr("species_name", "true AS is_stored")
        listings_df = self.sightings.log.read().selectExpr(
            "listed_name AS species_name", "seen_in"
        )
        species_df = stored_df.unionByName(listings_df, allowMissingColumns=True)
        pruned_df = species_df.filter(key_range_filter(creatures_df, "species_name"))
        return (
            matching(pruned_df, creatures_df, ["species_name"])
            .groupBy("species_name")
            .agg(
                F.max("is_stored").alias("is_stored"),
                F.min("seen_in").alias("species_change_id"),
            )
        )


class RecordVersions(StreamJob):
    """Maintains an SCD Type 2 history of each creature's name, species and stats by load time.

    A late-arriving record can split a closed version, so all observations are retained and each
    batch rebuilds the history of the affected creatures. Adding a record never reduces the number
    of versions, so the upsert supersedes all previous rows for those creatures.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.observations = Table(
            folder / "observations", OBSERVATION_SCHEMA, sorted_by=["creature_id"]
        )
        self.versions = KeyedTable(
            folder / "versions", RECORD_VERSION_SCHEMA, ["creature_id", "version_no"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = parse_staged_creatures(stream_df, ["name", "species", "stats"])
        renamed_df = records_df.withColumnsRenamed(
            {"name": "creature_name", "species": "species_name"}
        )
        return renamed_df.withColumn("stats", or_empty("stats")).select(
            *OBSERVATION_SCHEMA.names
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        affected_ids_df = self.observations.append(batch_df, batch).select(
            "creature_id"
        )
        pruned_df = self.observations.read().filter(
            key_range_filter(affected_ids_df, "creature_id")
        )
        observations_df = join_summary(
            pruned_df, affected_ids_df.distinct(), "creature_id", "left_semi"
        )
        versions_df = collapse_runs(
            observations_df,
            "creature_id",
            "amnd_date",
            FEED_ORDER,
            TRACKED_FIELDS_SCHEMA.names,
        )
        self.versions.upsert(versions_df, batch)

    def result(self) -> DataFrame:
        return self.versions.read()
