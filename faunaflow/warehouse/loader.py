"""Apply staged changes to the warehouse idempotently and in dependency order."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faunaflow.functions.json import parse_array
from faunaflow.operators.flatten import compute_once
from faunaflow.operators.joins import matching, anti_join_table, anti_join_existing
from faunaflow.operators.keys import first_per_key
from faunaflow.schemas import CHANGE_SCHEMA, LONG, STRING, struct_of
from faunaflow.session import run_concurrently
from faunaflow.sources.records import FEED_ORDER, filter_inserts, record_fields
from faunaflow.storage.scratch import (
    materialize,
    materialize_partitioned,
    scratch_scope,
)
from faunaflow.storage.table import BATCH_COLUMN, Table
from faunaflow.warehouse import loads
from faunaflow.warehouse.cursor import Cursor
from faunaflow.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """A load's source staging table, required record fields and lookup table dependencies."""

    resource: str
    fields: tuple[str, ...]
    needs: tuple[str, ...] = ()


LOAD_SPECS = {
    "species": LoadSpec("generation", ("creature_species",)),
    "types": LoadSpec("type", ("name",)),
    "moves": LoadSpec("creature", ("moves",)),
    "stats": LoadSpec("creature", ("stats",)),
    "creatures": LoadSpec("creature", ("name", "species"), ("species",)),
    "creature_moves": LoadSpec("creature", ("moves",), ("moves",)),
    "type_history": LoadSpec(
        "creature", ("types_by_generation",), ("species", "types", "creatures")
    ),
}
# Sentinel resource for a change whose payload is not a JSON array.
UNREADABLE = "unreadable"

TYPE_VERSION_SCHEMA = struct_of(first_generation=LONG, types=ArrayType(STRING))
ADMITTED_SCHEMA = struct_of(
    resource=STRING, id=LONG, types_by_generation=ArrayType(TYPE_VERSION_SCHEMA)
)
MISSING_LOOKUP_SCHEMA = struct_of(lookup=STRING, missing_name=STRING)
PENDING_RECORD_SCHEMA = struct_of(
    ADMITTED_SCHEMA,
    name=STRING,
    species=STRING,
    awaits=ArrayType(MISSING_LOOKUP_SCHEMA),
)


class Loader:
    """Loads the given tables and their lookup dependencies from staged changes.

    State persisted between runs includes the cursor, the ids whose first record was accepted
    (``admitted``), the records with an unresolved species or type (``waiting``), and the last
    batches of those two tables they were checked against (``tried``). Each selection of tables
    has its own state.
    """

    def __init__(self, warehouse: Warehouse, tables: Iterable[str] = tuple(LOAD_SPECS)):
        requested = set(tables)
        if not requested or not requested <= set(LOAD_SPECS):
            raise ValueError(
                f"expected some of the tables {tuple(LOAD_SPECS)}, got {sorted(requested)}"
            )
        self.warehouse = warehouse
        self.tables = requested.union(*(LOAD_SPECS[table].needs for table in requested))
        state_name = (
            "all" if self.tables == set(LOAD_SPECS) else "-".join(sorted(self.tables))
        )
        state_folder = warehouse.folder / "loads" / state_name
        self.cursor = Cursor(state_folder / "cursor")
        self.tried = Cursor(state_folder / "tried")
        self.admitted = Table(state_folder / "admitted", ADMITTED_SCHEMA)
        self.waiting = Table(state_folder / "waiting", PENDING_RECORD_SCHEMA)
        self.quarantine = Table(state_folder / "quarantine", CHANGE_SCHEMA)

    def run(self, changes: DataFrame) -> bool:
        """Apply unconsumed changes, retry pending records and advance the cursor.

        Returns False without writing if there are no new changes and no pending lookup resolves.
        """
        new_changes = self.cursor.pending(self._relevant(changes))
        last_ids = dict(new_changes.groupBy("resource").max("change_id").collect())
        if not last_ids and not self._has_released():
            log.info("no change is pending")
            return False
        self.apply(new_changes)
        self.cursor.advance(last_ids)
        log.info("consumed changes up to %s", last_ids)
        return True

    @scratch_scope()
    def apply(self, changes: DataFrame) -> None:
        """Apply changes idempotently, regardless of the cursor."""
        _LoadRun(
            self, *materialize_partitioned(self.parse(changes), "resource")
        ).execute()
        self.tried.advance(self._lookup_batches())

    def pending_lookups(self) -> DataFrame:
        """Return (creature_id, lookup, missing_name) for each unresolved species or type."""
        return self.waiting.read().selectExpr("id AS creature_id", "inline(awaits)")

    def parse(self, changes: DataFrame) -> DataFrame:
        """Parse typed records for all loads in one pass, with one row per ``unreadable`` change."""
        fields = {field for table in self.tables for field in LOAD_SPECS[table].fields}
        files = compute_once(
            filter_inserts(self._relevant(changes)), items=parse_array("json_data")
        )
        # Drop the raw JSON of valid files before exploding to avoid copying it into every record.
        unreadable = F.when(F.isnull("items"), F.struct(*CHANGE_SCHEMA.names))
        resource = F.when(F.isnull("items"), UNREADABLE).otherwise(F.col("resource"))
        records = F.posexplode(F.coalesce("items", F.array(F.lit(None)))).alias(
            "pos", "record"
        )
        return (
            files.withColumns({"unreadable": unreadable, "resource": resource})
            .select("resource", "change_id", "filename", "unreadable", records)
            .select(
                "resource",
                *FEED_ORDER,
                *record_fields(["id", *sorted(fields)]),
                "unreadable",
            )
        )

    def _has_released(self) -> bool:
        """Return whether any pending species or type lookup can now be resolved."""
        if (
            not self.waiting.batches()
            or self.tried.position() == self._lookup_batches()
        ):
            return False
        species = self.warehouse.read("species").selectExpr("'species'", "species_name")
        types = self.warehouse.read("types").selectExpr("'type'", "type_name")
        known_names = species.union(types).toDF(*MISSING_LOOKUP_SCHEMA.names)
        return not matching(
            known_names, self.pending_lookups(), MISSING_LOOKUP_SCHEMA.names
        ).isEmpty()

    def _lookup_batches(self) -> dict[str, int]:
        return {
            table: self.warehouse[table].last_batch() for table in ("species", "types")
        }

    def _relevant(self, changes: DataFrame) -> DataFrame:
        resources = {LOAD_SPECS[table].resource for table in self.tables}
        return changes.filter(F.col("resource").isin(sorted(resources)))


class _LoadRun:
    """Applies one batch of parsed changes in three sequential steps of concurrent jobs.

    Loader state is committed only after all tables, with the admitted ids last. Until then, a
    retry selects the same candidate records and inserts whatever the interrupted run missed.
    """

    def __init__(self, loader: Loader, parsed: DataFrame, present_resources: set[str]):
        self.loader = loader
        self.warehouse = loader.warehouse
        self.parsed = parsed
        self.present = present_resources

    def execute(self) -> None:
        loader = self.loader
        candidates, _ = self._step(
            ["species", "moves"], self.parsed, self._winners, self._quarantine
        )
        if candidates is None:
            return
        history_records = (
            self._typed(candidates) if "type_history" in loader.tables else None
        )
        admitted_draft, creatures = self._step(
            ["types", "stats", "creature_moves"],
            candidates,
            lambda: loader.admitted.draft(
                candidates.filter("is_new").to(ADMITTED_SCHEMA)
            ),
            partial(self._load_creatures, candidates, history_records),
        )
        if creatures is not None:
            jobs = [lambda: loader.waiting.draft(self._waiting(candidates, creatures))]
            if history_records is not None:
                jobs.append(partial(self._load_history, history_records, creatures))
            pending_draft, *_ = run_concurrently(self.warehouse.folder.spark, jobs)
            loader.waiting.commit_replace(pending_draft)
        loader.admitted.commit_unless_empty(admitted_draft)

    def _step(
        self, tables: list[str], records: DataFrame, *jobs: Callable[[], object]
    ) -> list:
        """Load the enabled ``tables`` concurrently with ``jobs`` and return the jobs' results."""
        load_jobs = [
            partial(self._load, t, records) for t in tables if t in self.loader.tables
        ]
        return run_concurrently(self.warehouse.folder.spark, [*jobs, *load_jobs])[
            : len(jobs)
        ]

    def _load(self, table: str, records: DataFrame) -> None:
        if LOAD_SPECS[table].resource not in self.present:
            return
        incoming = _filter_by_resource(records, LOAD_SPECS[table].resource)
        existing = self._read(table)
        match table:
            case "species":
                new_rows = loads.new_species(incoming, existing)
            case "moves":
                new_rows = loads.new_moves(incoming, existing)
            case "types":
                new_rows = loads.new_types(incoming, existing)
            case "stats":
                new_rows = loads.new_stats(incoming.filter("is_new"), existing)
            case _:
                new_rows = loads.new_creature_moves(
                    incoming.filter("is_new"), self._read("moves"), existing
                )
        self.warehouse[table].append(new_rows)

    def _load_creatures(
        self, candidates: DataFrame, history_records: DataFrame | None
    ) -> DataFrame | None:
        """Insert new and pending creatures, if enabled, and return the rows matching the records.

        The table is scanned once; the type history load and pending lookup check reuse the result.
        """
        if "creatures" not in self.loader.tables:
            return None
        table = self.warehouse["creatures"]
        incoming = _filter_by_resource(candidates, "creature")
        existing = materialize(
            loads.filter_by_creature_ids(
                table.read_numbered(),
                incoming if history_records is None else history_records,
            )
        )
        inserted = table.append(
            loads.new_creatures(incoming, self._read("species"), existing)
        )
        return existing.unionByName(
            inserted.withColumn(BATCH_COLUMN, F.lit(table.last_batch()))
        )

    def _load_history(self, history_records: DataFrame, creatures: DataFrame) -> None:
        types, species, history = map(self._read, ("types", "species", "type_history"))
        new_rows = loads.new_type_history(
            history_records, types, creatures, species, history
        )
        self.warehouse["type_history"].append(new_rows)

    def _read(self, table: str) -> DataFrame:
        return self.warehouse[table].read_numbered()

    def _winners(self) -> DataFrame | None:
        """Return the candidates: each unseen id's first record (``is_new``) plus pending records.

        Returns None, which skips the later steps, if there are no incoming or pending records, or
        if only species and moves are loaded, since those loads take their names from all records.
        """
        if self.loader.tables <= {"species", "moves"}:
            return None
        pending = (
            self.loader.waiting.read().drop("awaits").withColumn("is_new", F.lit(False))
        )
        if self.present.isdisjoint({"creature", "type"}) and pending.isEmpty():
            return None
        keys = ["resource", "id"]
        records = self.parsed.filter("resource <> 'generation' AND id IS NOT NULL")
        deduplicated = first_per_key(
            records.drop("creature_species", "unreadable"), keys, FEED_ORDER
        )
        unseen = anti_join_table(
            deduplicated, self.loader.admitted.read(), keys
        ).withColumn("is_new", F.lit(True))
        return materialize(
            unseen.unionByName(
                anti_join_existing(pending, unseen, keys), allowMissingColumns=True
            )
        )

    def _typed(self, candidates: DataFrame) -> DataFrame:
        """Return the creature records to process in the type history load.

        A new type may share an existing type's name and so match records that were never pending.
        In the rare run that adds a type, those previously admitted records are reprocessed.
        """
        records = _filter_by_resource(candidates, "creature").to(ADMITTED_SCHEMA)
        admitted = self.loader.admitted
        new_type_names = _filter_by_resource(candidates, "type").selectExpr(
            "name AS type_name"
        )
        if (
            "type" not in self.present
            or not admitted.batches()
            or new_type_names.isEmpty()
        ):
            return records
        prior_records = _filter_by_resource(admitted.read(), "creature")
        matches = loads.extract_version_rows(prior_records).join(
            new_type_names, "type_name", "left_semi"
        )
        affected_ids = matches.selectExpr("creature_id AS id")
        return records.unionByName(prior_records.join(affected_ids, "id", "left_semi"))

    def _waiting(self, candidates: DataFrame, creatures: DataFrame) -> DataFrame:
        """Return creature records with unresolved lookups, listed in the ``awaits`` column."""
        records = _filter_by_resource(candidates, "creature")
        missing = loads.missing_species_lookups(records, creatures)
        if "type_history" in self.loader.tables:
            missing = missing.unionByName(
                loads.missing_type_lookups(records, self.warehouse.read("types"))
            )
        lookups_agg = F.collect_set(F.struct(*MISSING_LOOKUP_SCHEMA.names)).alias(
            "awaits"
        )
        return records.join(missing.groupBy("id").agg(lookups_agg), "id").to(
            PENDING_RECORD_SCHEMA
        )

    def _quarantine(self) -> None:
        if UNREADABLE not in self.present:
            return
        quarantine = self.loader.quarantine
        unreadable = _filter_by_resource(self.parsed, UNREADABLE).select("unreadable.*")
        quarantine.append(
            anti_join_existing(unreadable, quarantine.read(), ["change_id", "filename"])
        )


def _filter_by_resource(df: DataFrame, resource: str) -> DataFrame:
    return df.filter(f"resource = '{resource}'")
