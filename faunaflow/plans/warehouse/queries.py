"""Warehouse load, repair and data mart queries."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.arrays import row_total
from faunaflow.lake import Lake
from faunaflow.operators.joins import lookup_key, union_all
from faunaflow.operators.versions import latest_version
from faunaflow.plans.workspace import create_lake, build_run_report
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.records import parse_staged_records
from faunaflow.storage.table import BASE_BATCH, BATCH_COLUMN
from faunaflow.warehouse import marts, merges
from faunaflow.warehouse.loader import Loader
from faunaflow.warehouse.repair import Repair
from faunaflow.warehouse.tables import Warehouse


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes into all seven tables twice and report the rows inserted per run."""
    changes, warehouse = _open_changes_and_warehouse(spark, data_dir)
    batch_watermarks = [warehouse.last_batches()]
    for _ in range(2):
        Loader(warehouse).run(changes)
        batch_watermarks.append(warehouse.last_batches())
    before, after, after_rerun = counters = Counter(), Counter(), Counter()
    for (table, batch), row_count in warehouse.batch_sizes().items():
        for last_batches, table_counts in zip(batch_watermarks, counters):
            table_counts[table] += row_count if batch <= last_batches[table] else 0
    report_rows = (
        {
            "table_name": table,
            "rows_before": before[table],
            "rows_inserted": after[table] - before[table],
            "rows_after": after[table],
            "rows_on_rerun": after_rerun[table] - after[table],
        }
        for table in warehouse.tables
    )
    return build_run_report(spark, report_rows)


def load_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted species with their surrogate keys."""
    return _read_inserted_rows(_load(spark, data_dir, "species"), "species")


def load_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted moves with their surrogate keys."""
    return _read_inserted_rows(_load(spark, data_dir, "moves"), "moves")


def load_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted types."""
    return _read_inserted_rows(_load(spark, data_dir, "types"), "types")


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted stats rows."""
    return _read_inserted_rows(_load(spark, data_dir, "stats"), "stats")


def load_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted creatures with their species key and name."""
    loader = _load(spark, data_dir, "creatures")
    joined = _read_inserted_rows(loader, "creatures").join(
        loader.warehouse.read("species"), "species_id"
    )
    return joined.select("creature_id", "creature_name", "species_id", "species_name")


def load_creature_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted creature-move links with their move names."""
    loader = _load(spark, data_dir, "creature_moves")
    return _read_inserted_rows(loader, "creature_moves").join(
        loader.warehouse.read("moves"), "move_id"
    )


def load_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and return the inserted type history rows."""
    return _read_inserted_rows(_load(spark, data_dir, "type_history"), "type_history")


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the unresolved species and type lookups of staged creatures."""
    return _load(spark, data_dir, "type_history").pending_lookups()


def quarantined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the staged files quarantined for not containing a JSON array."""
    return _load(spark, data_dir, "species", "types", "moves").quarantine.read()


def lookup_move_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged move names to their dimension keys, dropping unmatched names."""
    dataset = Dataset(spark, data_dir)
    records = parse_staged_records(
        dataset.read("staged_changes"), "creature", ["id", "moves"]
    )
    move_names = records.select(
        "*", F.posexplode("moves").alias("move_pos", "move_name")
    )
    return lookup_key(move_names, dataset.read("stored_moves"), "move_name").selectExpr(
        "change_id",
        "pos AS record_pos",
        "bigint(move_pos) AS move_pos",
        "id AS creature_id",
        "move_id",
    )


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each creature's latest staged record and return the resulting stats table."""
    return merges.upsert_stats(*_open_changes_and_warehouse(spark, data_dir))


def sync_creature_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links inserted and deleted to match each creature's latest staged record."""
    return merges.sync_creature_moves(*_open_changes_and_warehouse(spark, data_dir))


def merge_duplicate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate moves by name and return the resulting creature-move link table."""
    return merges.merge_duplicate_moves(
        _lake_from_stored_tables(spark, data_dir).warehouse
    )


def merge_duplicate_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate species by name and return the resulting creatures table."""
    return merges.merge_duplicate_species(
        _lake_from_stored_tables(spark, data_dir).warehouse
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair key violations in all tables and report retained and removed rows per creature."""
    repair = Repair(_lake_from_stored_tables(spark, data_dir).warehouse)
    repair.run()
    return repair.creature_report()


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and all tables from landed files and return the creature overview."""
    lake = create_lake(spark)
    lake.load_files(Dataset(spark, data_dir).read("landed_files"))
    return lake.warehouse.creature_overview()


def current_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all type history rows for each creature's latest version."""
    history = Dataset(spark, data_dir).read("stored_type_history")
    return latest_version(history, "creature_id", "first_generation")


def mart_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature counts per current type, with differences from the adjacent counts."""
    return _mart_from_stored_tables(spark, data_dir, marts.COUNT_BY_TYPE).drop(
        "type_id"
    )


def mart_count_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature counts per move, with differences from the adjacent counts."""
    return _mart_from_stored_tables(spark, data_dir, marts.COUNT_BY_MOVE).drop(
        "move_id"
    )


def mart_total_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all creatures, ordered by the sum of their six stats."""
    return _mart_from_stored_tables(spark, data_dir, marts.TOTAL_STATS).drop(
        "creature_id"
    )


def mart_type_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per type, pivoted by the generation (1 to 8) in which each version starts."""
    return _mart_from_stored_tables(spark, data_dir, marts.TYPE_BY_GENERATION).drop(
        "type_id"
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views over empty tables, load the tables and report per-view row counts and sums."""
    lake = create_lake(spark)
    lake.catalog.publish(lake.warehouse)
    lake.warehouse.append_all(Dataset(spark, data_dir).warehouse())

    def summarize_mart(mart: marts.Mart) -> DataFrame:
        return lake.catalog.read(mart).agg(
            F.lit(mart.name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(row_total(mart.measures)), F.lit(0)).alias("measure_sum"),
        )

    return union_all(map(summarize_mart, marts.MARTS))


def files_to_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load landed files, then return creature counts per current type."""
    return _mart_from_landed_files(spark, data_dir, marts.COUNT_BY_TYPE)


def files_to_count_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load landed files, then return creature counts per move."""
    return _mart_from_landed_files(spark, data_dir, marts.COUNT_BY_MOVE).drop("move_id")


def files_to_type_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load landed files, then return the type-by-generation pivot."""
    return _mart_from_landed_files(spark, data_dir, marts.TYPE_BY_GENERATION)


def source_to_total_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the source and return creatures ranked by total stats."""
    lake = create_lake(spark)
    lake.run_all(Dataset(spark, data_dir).source())
    return lake.catalog.read(marts.TOTAL_STATS)


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily cycle (source check to marts) on the dataset's layers and report changes."""
    dataset = Dataset(spark, data_dir)
    landed = dataset.read("landed_files")
    staged = dataset.read("staged_changes")
    return create_lake(spark, landed, dataset.stored_paths(), staged).daily_cycle(
        dataset.source()
    )


def _lake_from_stored_tables(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake whose warehouse is seeded with the dataset's stored tables."""
    return create_lake(spark, stored=Dataset(spark, data_dir).stored_paths())


def _open_changes_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    """Return the pending changes and their target warehouse."""
    return (
        Dataset(spark, data_dir).read("staged_changes"),
        _lake_from_stored_tables(spark, data_dir).warehouse,
    )


def _load(spark: SparkSession, data_dir: str, *tables: str) -> Loader:
    changes, warehouse = _open_changes_and_warehouse(spark, data_dir)
    loader = Loader(warehouse, tables)
    loader.run(changes)
    return loader


def _read_inserted_rows(loader: Loader, table: str) -> DataFrame:
    return (
        loader.warehouse[table]
        .read_numbered()
        .filter(F.col(BATCH_COLUMN) > BASE_BATCH)
        .drop(BATCH_COLUMN)
    )


def _mart_from_stored_tables(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    lake = _lake_from_stored_tables(spark, data_dir)
    lake.catalog.publish(lake.warehouse, [mart])
    return lake.catalog.read(mart)


def _mart_from_landed_files(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    lake = create_lake(spark)
    lake.load_files(Dataset(spark, data_dir).read("landed_files"), mart.tables)
    lake.catalog.publish(lake.warehouse, [mart])
    return lake.catalog.read(mart)
