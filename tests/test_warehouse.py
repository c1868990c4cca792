"""Tests for warehouse loads, merges and marts against a catalogue with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from faunaflow.plans.workspace import create_lake
from faunaflow.schemas import CHANGE_SCHEMA, WAREHOUSE_SCHEMAS
from faunaflow.sources.dataset import Dataset
from faunaflow.warehouse import marts, merges
from faunaflow.warehouse.loader import Loader
from faunaflow.warehouse.repair import KeyIntegrityError, Repair, validate_keys
from tests.catalogues import (
    CREATURES,
    GENERATIONS,
    TYPES,
    make_change,
    make_record,
    write_dataset,
)
from tests.support import (
    Stopped,
    assert_rows_equal,
    make_df,
    sort_rows,
    measured,
    plain,
)

CHANGE_FEED = [
    make_change(1, "generation", GENERATIONS),
    make_change(2, "type", TYPES),
    make_change(3, "creature", CREATURES),
    make_change(
        4,
        "creature",
        [make_record(8, "purged", "owl", [], ["peck"], {})],
        action="DELETE",
    ),
    # Synthetic payload that simulates a truncated file.
    make_change(5, "creature", '[{"id": 9'),
]


def load(lake, changes: list[tuple]) -> bool:
    return Loader(lake.warehouse).run(make_df(lake.root.spark, changes, CHANGE_SCHEMA))


def collect_warehouse_tables(lake) -> dict[str, list[tuple]]:
    return {
        name: sort_rows(lake.warehouse.read(name).collect())
        for name in WAREHOUSE_SCHEMAS
    }


@pytest.fixture(scope="module")
def loaded(spark):
    """A lake with the full catalogue, loaded in one run after its views were published."""
    lake = create_lake(spark)
    lake.publish()
    assert lake.catalog.read(marts.COUNT_BY_TYPE).isEmpty()
    load(lake, CHANGE_FEED)
    return lake


def test_table_row_counts(loaded):
    assert list(loaded.warehouse.row_counts().values()) == [5, 7, 4, 7, 6, 9, 12]


def test_generation_zero_resolves_to_species_generation(loaded):
    history = loaded.warehouse.read("type_history").filter("creature_id IN (3, 4, 5)")
    assert_rows_equal(history, [(5, 3, 1), (5, 3, 2), (6, 3, 2), (1, 4, 2), (2, 5, 9)])


def test_malformed_changes_are_quarantined_and_unknown_species_stay_pending(loaded):
    loader = Loader(loaded.warehouse)
    assert_rows_equal(loader.quarantine.read(), CHANGE_FEED[4:])
    assert_rows_equal(loader.pending_lookups(), [(6, "species", "missing")])


def test_count_by_type(loaded):
    assert plain(
        loaded.catalog.read(marts.COUNT_BY_TYPE).drop("type_id").collect()
    ) == (
        ("grass", 2, 0, None),
        ("fairy", 2, 1, 0),
        ("steel", 1, 0, -1),
        ("normal", 1, 0, 0),
        ("poison", 1, 0, 0),
        ("electric", 1, 1, 0),
        ("unknown", 0, None, -1),
    )


def test_count_by_move_sorts_unused_move_first(spark, loaded):
    tables = {name: loaded.warehouse.read(name) for name in marts.COUNT_BY_MOVE.tables}
    tables["moves"] = tables["moves"].union(
        make_df(spark, [(50, "idle")], WAREHOUSE_SCHEMAS["moves"])
    )
    assert plain(marts.COUNT_BY_MOVE.over(tables).drop("move_id").collect()) == (
        ("idle", None, None, None),
        ("tackle", 4, 2, None),
        ("vine", 2, 0, -2),
        ("sing", 2, 1, 0),
        ("spark", 1, None, -1),
    )


def test_total_stats_sorts_null_total_first(loaded):
    rows = loaded.catalog.read(marts.TOTAL_STATS).collect()
    _, names, totals = zip(*rows)
    assert names == ("owl", "alt", "magnet", "puff", "nova", "sprout")
    assert totals == (None, 600, 325, 323, 318, 318)


def test_type_by_generation_pivots_on_arbitrary_generations(loaded):
    mart = marts.type_by_generation([1, 2, 9])
    counts = mart.over({name: loaded.warehouse.read(name) for name in mart.tables})
    expected = [
        (2, "grass", 2, 0, 1),
        (5, "electric", 1, 1, 0),
        (99, "unknown", 0, 0, 0),
    ]
    assert_rows_equal(counts.filter("type_id IN (2, 5, 99)"), expected)


def test_load_writes_nothing_without_pending_changes(loaded):
    batches = loaded.warehouse["stats"].batches()
    assert not load(loaded, CHANGE_FEED)
    assert loaded.warehouse["stats"].batches() == batches


def test_noop_run_reads_no_warehouse_tables(spark, lake):
    unmatched_record = make_record(1, "stray", "unknown", [1] * 6, [], {})
    feed = [
        make_change(1, "generation", GENERATIONS),
        make_change(2, "creature", [unmatched_record]),
    ]
    loader = Loader(lake.warehouse, ["creatures"])
    changes = make_df(spark, feed, CHANGE_SCHEMA)
    assert loader.run(changes) and loader.pending_lookups().count() == 1
    with measured(spark) as metrics:
        assert not loader.run(changes)
    assert metrics["rows"] == 0


def test_species_without_pending_lookups_trigger_no_downstream_loads(spark, lake):
    changes = make_df(spark, CHANGE_FEED[:1], CHANGE_SCHEMA)
    with measured(spark) as species_only_metrics:
        Loader(create_lake(spark).warehouse, ["species"]).run(changes)
    with measured(spark) as all_tables_metrics:
        Loader(lake.warehouse).run(changes)
    assert all_tables_metrics["jobs"] <= species_only_metrics["jobs"] + 1
    assert lake.warehouse.read("species").count() == 5
    assert not Loader(lake.warehouse).waiting.batches()


def test_reapplying_changes_without_cursor_is_idempotent(spark, loaded):
    before = collect_warehouse_tables(loaded)
    loader = Loader(loaded.warehouse)
    loader.apply(make_df(spark, CHANGE_FEED, CHANGE_SCHEMA))
    assert collect_warehouse_tables(loaded) == before
    assert loader.quarantine.read().count() == loader.pending_lookups().count() == 1


def test_load_interrupted_at_each_step_matches_uninterrupted_load(
    lake, loaded, stop_at
):
    for target in (
        "/moves/",
        "/creatures/",
        "/type_history/",
        "/waiting/v",
        "/admitted/",
    ):
        stop_at(target)
        with pytest.raises(Stopped):
            load(lake, CHANGE_FEED)
    assert load(lake, CHANGE_FEED)
    assert collect_warehouse_tables(lake) == collect_warehouse_tables(loaded)
    assert_rows_equal(
        Loader(lake.warehouse).pending_lookups(), [(6, "species", "missing")]
    )


def test_load_handles_late_arriving_dimensions_and_ignores_updates(lake, loaded):
    load(lake, [make_change(1, "creature", CREATURES[3:])])
    initial_moves = lake.warehouse.read("moves").collect()
    updated_record = make_record(
        5, "renamed", "owl", [1] * 6, ["tackle"], {4: ["steel"]}
    )
    load(
        lake,
        [
            make_change(2, "creature", [updated_record, *CREATURES]),
            make_change(3, "generation", GENERATIONS),
        ],
    )
    assert lake.warehouse.read("type_history").isEmpty()
    load(lake, [make_change(4, "type", TYPES)])
    assert_rows_equal(
        lake.warehouse.creature_overview(), loaded.warehouse.creature_overview()
    )
    assert_rows_equal(
        lake.warehouse.read("type_history"), loaded.warehouse.read("type_history")
    )
    assert set(initial_moves) < set(lake.warehouse.read("moves").collect())


def test_run_without_new_changes_resolves_pending_lookup_once_species_arrives(
    spark, lake
):
    load(lake, CHANGE_FEED)
    late_change = make_change(
        6, "generation", [{"id": 3, "creature_species": ["missing"]}]
    )
    Loader(lake.warehouse, ["species"]).run(
        make_df(spark, [late_change], CHANGE_SCHEMA)
    )
    assert load(lake, CHANGE_FEED)
    assert_rows_equal(lake.warehouse["type_history"].read_batch(2), [(1, 6, 3)])
    assert Loader(lake.warehouse).pending_lookups().isEmpty()
    assert lake.warehouse["stats"].batches() == lake.warehouse["moves"].batches() == [1]
    assert not load(lake, CHANGE_FEED)


def test_new_type_with_duplicate_name_backfills_type_history(lake):
    load(lake, CHANGE_FEED)
    load(
        lake,
        [
            make_change(
                6, "type", [{"id": 60, "name": "steel"}, {"id": 1, "name": "steel"}]
            )
        ],
    )
    assert_rows_equal(lake.warehouse["type_history"].read_batch(2), [(60, 3, 2)])


def test_orphaned_foreign_keys_do_not_match_new_species_or_moves(spark, tmp_path):
    tables = {"stored_creatures": [(3, "magnet", 1)], "stored_creature_moves": [(1, 5)]}
    lake = create_lake(
        spark, stored=Dataset(spark, write_dataset(tmp_path, tables)).stored_paths()
    )
    load(lake, CHANGE_FEED)
    assert lake.warehouse.read("species").filter("species_id = 1").count() == 1
    assert lake.warehouse.read("type_history").filter("creature_id = 3").isEmpty()
    assert_rows_equal(
        lake.warehouse["creature_moves"].read_batch(1).filter("creature_id = 5"),
        [(1, 5)],
    )


def test_load_scans_stored_creatures_once(spark, tmp_path):
    filler_rows = [(n, "other", 1) for n in range(20_000, 40_000)]
    tables = {
        "stored_species": [(1, "owl", 2)],
        "stored_creatures": [
            *filler_rows,
            (4, None, 1),
            (4, None, 1),
            (None, "ghost", 1),
        ],
    }
    lake = create_lake(
        spark, stored=Dataset(spark, write_dataset(tmp_path, tables)).stored_paths()
    )
    with measured(spark) as metrics:
        load(lake, CHANGE_FEED)
    assert len(filler_rows) < metrics["rows"] < 1.5 * len(filler_rows)
    history = lake.warehouse.read("type_history").filter("creature_id IN (4, 5)")
    assert_rows_equal(history, [(1, 4, 2), (2, 5, 9)])
    assert lake.warehouse.read("creatures").filter("creature_id = 4").count() == 2
    assert_rows_equal(
        Loader(lake.warehouse).pending_lookups(), [(6, "species", "missing")]
    )


def test_loader_rejects_unknown_tables(lake):
    with pytest.raises(ValueError, match="habitats"):
        Loader(lake.warehouse, ["habitats"])


@pytest.fixture
def stored(spark, tmp_path):
    """A published warehouse with a duplicate move name, a null move name and an orphaned link."""
    tables = {
        "stored_moves": [(1, "sing"), (2, "sing"), (3, None), (4, "vine")],
        "stored_creature_moves": [
            (1, 7),
            (2, 7),
            (3, 7),
            (4, 7),
            (5, 7),
            (2, 8),
            (2, 8),
        ],
        "stored_creatures": [(7, "alt", 1)],
        "stored_stats": [(7, *[1] * 6), (7, *[2] * 6)],
    }
    lake = create_lake(
        spark, stored=Dataset(spark, write_dataset(tmp_path, tables)).stored_paths()
    )
    lake.publish()
    return lake


@pytest.fixture
def edit(spark):
    updated_record = make_record(7, "alt", "sprout", [5] * 6, ["vine", "peck"], {})
    return make_df(
        spark,
        [make_change(1, "creature", [CREATURES[6], updated_record])],
        CHANGE_SCHEMA,
    )


def test_views_reflect_only_completed_upserts(stored, edit, stop_at):
    stop_at("/stats/v1")
    with pytest.raises(Stopped):
        merges.upsert_stats(edit, stored.warehouse)
    assert_rows_equal(
        stored.catalog.read(marts.TOTAL_STATS), [(7, "alt", 6), (7, "alt", 12)]
    )
    for _ in range(2):
        merges.upsert_stats(edit, stored.warehouse)
        assert_rows_equal(stored.catalog.read(marts.TOTAL_STATS), [(7, "alt", 30)])
        stored.publish()


def test_sync_creature_moves_recovers_from_interruption_and_is_idempotent(
    stored, edit, stop_at
):
    stop_at("/creature_moves/v1")
    with pytest.raises(Stopped):
        merges.sync_creature_moves(edit, stored.warehouse)
    move_changes = merges.sync_creature_moves(edit, stored.warehouse)
    assert_rows_equal(move_changes, [(7, "peck", "added"), (7, "sing", "removed")])
    assert merges.sync_creature_moves(edit, stored.warehouse).isEmpty()
    expected_links = [(3, 7), (4, 7), (5, 7), (6, 7), (2, 8), (2, 8)]
    assert_rows_equal(stored.warehouse.read("creature_moves"), expected_links)


def test_merge_duplicate_moves_keeps_one_key_per_name(stored):
    links = merges.merge_duplicate_moves(stored.warehouse)
    assert_rows_equal(links.filter(F.col("source_rows") > 1), [(1, 7, 2), (1, 8, 2)])
    assert_rows_equal(
        stored.warehouse.read("moves"), [(1, "sing"), (3, None), (4, "vine")]
    )
    assert stored.warehouse.read("creature_moves").columns == ["move_id", "creature_id"]


def test_repair_interrupted_between_tables_loses_no_rows(spark, tmp_path, stop_at):
    tables = {
        "stored_species": [(1, "owl", 2), (2, "owl", 1), (3, None, 1), (4, None, 1)],
        "stored_types": [(1, None), (1, "normal"), (1, "normal")],
        "stored_moves": [(1, "sing"), (2, "sing")],
        "stored_creatures": [
            (7, None, 1),
            (7, "b", 1),
            (7, "a", 2),
            (7, "A", 9),
            (8, "stray", 9),
        ],
        "stored_stats": [
            (7, None, *[1] * 5),
            (7, *[3] * 6),
            (7, *[2] * 6),
            (8, *[1] * 6),
        ],
        "stored_creature_moves": [(1, 7), (2, 7), (2, 7), (5, 7), (1, 8), (1, 9)],
        "stored_type_history": [(1, 7, None), (1, 7, None), (1, 7, 2), (2, 7, 2)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, tables))
    with pytest.raises(KeyIntegrityError, match=str(sorted(WAREHOUSE_SCHEMAS))[1:-1]):
        validate_keys(dataset.warehouse())
    lake = create_lake(spark, stored=dataset.stored_paths())
    repair = Repair(lake.warehouse)
    for target in ("warehouse/stats/v", "warehouse/moves/v"):
        stop_at(target)
        with pytest.raises(Stopped):
            repair.run()
    repair.run()
    expected_report = [
        (7, "a", 1, 12, 1, 2, 3, 7),
        (8, None, None, None, 0, 0, 3, 0),
        (9, None, None, None, 0, 0, 1, 0),
    ]
    assert_rows_equal(repair.creature_report(), expected_report)
    assert_rows_equal(repair.quarantine["species"].read(), [(2, "owl", 1, "merged", 1)])
    for name, retained_rows in collect_warehouse_tables(lake).items():
        quarantined_count = sum(
            row.copies for row in repair.quarantine[name].read().collect()
        )
        assert len(retained_rows) + quarantined_count == len(tables[f"stored_{name}"])
