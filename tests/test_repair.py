"""Tests for warehouse repair: rows scanned and handling of duplicate, null and missing keys."""

import pytest

from faunaflow.plans.workspace import create_lake
from faunaflow.sources.dataset import Dataset
from faunaflow.warehouse.repair import Repair
from tests.catalogues import write_dataset
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, configured, measured

DIMENSIONS = {
    "stored_species": [(1, "owl", 1)],
    "stored_moves": [(1, "sing"), (2, "sing")],
}


@pytest.fixture
def repair_of(spark, tmp_path):
    def make_repair(tables: dict[str, list[tuple]]) -> Repair:
        dataset = Dataset(spark, write_dataset(tmp_path, tables))
        return Repair(create_lake(spark, stored=dataset.stored_paths()).warehouse)

    return make_repair


def test_repair_scans_rows_once_and_rescans_only_for_validation(spark, repair_of):
    ids = range(100)
    creature_moves = [(move_id, creature_id) for move_id in ids for creature_id in ids]
    repair = repair_of(
        DIMENSIONS
        | {
            "stored_moves": [(n, f"move {n}") for n in ids],
            "stored_creatures": [(n, "owl", 1) for n in ids],
            "stored_creature_moves": creature_moves * 2,
        }
    )
    with configured(spark, LARGE_DATA_SETTINGS), measured(spark) as metrics:
        repair.run()
    # Both duplicates are read once. The retained row is read again to validate its primary key
    # and each of its two foreign keys.
    assert metrics["rows"] < 5.5 * len(creature_moves)
    assert repair.warehouse.read("creature_moves").count() == len(creature_moves)


def test_ranking_duplicate_keys_needs_no_extra_scan(spark, repair_of):
    stats = [(n % 50, n, *[1] * 5) for n in range(10_000)]
    creatures = [(n, "owl", 1) for n in range(50)]
    repair = repair_of(
        DIMENSIONS | {"stored_creatures": creatures, "stored_stats": stats}
    )
    with configured(spark, LARGE_DATA_SETTINGS), measured(spark) as metrics:
        repair.run()
    assert metrics["rows"] < 1.5 * len(stats)
    assert_rows_equal(repair.warehouse.read("stats"), stats[:50])


def test_null_keys_never_match_and_repair_is_idempotent(repair_of):
    repair = repair_of(
        DIMENSIONS
        | {
            "stored_creatures": [(None, "ghost", 1)] * 2
            + [(7, "a", None), (7, None, 1)],
            "stored_stats": [(None, *[1] * 6), (7, *[None] * 6), (7, *[None] * 6)],
            "stored_creature_moves": [(1, None), (None, 7), (2, 7), (1, 7)],
        }
    )
    for _ in range(2):
        repair.run()
        expected_report = [
            (None, "ghost", 1, None, 0, 0, 2, 1),
            (7, None, 1, None, 1, 0, 2, 2),
        ]
        assert_rows_equal(repair.creature_report(), expected_report)
        expected_quarantine = [
            (1, None, "orphan", 1),
            (None, 7, "orphan", 1),
            (1, 7, "duplicate", 1),
        ]
        assert_rows_equal(
            repair.quarantine["creature_moves"].read(), expected_quarantine
        )
