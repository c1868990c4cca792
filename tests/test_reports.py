"""Tests for audits and exact reports against hand-computed results on small synthetic datasets."""

import json
from datetime import timedelta

import pytest

from faunaflow.plans.analytics import queries as analytics
from faunaflow.plans.audits import queries as audits
from tests.catalogues import (
    START_TIME,
    make_change,
    make_document,
    make_record,
    make_source_tables,
    url,
    write_dataset,
)
from tests.support import assert_rows_equal

WAREHOUSE_TABLES = {
    "stored_species": [(1, "owl", 1), (2, "puff", 2), (3, "owl", 4)],
    "stored_types": [(1, "normal"), (2, "fairy"), (2, "fairy"), (11, "steel")],
    "stored_moves": [(1, "sing"), (2, "peck"), (3, "vine")],
    "stored_creatures": [
        (1, "a", 1),
        (1, "b", 2),
        (2, "b", 1),
        (3, "c", 2),
        (4, None, 9),
    ],
    "stored_stats": [
        (1, 10, 10, 10, 10, 10, 10),
        (1, 20, 20, 20, 20, 20, 20),
        (2, 20, 20, 20, 20, 20, 20),
        (3, 30, 5, 5, 5, 5, 5),
        (4, None, 99, 99, 99, 99, 99),
        (5, 1, 1, 1, 1, 1, 1),
    ],
    "stored_type_history": [
        *[(1, 1, 1), (2, 1, 2), (1, 1, 3), (11, 1, 3)],
        *[(1, 2, 1), (1, 2, 1), (2, 3, 2), (7, 3, 2), (1, 4, None)],
    ],
    "stored_creature_moves": [(1, 1), (2, 1), (1, 2), (1, 2), (8, 3)],
}
WAREHOUSE_EXPECTED = {
    audits.audit_primary_keys: [
        ("stored_species", 3, 2, 1, 1, 2),
        ("stored_moves", 3, 3, 0, 0, 1),
        ("stored_types", 4, 3, 1, 0, 2),
        ("stored_creatures", 5, 4, 1, 1, 2),
        ("stored_stats", 6, 5, 1, 1, 2),
        ("stored_type_history", 9, 8, 1, 0, 2),
        ("stored_creature_moves", 5, 4, 1, 0, 2),
    ],
    audits.audit_foreign_keys: [
        ("stored_creatures", "species_id", 9, 1),
        ("stored_stats", "creature_id", 5, 1),
        ("stored_type_history", "type_id", 7, 1),
        ("stored_creature_moves", "move_id", 8, 1),
    ],
    analytics.creature_profile: [
        (1, "a", "owl", 1, 120, ["normal", "steel"], ["peck", "sing"]),
        (2, "b", "owl", 1, 120, ["normal"], ["sing"]),
        (3, "c", "puff", 2, 55, ["fairy"], []),
        (4, None, None, None, None, [], []),
    ],
    analytics.species_summary: [
        (1, "owl", 2, 1, 120, 2, 1),
        (2, "puff", 2, 1, 120, 3, 0),
        (3, "owl", 0, None, None, 0, 0),
    ],
    analytics.identity_clusters: [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
    analytics.type_validity_ranges: [
        *[(1, 1, 1, 1), (1, 2, 2, 2), (1, 1, 3, None), (1, 11, 3, None)],
        *[(2, 1, 1, None), (3, 2, 2, None), (3, 7, 2, None)],
    ],
    analytics.active_types_by_generation: [
        *[(1, 1, 2, None), (1, 2, 1, -1), (1, 3, 2, 1)],
        *[(2, 1, 0, None), (2, 2, 2, 2), (2, 3, 1, -1)],
        *[(11, 1, 0, None), (11, 2, 0, 0), (11, 3, 1, 1)],
    ],
    analytics.type_transitions: [(2, 1, 2, 1), (3, 2, 1, 1), (3, 2, 11, 1)],
    analytics.type_combinations: [
        ("1+11", 1, 1 / 3),
        ("1", 1, 1 / 3),
        ("2+7", 1, 1 / 3),
    ],
    analytics.total_stats_rank: [
        (1, 120, 1, 1, 1 / 3, None),
        (2, 120, 2, 1, 1 / 3, None),
        (3, 55, 3, 3, 0.0, 65),
    ],
    analytics.top_creatures_per_type: [
        *[(1, 1, 1, "a", 120), (1, 2, 2, "b", 120), (11, 1, 1, "a", 120)],
        *[(2, 1, 3, "c", 55), (7, 1, 3, "c", 55)],
    ],
    analytics.total_stats_cube: [
        *[
            (*cell, 2, 120, 120, 120.0, 120.0)
            for cell in [(1, 1), (1, None), (None, 1)]
        ],
        *[(*cell, 1, 120, 120, 120.0, 120.0) for cell in [(11, 1), (11, None)]],
        *[
            (*cell, 1, 55, 55, 55.0, 55.0)
            for cell in [(2, 2), (7, 2), (2, None), (7, None)]
        ],
        (None, 2, 1, 55, 55, 55.0, 55.0),
        (None, None, 3, 55, 120, 295 / 3, 120.0),
    ],
    analytics.stat_frontier: WAREHOUSE_TABLES["stored_stats"][1:4],
}

# All 15 creatures have move 1, and the 10 of type 1 also have move 2. The first two have additional moves.
MOVESET_TABLES = {
    "stored_creature_moves": [
        (move_id, creature_id)
        for move_id, creature_count in {1: 15, 2: 10, 3: 2, 4: 2, 5: 2, 6: 1}.items()
        for creature_id in range(creature_count)
    ],
    "stored_type_history": [
        (1 + creature_id // 10, creature_id, 1) for creature_id in range(15)
    ],
}
MOVESET_EXPECTED = {
    analytics.move_type_affinity: [
        (1, 1, 10, 1.0, 1.0),
        (1, 2, 5, 1.0, 1.0),
        (2, 1, 10, 1.0, 1.5),
    ],
    analytics.move_pairs: [(1, 2, 10, 10 / 15)],
    analytics.frequent_move_sets: [("1", 1, 15), ("2", 1, 10), ("1+2", 2, 10)],
    analytics.similar_movesets: [(0, 1, 5, 5 / 6)],
}

# With one move and two creatures, each iteration updates the move's score s to 0.05 + 0.85 * (1 - s).
STAR_GRAPH_TABLES = {"stored_creature_moves": [(1, 1), (1, 2)]}
STAR_GRAPH_EXPECTED = {
    analytics.move_centrality: [(1, 2, 18 / 37 + (1 / 3 - 18 / 37) * 0.85**10)]
}

SWAPPED_STATS_DOCUMENT = make_document(
    3, "swapped", stats=[1, 2], past=[(0, ["normal"])]
)
SWAPPED_STATS_DOCUMENT["stats"].reverse()
SAVED_RECORDS = [
    make_record(1, "old", "puff", [], [], {}),
    make_record(3, "swapped", "puff", [2, 1], None, {}),
]
LAYER_TABLES = make_source_tables(
    [
        make_document(1, "new", moves=["sing"]),
        make_document(2, "late", past=[(5, []), (2, []), (5, [])]),
        make_document(4, None),
        SWAPPED_STATS_DOCUMENT,
    ]
) | {
    "landed_files": [
        ("creature.json", START_TIME, json.dumps([*SAVED_RECORDS, {"id": 9}]))
    ],
    "staged_changes": [
        make_change(1, "creature", [{"id": 1}, {"id": "7", "name": None}]),
        make_change(2, "creature", [{"id": 1}], minute=5),
        make_change(3, "creature", [{"id": 8}], action="DELETE"),
    ],
    "stored_creatures": [(7, "stored", 1)],
}
LAYER_EXPECTED = {
    audits.audit_count_resume: [
        (10, 1, 2, "missed"),
        (20, 2, 4, "missed"),
        (30, 3, 3, "repeated"),
    ],
    audits.audit_stat_positions: [
        (url("creature", 3), 3, "hp", 2, 1),
        (url("creature", 3), 3, "attack", 1, 2),
    ],
    audits.audit_type_versions: [
        (url("creature", 2), 2, "unsorted"),
        (url("creature", 2), 2, "repeated"),
        (url("creature", 3), 3, "predates_species"),
    ],
    audits.snapshot_diff: [
        (1, "edited", "name,moves"),
        (2, "added", None),
        (9, "removed", None),
    ],
    audits.reconcile_layers: [
        (True, True, True, False, 1, 1, 1),
        (True, False, False, False, 2, 2, 4),
        (True, True, False, False, 1, 3, 3),
        (False, True, False, False, 1, 9, 9),
        (False, False, True, True, 1, 7, 7),
    ],
    audits.staged_schema_profile: [
        ("creature", "id", "number", 2, START_TIME, START_TIME + timedelta(minutes=5)),
        ("creature", "id", "string", 1, START_TIME, START_TIME),
        ("creature", "name", "null", 1, START_TIME, START_TIME),
    ],
}

CASES = [
    pytest.param(job, tables, expected, id=job.__name__)
    for tables, expected_by_job in [
        (WAREHOUSE_TABLES, WAREHOUSE_EXPECTED),
        (MOVESET_TABLES, MOVESET_EXPECTED),
        (STAR_GRAPH_TABLES, STAR_GRAPH_EXPECTED),
        (LAYER_TABLES, LAYER_EXPECTED),
    ]
    for job, expected in expected_by_job.items()
]


@pytest.mark.parametrize("job, tables, expected", CASES)
def test_job_returns_expected_rows(spark, tmp_path, job, tables, expected):
    assert_rows_equal(job(spark, write_dataset(tmp_path, tables)), expected)
