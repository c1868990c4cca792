"""Small test catalogues. All names, URLs and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from faunaflow.schemas import DATASET_SCHEMAS
from tests.support import make_arrow_table

BASE_URL = "https://catalogue.example.invalid"
START_TIME = datetime(2024, 3, 9, 3)
STAT_LABELS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")


def make_record(id, name, species, stats, moves, types_by_generation) -> dict:
    return {
        "id": id,
        "name": name,
        "species": species,
        "stats": stats,
        "moves": moves,
        "types_by_generation": types_by_generation,
    }


def make_document(
    id, name, species="puff", stats=(), moves=(), types=(), past=()
) -> dict:
    def make_type_entries(names) -> list[dict]:
        return [{"type": {"name": name}} for name in names]

    return {
        "id": id,
        "name": name,
        "species": {"name": species},
        "stats": [
            {"base_stat": value, "stat": {"name": label}}
            for value, label in zip(stats, STAT_LABELS)
        ],
        "moves": [{"move": {"name": move}} for move in moves],
        "types": make_type_entries(types),
        "past_types": [
            {
                "generation": {"url": url("generation", last_generation)},
                "types": make_type_entries(names),
            }
            for last_generation, names in past
        ],
    }


def url(resource: str, id: object) -> str:
    return f"{BASE_URL}/{resource}/{id}/"


def make_change(
    change_id: int, resource: str, records, action="INSERT", minute=0, user="loader"
):
    """Build a change feed row; ``records`` is either a list or the raw file content."""
    text = json.dumps(records) if isinstance(records, list) else records
    timestamp = START_TIME + timedelta(minutes=minute)
    return (
        change_id,
        resource,
        text,
        f"in/{change_id}/{resource}.json",
        user,
        timestamp,
        action,
    )


# A catalogue small enough to compute all expected tables and marts by hand.
GENERATIONS = [
    {"id": 1, "creature_species": ["sprout", "puff", "magnet"]},
    {"id": 2, "creature_species": ["owl"]},
    {"id": 9, "creature_species": ["nova"]},
]
TYPE_NAMES = ["normal", "grass", "poison", "fairy", "electric", "steel", "unknown"]
TYPES = [
    {"id": id, "name": name} for id, name in zip([1, 2, 3, 4, 5, 6, 99], TYPE_NAMES)
]
CREATURES = [
    make_record(
        1,
        "sprout",
        "sprout",
        [45, 49, 49, 65, 65, 45],
        ["tackle", "vine"],
        {0: ["grass", "poison"]},
    ),
    make_record(
        2,
        "puff",
        "puff",
        [70, 45, 48, 60, 65, 35],
        ["tackle", "sing"],
        {0: ["normal"], 6: ["fairy"]},
    ),
    make_record(
        3,
        "magnet",
        "magnet",
        [25, 35, 70, 95, 55, 45],
        ["tackle", "spark"],
        {0: ["electric"], 2: ["electric", "steel"]},
    ),
    make_record(4, "owl", "owl", [60, 30, 30], [], {0: ["normal"]}),
    make_record(5, "nova", "nova", [53] * 6, ["sing"], {0: ["grass"]}),
    make_record(6, "stray", "missing", [10] * 6, ["tackle"], {0: ["normal"]}),
    make_record(
        7,
        "alt",
        "sprout",
        [100] * 6,
        ["vine"],
        {0: ["grass"], 3: ["poison"], 7: ["fairy"]},
    ),
]

MALFORMED_JSON = [
    None,
    "",
    " \n",
    "404 Not Found",
    '[{"id": 1}] x',
    '[{"id": 2}]]',
    '[{"id": 3',
    "1,2",
]
JSON_WITHOUT_RECORDS = ["[]", "null", '"text"', '{"id": 4, "name": "root object"}']
INVALID_VALUES = [
    None,
    7,
    -2,
    1.5,
    True,
    "",
    "12",
    "007",
    "-3",
    " 5",
    "6\n",
    2**70,
    [],
    [None],
    {},
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￮",
    "😀",
    'q"\\,',
    "12",
    "null",
    "x" * 400,
]
EDGE_CASE_FOLDERS = [
    "",
    "/",
    "../",
    "_tmp/",
    ".a//",
    "a b+%41:[*]~/",
    "é😀/",
    "x" * 600 + "/",
    "type.json/",
]


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset folder; omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_source_tables(
    documents: list[dict], generations: int = 1
) -> dict[str, list[tuple]]:
    """Build API source tables with the given creature documents, generations and one type."""
    api_documents = [("creature", doc) for doc in documents] + [
        ("generation", {"id": id, "creature_species": [{"name": "puff"}]})
        for id in range(1, generations + 1)
    ]
    entries = [
        (resource, doc.get("name"), url(resource, doc["id"]))
        for resource, doc in api_documents
    ]
    entries.append(("type", "normal", url("type", 1)))
    return {
        "api_listing": [(10 * n, *entry) for n, entry in enumerate(entries)],
        "api_documents": [
            (url(resource, doc["id"]), json.dumps(doc))
            for resource, doc in api_documents
        ],
    }


def make_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, dangling keys and wrongly typed JSON values."""
    builder = _EdgeCaseCatalogue(random.Random(seed))
    return builder.source() | builder.files() | builder.warehouse()


class _EdgeCaseCatalogue:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.ids = [*range(1, 70), 2**40, 2**62]
        self.species = EDGE_CASE_NAMES + [f"species-{n}" for n in range(12)]
        self.moves = EDGE_CASE_NAMES + [f"move-{n}" for n in range(8)]
        self.types = EDGE_CASE_NAMES[:9]

    def source(self) -> dict[str, list[tuple]]:
        rng, bodies = self.rng, {}
        for id in self.ids:
            past = [
                (rng.randint(0, 5), self._some(self.types, 2))
                for _ in range(rng.randint(0, 3))
            ]
            fields = (
                rng.choice(EDGE_CASE_NAMES),
                rng.choice(self.species),
                self._stats(),
            )
            list_fields = (self._some(self.moves, 4), self._some(self.types, 2), past)
            creature = make_document(rng.choice([id, id, 5]), *fields, *list_fields)
            bodies[url("creature", id)] = self._text(self._damaged(creature, 0.02))
        for n in range(14):
            names = [{"name": name} for name in self._some(self.species, 5)]
            generation = {"id": rng.randint(1, 9), "creature_species": names}
            bodies[url("generation", n)] = self._text(self._damaged(generation, 0.04))
        for n, text in enumerate(MALFORMED_JSON + JSON_WITHOUT_RECORDS):
            bodies[url("creature", 100 + n)] = text

        entries = [(entry_url.split("/")[-3], entry_url) for entry_url in bodies]
        entries += rng.choices(entries, k=150) + [
            ("type", url("type", n % 9)) for n in range(40)
        ]
        for resource in ("creature", "generation", "type", "Type", "habitat"):
            suffixes = ("3", "3//", "x/", "3/\n", "9" * 25, f"1/{resource}/04")
            entries += [
                (resource, f"{BASE_URL}/{resource}/{suffix}") for suffix in suffixes
            ]
            entries += [(resource, None), (resource, url("generation", 1))]
        positions = rng.sample(range(-50, 5000), len(entries))
        listing = [
            (n, kind, self._name(), entry_url)
            for n, (kind, entry_url) in zip(positions, entries)
        ]
        return {"api_listing": listing, "api_documents": list(bodies.items())}

    def files(self) -> dict[str, list[tuple]]:
        rng = self.rng
        resources = ("creature", "generation", "type")
        landed_files = {
            f"{prefix}{name}.json": self._file(name)
            for prefix in EDGE_CASE_FOLDERS
            for name in resources
        }
        for name in (
            "Creature.JSON",
            "old_type.json",
            "habitat.json",
            "creature.json\n",
            "_SUCCESS",
        ):
            landed_files[f"other/{name}"] = self._file("creature")
        for n, text in enumerate(MALFORMED_JSON + JSON_WITHOUT_RECORDS):
            landed_files[f"bad/{n}/{rng.choice(resources)}.json"] = text

        staged_files = [
            (name, self._file(name)) for name in rng.choices(resources, (3, 2, 1), k=50)
        ]
        staged_files += [
            ("creature", text) for text in MALFORMED_JSON + JSON_WITHOUT_RECORDS
        ]
        staged_files += rng.choices(staged_files, k=8) + [
            ("habitat", self._file("type"))
        ]
        actions = ["INSERT"] * 10 + ["DELETE", "insert"]
        users = ["a", "a", "A", None]
        changes = [
            make_change(
                id,
                *file,
                rng.choice(actions),
                10 * rng.randint(-9, 160),
                rng.choice(users),
            )
            for id, file in zip(
                rng.sample(range(-20, 900), len(staged_files)), staged_files
            )
        ]
        return {
            "landed_files": [
                (path, START_TIME + timedelta(days=rng.randint(0, 3)), text)
                for path, text in landed_files.items()
            ],
            "staged_changes": changes,
        }

    def warehouse(self) -> dict[str, list[tuple]]:
        rng = self.rng
        ids = [-5, *self.ids[30:], *range(200, 230)]
        generations = [None, -1, 0, 1, 2, 3, 8, 9]
        creature_moves = [
            (move, id)
            for id in ids
            for move in rng.sample(range(1, 12), rng.randint(0, 10))
        ]
        tables_with_duplicates = {
            "stored_types": [
                (rng.randint(1, 6), rng.choice([None, *self.types[:4]]))
                for _ in range(7)
            ],
            "stored_creatures": [
                (id, self._name(40), rng.randint(1, 18))
                for id in rng.choices(ids, k=90)
            ],
            "stored_stats": [(id, *self._stats()) for id in rng.choices(ids, k=90)],
            "stored_type_history": [
                (rng.randint(1, 11), id, rng.choice(generations))
                for id in rng.choices(ids, k=300)
            ],
            "stored_creature_moves": creature_moves
            + [(rng.randint(12, 22), id) for id in ids[::2]],
        }
        for rows in tables_with_duplicates.values():
            rows += rng.choices(rows, k=len(rows) // 4)
        return tables_with_duplicates | {
            "stored_species": [
                (id, rng.choice([None, *self.species[:8]]), rng.choice(generations))
                for id in range(1, 13)
            ],
            "stored_moves": [
                (id, rng.choice([None, *self.moves[:9]])) for id in range(2, 16)
            ],
        }

    def _file(self, resource: str) -> str:
        count = self.rng.randint(1, 14 if resource == "creature" else 2)
        return self._text(
            [self._damaged(self._record(resource), 0.04) for _ in range(count)]
        )

    def _record(self, resource: str) -> dict:
        rng = self.rng
        if resource == "type":
            return {"id": rng.randint(1, 14), "name": rng.choice(self.types[:-1])}
        if resource == "generation":
            return {
                "id": rng.choice([None, 0, 1, 2, 3, 9]),
                "creature_species": self._some(self.species, 4),
            }
        keys = rng.sample(
            ["0", "0", "2", "02", "3", "10", "x", "-1", ""], rng.randint(0, 3)
        )
        types_by_generation = {key: self._some(self.types, 3) for key in keys}
        if rng.random() < 1 / 3:
            return make_record(
                5,
                "hot",
                "a",
                rng.choice([[1] * 6, [], None]),
                ["a"],
                types_by_generation,
            )
        fields = (
            self._name(),
            rng.choice(self.species),
            self._stats(rng.choice([3, 6, 6, 6, 7])),
        )
        return make_record(
            rng.choice(self.ids),
            *fields,
            self._some(self.moves, 5),
            types_by_generation,
        )

    def _damaged(self, value: object, rate: float) -> object:
        """Return a copy with random fields dropped and random values replaced by invalid ones."""
        rng = self.rng
        if rng.random() < rate:
            return rng.choice(INVALID_VALUES)
        if isinstance(value, dict):
            return {
                k: self._damaged(v, rate)
                for k, v in value.items()
                if rng.random() > rate
            }
        return (
            [self._damaged(v, rate) for v in value]
            if isinstance(value, list)
            else value
        )

    def _text(self, value: object) -> str:
        return json.dumps(
            value,
            indent=self.rng.choice([None, 1]),
            ensure_ascii=self.rng.random() < 0.5,
        )

    def _some(self, values: list, max_count: int) -> list:
        return self.rng.choices(values, k=self.rng.randint(0, max_count))

    def _name(self, num_regular_names: int = 0) -> str | None:
        return self.rng.choice(
            [None, *EDGE_CASE_NAMES, *map(str, range(num_regular_names))]
        )

    def _stats(self, count: int = 6) -> list[int | None]:
        return self.rng.choices(
            [None, -4, 10, 20, 30, 2**33], (2, 2, 30, 30, 30, 1), k=count
        )
