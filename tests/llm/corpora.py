"""Small test corpora. All texts, pages and chat turns are synthetic."""

import random
import string
import struct
import zlib
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from faunaflow.schemas import LONG, STRING, struct_of
from tests.support import make_arrow_table, assert_rows_equal

TEXT_SCHEMA = struct_of(doc_id=LONG, text=STRING)
CORPUS_SCHEMAS = {
    "documents": struct_of(TEXT_SCHEMA, lang=STRING, source=STRING),
    "benchmark": struct_of(item_id=LONG, text=STRING),
    "embeddings": struct_of(vec_id=LONG, embedding=ArrayType(FloatType())),
    "pages": struct_of(page_id=LONG, url=STRING, html=STRING),
    "conversations": struct_of(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "Été été ÉTÉ İstanbul Kelvin",
    "a\x00b\x1fc\x7fd",
    "no break  em 　 wide\u0085 \n\n  it's  we'll , x., ",
    "日本語のテキスト。🙂🙂 done",
    "before <|endoftext|>  <|endoftext|>after.",
    "12345 !!! 67.8",
    "MIT License; cc-by, CC BY-SA and the GNU General\nPublic License",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so texts with different seeds share no word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(num_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    long_text = make_random_text(1, 40_000)
    passage = make_random_text(2, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {passage}",
        passage.upper(),
        passage,
        "x" * 50_000,
    ]
    languages = ["en", "fr", None]
    sources = ["web", None]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    vectors += [
        [1.0, 0.0],
        [1.0, 0.0],
        [3.0, 0.1],
        [1.0, 0.35],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    pages = [None, "", "x" * 999, "é" * 500, "WARC/1.1\r\n\r\n" * 100, long_text] * 3
    urls = [
        None,
        "",
        "https://example.invalid/a b\r\nWARC-Type: é",
        "https://example.invalid/",
    ]
    benchmark_items = [
        (10, passage),
        (9, passage),
        (9, "Word!"),
        (None, "done"),
        (3, None),
        (4, "?"),
    ]
    return {
        "documents": [
            (n * 2**33 - 5, text, languages[n % 3], sources[n % 2])
            for n, text in enumerate(texts)
        ],
        "benchmark": benchmark_items,
        "embeddings": [(n - 14, vector) for n, vector in enumerate(vectors)],
        "pages": [(n - 3, urls[n % 4], html) for n, html in enumerate(pages)],
        "conversations": [(n // 3, n % 3, "user", text) for n, text in enumerate(texts)]
        * 2,
    }


def write_corpus(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_corpus_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=CORPUS_SCHEMAS[name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result_df, cursor.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids: list[int]) -> int:
    return zlib.crc32(token_ids_to_bytes(ids))
