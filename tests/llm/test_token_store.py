"""Tests that token IDs round-trip through the store and files use the configured Parquet layout."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from faunaflow.llm import queries
from faunaflow.llm.token_store import EncodingOptions, TokenStore
from faunaflow.storage.folder import Folder
from tests.llm.corpora import (
    TEXT_SCHEMA,
    read_corpus_rows,
    crc32,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    configured,
    get_final_plan,
    make_df,
    measured,
)

DOCUMENTS = [(n, make_random_text(n, 30)) for n in range(1600)]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def encoding(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def store(spark, vocabulary, encoding, tmp_path_factory) -> TokenStore:
    documents_df = make_df(spark, reversed(DOCUMENTS), TEXT_SCHEMA)
    options = EncodingOptions(encoding, row_group_bytes=6_000, page_rows=16)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        empty_store = TokenStore(Folder(spark, str(tmp_path_factory.mktemp("tokens"))))
        return empty_store.write(documents_df, vocabulary, 2, options)


def test_job_reports_offset_count_and_checksum_per_document(spark, corpus, plain_ids):
    documents = sorted(read_corpus_rows(corpus, "documents"))
    token_id_lists = [[*plain_ids(row[1]), 2] for row in documents]
    offsets = accumulate(map(len, token_id_lists), initial=0)
    expected = [
        (row[0], offset, len(ids), crc32(ids))
        for row, offset, ids in zip(documents, offsets, token_id_lists)
    ]
    assert_rows_equal(queries.token_id_files(spark, corpus), expected)


def test_files_are_sorted_encoded_and_indexed(store, encoding, plain_ids):
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.folder.path).glob("shards/part-*"))
    ]
    assert len(files) > 1 and all(file.num_row_groups > 1 for file in files)
    stored_rows = [
        row for file in files for row in file.read(["doc_id", "ids"]).to_pylist()
    ]
    assert stored_rows == [
        {"doc_id": doc_id, "ids": [*plain_ids(text), 2]} for doc_id, text in DOCUMENTS
    ]
    column = files[0].metadata.row_group(0).column(5)
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert (
        column.path_in_schema == "ids.list.element"
        and expected_encoding in column.encodings
    )
    assert column.has_column_index and column.has_offset_index


def test_point_lookup_reads_one_page_and_counts_prune_ids_column(
    spark, store, plain_ids
):
    with measured(spark) as metrics:
        (row,) = store.read().filter("doc_id = 777").collect()
    assert row.ids == [*plain_ids(DOCUMENTS[777][1]), 2]
    assert metrics["rows"] <= 16 + 8
    assert "ids" not in get_final_plan(
        store.read().select("doc_id", "start", "n_tokens")
    )


@pytest.mark.parametrize(
    "start, end", [(0, 1), (30_000, 75_000), (150_000, 10**9), (9, 9)]
)
def test_read_range_returns_token_slice(store, plain_ids, start, end):
    all_tokens = [token for _, text in DOCUMENTS for token in [*plain_ids(text), 2]]
    rows = store.read_range(start, end).orderBy("start").collect()
    assert [token for row in rows for token in row.ids] == all_tokens[start:end]


def test_write_preserves_duplicates_and_rejects_overwrite(spark, folder, vocabulary):
    input_df = make_df(spark, [(1, "b"), (1, "a"), (None, None), (1, "a")], TEXT_SCHEMA)
    documents_df = with_conflicting_columns(input_df, "ids shard n_tokens start")
    store = TokenStore(folder).write(documents_df, vocabulary, 2)
    expected = [
        (None, 0, 1, [2]),
        (1, 1, 2, [64, 2]),
        (1, 3, 2, [64, 2]),
        (1, 5, 2, [65, 2]),
    ]
    assert_rows_equal(store.read(), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents_df, vocabulary, 2)
