"""Tests that incremental token totals match a full recount, even with replayed or interrupted batches."""

import random

import pytest

from faunaflow.llm.token_counts import COUNTS_SCHEMA, TokenLedger, count_document_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, CORPUS_SCHEMAS, with_conflicting_columns
from tests.support import Stopped, assert_rows_equal, make_df, measured


def reference_token_counts(rows) -> list[tuple]:
    counts_by_group = {}
    for _, *group_key, n_tokens in rows:
        counts_by_group.setdefault(tuple(group_key), []).append(n_tokens)
    return [
        (*group_key, len(counts), sum(counts))
        for group_key, counts in counts_by_group.items()
    ]


def test_token_counts_include_tokenizer_version(spark, vocabulary, plain_ids):
    rows = [(doc_id, text, "en", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    documents_df = with_conflicting_columns(
        make_df(spark, rows, CORPUS_SCHEMAS["documents"]), "n_tokens tokenizer"
    )
    expected = [
        (doc_id, None, "en", vocabulary.version, len(plain_ids(text)))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(count_document_tokens(documents_df, vocabulary), expected)


def test_incremental_totals_match_full_recount(spark, folder):
    rng, current_rows = random.Random(1), {}
    for batch_id in (1, 2, 5, 6):
        upserts = [
            (
                doc_id,
                rng.choice(["web", None]),
                rng.choice(["en", "fr"]),
                version,
                rng.randint(0, 2),
            )
            for version in ("v1", "v2")
            for doc_id in rng.sample(range(40), 20)
        ]
        deleted_ids = rng.sample(range(50), 10)
        ledger = TokenLedger(folder)
        deleted_df = make_df(spark, zip(deleted_ids), "doc_id long")
        assert ledger.commit(
            batch_id, make_df(spark, upserts, COUNTS_SCHEMA), deleted_df
        )
        current_rows |= {(row[0], row[3]): row for row in upserts}
        current_rows = {
            key: row for key, row in current_rows.items() if key[0] not in deleted_ids
        }
        assert_rows_equal(
            ledger.totals(), reference_token_counts(current_rows.values())
        )
        if batch_id == 2:
            ledger.compact()
            assert ledger.entries().count() == len(current_rows)


def test_writes_signed_entries_only_for_changed_rows(spark, folder):
    ledger = TokenLedger(folder)
    ledger.commit(
        1,
        make_df(
            spark,
            [(doc_id, "web", "en", "v1", 5) for doc_id in (1, 2, 3)],
            COUNTS_SCHEMA,
        ),
    )
    updates_df = make_df(
        spark, [(1, "web", "en", "v1", 5), (2, "web", "en", "v1", 7)], COUNTS_SCHEMA
    )
    ledger.commit(
        2, updates_df, make_df(spark, [(3,), (3,), (4,), (None,)], "doc_id long")
    )
    entries_df = (
        ledger.entries().filter("batch = 2").select("doc_id", "sign", "n_tokens")
    )
    assert_rows_equal(entries_df, [(2, -1, 5), (2, 1, 7), (3, -1, 5)])


@pytest.mark.parametrize("table", ["journal", "totals"])
def test_interrupted_or_replayed_batch_is_applied_exactly_once(
    spark, folder, stop_at, table
):
    counts_df = make_df(spark, [(1, "web", "en", "v1", 5)], COUNTS_SCHEMA)
    stop_at(f"/{table}/")
    with pytest.raises(Stopped):
        TokenLedger(folder).commit(1, counts_df)
    assert TokenLedger(folder).totals().isEmpty()
    TokenLedger(folder).commit(1, counts_df)
    assert not TokenLedger(folder).commit(1, deleted=counts_df)
    assert_rows_equal(TokenLedger(folder).totals(), [("web", "en", "v1", 1, 5)])


def test_handles_nulls_duplicates_and_empty_batches(spark, folder):
    rows = [
        (1, None, None, "v1", None),
        (None, "a", "b", "v1", 9),
        (2, "a", "b", None, 9),
    ]
    rows += [(3, "a", "b", "v1", 4), (3, "a", "b", "v1", 4), (3, "z", "z", "v1", 2)]
    ledger = TokenLedger(folder)
    ledger.commit(1)
    ledger.commit(
        2,
        with_conflicting_columns(
            make_df(spark, rows, COUNTS_SCHEMA), "sign batch greatest"
        ),
    )
    ledger.commit(3, make_df(spark, [], COUNTS_SCHEMA))
    assert_rows_equal(
        ledger.totals(), [(None, None, "v1", 1, 0), ("a", "b", "v1", 1, 4)]
    )


def test_sparse_update_avoids_full_journal_scan(spark, folder):
    ledger = TokenLedger(folder)
    initial_df = spark.range(200_000).selectExpr("id", "'web'", "'en'", "'v1'", "1L")
    ledger.commit(1, initial_df.toDF(*COUNTS_SCHEMA.names))
    with measured(spark) as metrics:
        ledger.commit(
            2,
            make_df(
                spark,
                [(doc_id, "web", "en", "v1", 3) for doc_id in (0, 199_999)],
                COUNTS_SCHEMA,
            ),
        )
    assert 0 < metrics["rows"] < 10_000
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 200_000, 200_004)])
