"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from faunaflow.llm.corpus import read_table
from faunaflow.storage.scratch import materialize
from tests.llm.corpora import (
    token_ids_to_bytes,
    read_corpus_rows,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import Stopped, assert_rows_equal


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    benchmark_passage = make_random_text(9, 30)
    texts = {
        1: make_random_text(1, 200),
        2: make_random_text(2, 3000),
        3: None,
        4: "1234 5678",
        5: make_random_text(1, 200).upper(),
        6: make_random_text(1, 190),
        7: f"{make_random_text(7, 100)} {benchmark_passage} {make_random_text(8, 100)}",
    }
    rows = [(doc_id, text, "en", None) for doc_id, text in texts.items()]
    corpus = write_corpus(
        tmp_path, {"documents": rows * 2, "benchmark": [(1, benchmark_passage)]}
    )
    documents_df = input_df = with_conflicting_columns(
        read_table(spark, corpus, "documents"), "row score kept ids"
    )
    expected_ids_by_stage = [[1, 2, 5, 6, 7] * 2, [1, 2, 7], [1, 2]]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    input_rows_by_id = {row.doc_id: row for row in input_df.collect()}
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        documents_df = materialize(stage(spark, documents_df, corpus))
        assert documents_df.columns == input_df.columns
        assert_rows_equal(documents_df, map(input_rows_by_id.get, expected_ids))
    assert_rows_equal(
        pack_stage(spark, documents_df, corpus).select("doc_id").distinct(),
        [(1,), (2,)],
    )


def test_packs_all_tokens_of_retained_documents(spark, corpus, corpora, plain_ids):
    texts = {doc_id: text for doc_id, text, *_ in read_corpus_rows(corpus, "documents")}
    packed_by_id = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus).collect()):
        packed_by_id.setdefault(piece.doc_id, bytearray()).extend(piece.ids)
    assert packed_by_id == {
        doc_id: token_ids_to_bytes([*plain_ids(texts[doc_id]), 0])
        for doc_id in packed_by_id
    }
    assert len({texts[doc_id] for doc_id in packed_by_id}) == len(packed_by_id)
    if corpus == corpora["medium"]:
        assert 0.75 * len(texts) < len(packed_by_id) < 0.95 * len(texts)


def test_cli_writes_assembled_sequences(spark, tmp_path, plain_ids):
    long_text = make_random_text(1, 60)
    short_text = make_random_text(2, 40)
    rows = [
        (1, short_text, "en", None),
        (2, long_text, "en", None),
        (3, long_text, "en", None),
    ]
    corpus = write_corpus(tmp_path, {"documents": rows})
    corpus_pipeline.main([corpus, f"{tmp_path}/sequences"], spark)
    long_ids = [*plain_ids(long_text), 0]
    short_ids = [*plain_ids(short_text), 0]
    expected = [
        (0, [2, 1], [0, len(long_ids)], token_ids_to_bytes(long_ids + short_ids))
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/sequences"), expected)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, plain_ids, stop_at
):
    text = make_random_text(1, 60)
    rows = [(1, text, "en", None), (2, text, "en", None), (3, None, "en", None)]
    corpus = write_corpus(tmp_path, {"documents": rows})
    cli_args = [corpus, f"{tmp_path}/sequences", "--stages", f"{tmp_path}/stages"]
    stop_at("/stages/decontamination")
    with pytest.raises(Stopped):
        corpus_pipeline.main(cli_args, spark)

    # Empty the input so that a run restarting from scratch would find no documents.
    write_corpus(tmp_path, {})
    corpus_pipeline.main(cli_args, spark)
    expected = [(0, [1], [0], token_ids_to_bytes([*plain_ids(text), 0]))]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/sequences"), expected)
