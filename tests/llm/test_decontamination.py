"""Tests that the FM-index agrees with a naive search and spans cover exactly the matched words."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import queries
from faunaflow.llm.batches import counts_to_offsets
from faunaflow.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from faunaflow.llm.equivalents import BENCHMARK_HITS_SQL
from faunaflow.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    TEXT_SCHEMA,
    assert_matches_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, make_df

symbols = st.sampled_from([1, 1, 2, 3, 2**20])
ITEMS = [
    (10, "one two three four"),
    (9, "THREE four five"),
    (7, "né"),
    (8, None),
    (7, "né"),
]
DOCUMENTS = [
    (1, "é: One, two three four five! rest né"),
    (2, "one two"),
    (3, "three clean"),
    (4, None),
    (None, "né né"),
]
parametrize_search_blocks = pytest.mark.parametrize(
    "search", [SearchConfig(3), SearchConfig(3, 1, 1, 2)], ids=["one", "many"]
)


@settings(deadline=None)
@given(st.lists(symbols, max_size=200))
def test_suffix_array_is_sorted(text):
    terminated_text = [*text, 0]
    expected = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert build_suffix_array(np.array(terminated_text)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(symbols, max_size=200),
    st.lists(
        st.lists(symbols | st.sampled_from([0, 5, 2**21 + 1]), min_size=1, max_size=4)
    ),
    st.integers(1, 9),
)
def test_fm_index_locates_all_phrase_occurrences(text, phrases, sample_interval):
    index = FMIndex(np.array(text, int), sample_interval)
    lengths = np.array(list(map(len, phrases)), int)
    rows, counts = index.search(
        np.array(sum(phrases, []), int), counts_to_offsets(lengths)[:-1], lengths
    )
    for phrase, row, count in zip(phrases, rows, counts, strict=True):
        expected = [n for n in range(len(text)) if text[n : n + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_job_matches_reference_sql(spark, corpus):
    result_df = queries.benchmark_decontamination(spark, corpus)
    assert_matches_corpus_sql(result_df, BENCHMARK_HITS_SQL, corpus)


@pytest.fixture
def inputs(spark):
    duplicated_df = make_df(spark, DOCUMENTS * 2, TEXT_SCHEMA)
    documents_df = with_conflicting_columns(
        duplicated_df, "row spans starts n_words version"
    )
    return documents_df, with_conflicting_columns(
        make_df(spark, ITEMS, CORPUS_SCHEMAS["benchmark"]), "size"
    )


@parametrize_search_blocks
def test_merges_spans_within_document_boundaries(inputs, search):
    expected = [
        (1, 8, 6, ["10", "7", "9"], [(1, 6, 3, 27), (7, 8, 34, 36)]),
        (2, 2, 0, [], []),
        (3, 2, 0, [], []),
        (4, 0, 0, [], []),
        (None, 2, 2, ["7"], [(0, 2, 0, 5)]),
    ]
    assert_rows_equal(find_contamination(*inputs, search).drop("text_hash"), expected)


def test_removes_contaminated_spans(inputs):
    cleaned_df = remove_contaminated_spans(*inputs, SearchConfig(3))
    assert cleaned_df.columns == inputs[0].columns
    expected = [(1, "é: ! rest "), *DOCUMENTS[1:4], (None, "")]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected * 2)


@parametrize_search_blocks
def test_drops_contaminated_rows_without_shuffle(inputs, search):
    cleaned_df = drop_contaminated(*inputs, search)
    assert_rows_equal(cleaned_df, inputs[0].filter("doc_id > 1"))
    assert "Exchange" not in get_final_plan(cleaned_df)


def test_empty_benchmark_drops_no_rows(inputs):
    assert_rows_equal(drop_contaminated(inputs[0], inputs[1].limit(0)), inputs[0])


def test_finds_all_spans_in_long_text_with_alternating_matches(spark, inputs):
    documents_df = make_df(spark, [(1, "né x " * 50_000)], TEXT_SCHEMA)
    result_df = find_contamination(documents_df, inputs[1]).selectExpr(
        "n_hit", "size(spans)"
    )
    assert_rows_equal(result_df, [(50_000, 50_000)])
