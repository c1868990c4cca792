"""Tests that fragment encoding produces the same token IDs as tokenizing the full text."""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faunaflow.llm import tokenizing
from faunaflow.llm.batches import select_texts
from faunaflow.llm.tokenizing import FragmentEncoder, Vocabulary, encode
from tests.llm.corpora import EDGE_CASE_TEXTS, TEXT_SCHEMA, make_random_text
from tests.support import assert_rows_equal, make_df

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "᠎",
    "​",
]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "a",
    "Zz",
    "é",
    "à",
    "7",
    ".",
    ",",
    "'s",
    "'",
    "🙂",
    "<|endoftext|>",
    "<|",
]
edge_case_text = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(WHITESPACE_CHARS)
).map("".join)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> FragmentEncoder:
    assert FragmentEncoder.suits(vocabulary.definition)
    return FragmentEncoder(vocabulary.definition)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | edge_case_text | st.text(), min_size=1, max_size=8))
@example(EDGE_CASE_TEXTS)
@example(
    [
        f"a{space}{suffix}b"
        for space in WHITESPACE_CHARS
        for suffix in (" ", "  ", "\n\n")
    ]
)
def test_fragment_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_full_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1000)
    encoder = FragmentEncoder(vocabulary.definition)
    for text in (
        make_random_text(1, 600),
        make_random_text(2, 600),
        make_random_text(1, 900),
        make_random_text(2, 600),
    ):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(spark):
    unsupported_vocab = Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert not FragmentEncoder.suits(unsupported_vocab.definition)
    tokenizer = Tokenizer.from_str(unsupported_vocab.definition)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(
        encode(
            make_df(spark, enumerate(EDGE_CASE_TEXTS), TEXT_SCHEMA), unsupported_vocab
        ),
        enumerate(expected),
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary, plain_ids):
    # The text is intentionally invalid UTF-8.
    documents_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        encode(select_texts(documents_df), vocabulary), [(1, plain_ids("a�b"))]
    )
