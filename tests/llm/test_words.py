"""Tests that vectorized word splitting matches a per-text regular expression."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm.batches import split_batches_by_text_size, align_batches_to_groups
from faunaflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import lower_ascii

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
text_lists = st.lists(
    st.none() | st.text("aaaaBb1é🙂\x00 .\n", max_size=40) | st.text(), max_size=6
)


@settings(deadline=None)
@given(text_lists)
def test_word_counts_ids_hashes_and_spans_match_regex(texts):
    tokenized = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    matches_by_text = [list(WORD.finditer(lower_ascii(text))) for text in texts]
    expected = [match[0].encode() for matches in matches_by_text for match in matches]
    word_ids, vocabulary = tokenized.encoded()
    assert tokenized.counts.tolist() == list(map(len, matches_by_text))
    assert vocabulary.take(word_ids).to_pylist() == expected
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(expected, hashes, strict=True)))
    )
    word_indices = np.arange(len(expected))
    assert list(zip(*tokenized.characters(word_indices, word_indices))) == [
        m.span() for matches in matches_by_text for m in matches
    ]


def test_hashes_distinguish_long_words_with_swapped_halves():
    tokenized = TokenizedTexts(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa a a\x00"]), b" "
    )
    assert len(set(tokenized.hashes())) == 4


@settings(deadline=None)
@given(text_lists, st.integers(1, 30))
def test_split_batches_limits_size_and_preserves_rows(texts, target_bytes):
    batches = list(
        split_batches_by_text_size(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], target_bytes
        )
    )
    text_batches = [batch["text"].to_pylist() for batch in batches]
    assert sum(text_batches, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) < target_bytes
        for batch in text_batches
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    key_batches = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(filter(len, batches), "key")
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(key_batches))
