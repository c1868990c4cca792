"""Tests for chat formatting and prefix deduplication. All chat turns are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from faunaflow.llm import queries
from faunaflow.llm.chat import format_chats
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    assert_no_python_udfs,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

TURN_SCHEMA = CORPUS_SCHEMAS["conversations"]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return (conv_id, n_copies, text, assistant responses) by comparing all conversation pairs."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted({(*row[:3], row[3] or "") for row in rows}):
        conversations[conv_id].append((role, text))
    expected = []
    for conv_id, turns in conversations.items():
        prefix_matches = [
            other_id
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        ]
        if all(
            conversations[other_id] == turns and other_id >= conv_id
            for other_id in prefix_matches
        ):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            responses = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            expected.append((conv_id, len(prefix_matches), text, responses))
    return expected


def test_job_matches_brute_force(spark, corpus):
    actual = [
        (
            conv_id,
            copies,
            text,
            [text[span["start"] : span["end"]] for span in json.loads(spans)],
        )
        for conv_id, _, _, copies, text, spans in queries.chat_formatting(
            spark, corpus
        ).collect()
    ]
    assert_rows_equal(actual, brute_force(read_corpus_rows(corpus, "conversations")))


@pytest.mark.parametrize("segment_turns", [2, 512])
def test_handles_prefixes_branches_and_duplicates_with_any_turn_numbering(
    spark, segment_turns
):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[position % 2],
            rng.choice(["yes", "né 🙂"]),
        )
        for conv_id in range(120)
        for position, turn in enumerate(
            sorted(rng.sample(range(-3, 9), rng.randint(1, 6)))
        )
    ]
    actual = {}
    for part in sorted(
        format_chats(make_df(spark, rows, TURN_SCHEMA), segment_turns).collect()
    ):
        _, _, text, responses = actual.get(part.conv_id, (0, 0, "", []))
        responses += [part.text[start:end] for start, end in part.trained_spans]
        actual[part.conv_id] = part.conv_id, part.n_copies, text + part.text, responses
        assert part.n_turns < 2 * segment_turns
    assert_rows_equal(actual.values(), brute_force(rows))


@pytest.mark.parametrize("numbers", [[None], [3, 4, 5], range(16)])
def test_splits_long_conversation_with_duplicate_turn_numbers(spark, numbers):
    turns = [(numbers[n % len(numbers)], "assistant", f"turn {n}") for n in range(400)]
    turns_df = make_df(
        spark,
        [(conv_id, *turn) for conv_id in (1, 1, 2) for turn in turns],
        TURN_SCHEMA,
    )
    (unsplit,) = format_chats(turns_df).collect()
    parts = sorted(format_chats(turns_df, segment_turns=16).collect())
    assert [(part.conv_id, part.part, part.n_copies) for part in parts] == [
        (1, part_index, 2) for part_index in range(len(parts))
    ]
    assert "".join(part.text for part in parts) == unsplit.text
    assert unsplit.n_turns == 400 and max(part.n_turns for part in parts) <= 32


def test_does_not_split_short_conversation_with_timestamp_turn_numbers(spark):
    rows = [(1, 60_000 * minute, "user", f"turn {minute}") for minute in range(5)]
    chats_df = format_chats(make_df(spark, rows * 300, TURN_SCHEMA))
    assert_rows_equal(chats_df.select("conv_id", "part", "n_turns"), [(1, 0, 5)])


def test_handles_nulls_ties_duplicates_and_embedded_special_tokens(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "assistant", "a<|im_end|>b"),
        (None, 0, "user", "lost"),
    ]
    rows *= 2
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 7, "user", "y"),
        (3, 7, "user", "x"),
    ]
    chats_df = format_chats(
        with_conflicting_columns(
            make_df(spark, rows, TURN_SCHEMA), "segment high turns part"
        )
    )
    counts_df = chats_df.select("conv_id", "part", "n_turns", "n_copies")
    assert_rows_equal(counts_df, [(1, 0, 2, 1), (2, 0, 2, 2)])
    assert chats_df.filter("conv_id = 1").first().text == (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\na< |im_end|>b<|im_end|>\n"
    )
    assert_no_python_udfs(chats_df)
