"""Tests for license scanning against brute-force rule matching and pairwise overlap resolution."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import queries
from faunaflow.llm.licenses import Rule, load_default_rules, scan_licenses
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_no_python_udfs,
    read_corpus_rows,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

RULES = load_default_rules()

# Synthetic license notices written for these tests.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "This file is not released under the GPL.": [],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": ["copyright", "proprietary"],
    "Dual-licensed: the New BSD License or MPL 2.0": [
        "bsd-3-clause",
        "dual-licensed",
        "mpl-2.0",
    ],
    "We submit licenses, acc by mail, mit freundlichen Grüßen": [],
}


def brute_force(text: str | None, rules: list[Rule]) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    normalized = f" {' '.join(words)} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )

    def suppresses(other: tuple, candidate: tuple) -> bool:
        priority_diff = rules[other[2]].priority - rules[candidate[2]].priority
        if priority_diff:
            return (
                priority_diff > 0
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        return (
            other[0] <= candidate[0]
            and candidate[1] <= other[1]
            and (other[:2] != candidate[:2] or other < candidate)
        )

    detections = [
        (
            *candidate,
            rules[candidate[2]].label,
            rules[candidate[2]].base,
            any(suppresses(other, candidate) for other in matches),
        )
        for candidate in matches
    ]
    labels = {
        label
        for *_, label, is_base, suppressed in detections
        if label and (is_base or not suppressed)
    }
    scores = [
        rules[rule_index].priority / 100
        for _, _, rule_index, label, _, suppressed in detections
        if label and not suppressed
    ]
    return len(words), sorted(labels), max(scores, default=0.0), detections


def test_assigns_most_specific_labels(spark):
    result_df = scan_licenses(make_df(spark, enumerate(NOTICES), TEXT_SCHEMA))
    assert_rows_equal(result_df.select("doc_id", "labels"), enumerate(NOTICES.values()))
    assert_no_python_udfs(result_df)


def test_job_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text, *_ in read_corpus_rows(corpus, "documents"):
        n_words, labels, score, detections = brute_force(text, RULES)
        base_detections = [detection for detection in detections if detection[4]]
        starts = [detection[0] for detection in base_detections] or [None]
        label_strings = ",".join(
            sorted({detection[3] for detection in base_detections})
        ), ",".join(labels)
        expected.append(
            (
                doc_id,
                n_words,
                len(base_detections),
                starts[0],
                starts[-1],
                *label_strings,
                score,
            )
        )
    assert_rows_equal(queries.license_scan(spark, corpus), expected)


def test_dense_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(14)]
    rules = [
        Rule(
            label=f"l{n}" if n % 5 else None,
            keywords=(words[0],),
            pattern=" ".join(words),
            priority=rng.choice([10, 20, 30]),
            base=n < 2,
        )
        for n, words in enumerate(phrases + phrases[:6])
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(150)]
    expected = [
        (doc_id, *brute_force(text, rules)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        scan_licenses(make_df(spark, enumerate(texts), TEXT_SCHEMA), rules), expected
    )


def test_handles_duplicate_rows_and_many_notices_per_document(spark):
    rows = [(1, "MIT License " * 20_000), (None, "cc by"), (2, None), (2, "cc by")] * 2
    documents_df = with_conflicting_columns(
        make_df(spark, rows, TEXT_SCHEMA), "words rule label score matches"
    )
    unsuppressed_count_expr = "size(filter(detections, d -> NOT d.suppressed))"
    result_df = scan_licenses(documents_df).selectExpr(
        "doc_id", unsuppressed_count_expr
    )
    assert_rows_equal(result_df, [(1, 20_000), (None, 1), (2, 0), (2, 1)])


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in RULES}))
@settings(deadline=None, max_examples=15)
@given(st.data())
def test_every_pattern_match_contains_a_rule_keyword(priority, data):
    for rule in RULES:
        if rule.priority == priority:
            matching_text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
            assert set(rule.keywords) & set(matching_text.split(" ")), rule
