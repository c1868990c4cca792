"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from faunaflow.llm import queries
from faunaflow.llm.equivalents import NEAR_DUPLICATE_GROUPS_SQL
from faunaflow.llm.minhash import MinHash, sketch_distance
from faunaflow.llm.near_duplicates import (
    drop_near_duplicates,
    assign_blocks,
    near_duplicates,
)
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_matches_corpus_sql,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, configured, make_df


def brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    word_lists = [text.split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for words in word_lists
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_job_matches_reference_sql(spark, corpus):
    result_df = queries.minhash_near_dedup(spark, corpus)
    assert_matches_corpus_sql(result_df, NEAR_DUPLICATE_GROUPS_SQL, corpus)


def test_groups_texts_near_threshold_with_small_tiles(spark):
    rng = random.Random(1)
    # The lowest IDs share most LSH bands with the other documents but match none of them.
    # Comparing against a bucket's first member finds no edges, so the rest must be compared too.
    texts = [
        f"{make_random_text(0, 150)} {make_random_text(n, 24)}" for n in range(1, 40)
    ]
    texts += [
        f"{make_random_text(0, 150)} {make_random_text(n, rng.randint(15, 22))}"
        for n in range(40, 70)
    ]
    texts += [
        apply_random_edits(make_random_text(100, 200), rng.randint(0, 6), rng)
        for _ in range(80)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = near_duplicates(
            make_df(spark, enumerate(texts), TEXT_SCHEMA), tile_size=8
        )
    expected = brute_force(texts, 5)
    assert 40 < len({row[2] for row in expected}) < 120
    assert_rows_equal(result_df, expected)


def test_groups_outliers_of_large_cluster_with_many_candidate_pairs(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(make_random_text(0, 200), rng.randint(0, 8), rng)
        for _ in range(200)
    ]
    # Each of these is a near-duplicate of one member and usually too dissimilar to match any other.
    texts += [apply_random_edits(text, 4, rng) for text in texts[::4]]
    expected = brute_force(texts, 5)
    assert 50 < len({row[2] for row in expected}) < 150
    assert_rows_equal(
        near_duplicates(make_df(spark, enumerate(texts), TEXT_SCHEMA), tile_size=64),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_random_text(seed, num_words)
        for seed in range(40)
        for num_words in (104, 84 - seed % 2)
    ]
    expected = brute_force(texts, 5)
    assert sum(not is_kept for *_, is_kept in expected) == 20
    assert_rows_equal(
        near_duplicates(make_df(spark, enumerate(texts), TEXT_SCHEMA)), expected
    )


@pytest.mark.parametrize("shared, error", [(400, 0.0), (380, 0.015), (320, 0.03)])
def test_odd_sketch_error_decreases_as_similarity_increases(spark, shared, error):
    minhash = MinHash(shingle_words=1)
    full_df, prefix_df = (
        minhash.sketch(
            make_df(
                spark,
                [(n, make_random_text(n, num_words)) for n in range(200)],
                TEXT_SCHEMA,
            )
        )
        for num_words in (400, shared)
    )
    distance = sketch_distance(full_df["sketch"], prefix_df["sketch"])
    pairs_df = full_df.join(prefix_df, "doc_id").select(
        distance, minhash.estimate(distance)
    )
    distances, estimates = np.array(pairs_df.collect()).T
    assert np.sqrt(np.mean((estimates - shared / 400) ** 2)) <= error
    assert distances.max() <= minhash.max_distance


def test_deduplicates_repeated_rows_and_ids(spark):
    text = make_random_text(1, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (4, None),
        (4, None),
        (None, "x"),
        (5, "a"),
        (5, "b"),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, rows, TEXT_SCHEMA), "row hash kept component_id block sketch"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(2, "clash"), (4, "clash"), (5, "clash")],
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 1}, {"threshold": 0.3}, {"sketch_bits": 100}]
)
def test_minhash_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)


@pytest.mark.parametrize("n_shingles, most_members", [(100, 320), (1_000_000, 24)])
def test_block_size_decreases_for_longer_texts(spark, n_shingles, most_members):
    group_df = spark.range(1000).selectExpr("id AS doc_id", "0L AS first_id")
    sketches_df = group_df.selectExpr("doc_id", f"{n_shingles} AS n_shingles")
    block_sizes = [
        size
        for _, size in assign_blocks(group_df, sketches_df, 256)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert (
        sum(block_sizes) == 1000 and most_members / 3 < max(block_sizes) <= most_members
    )
