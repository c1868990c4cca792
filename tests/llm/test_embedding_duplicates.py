"""Tests that quantised similarity search finds exactly the same pairs as double precision."""

import numpy as np
import pyarrow as pa
import pytest

from faunaflow.llm import queries
from faunaflow.llm.embedding_duplicates import (
    compute_num_blocks,
    embedding_duplicates,
    quantize,
)
from faunaflow.llm.equivalents import EMBEDDING_GROUPS_SQL
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_corpus_sql(
        queries.embedding_near_dedup(spark, corpus), EMBEDDING_GROUPS_SQL, corpus
    )


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_quantization_error_is_bounded_for_all_pairs(length):
    vectors = np.random.default_rng(length).standard_cauchy((200, length))
    (batch,) = quantize([pa.record_batch({"vector": vectors.tolist()})])
    codes = np.array(batch["codes"].to_pylist())
    scales = batch["scale"].to_numpy()
    errors = batch["error"].to_numpy()
    similarity_errors = np.abs(
        codes @ codes.T * np.outer(scales, scales) - cosine_similarity_matrix(vectors)
    )
    assert (
        similarity_errors <= np.add.outer(errors, errors) + np.outer(errors, errors)
    ).all()


@pytest.mark.parametrize("rows, length, block", [(3000, 16, 2000), (200, 1100, 30)])
def test_clusters_near_threshold_match_brute_force(spark, rows, length, block):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(rows // 20, length))[
        rng.integers(rows // 20, size=rows)
    ]
    vectors = centroids + rng.normal(size=(rows, length)) * rng.uniform(
        0.2, 0.27, (rows, 1)
    )
    vectors[::3] = vectors[1]
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    edges = [(a, b) for a, b in np.argwhere(adjacency).tolist() if b % 3]
    labels = reference_connected_components(range(rows), edges)
    expected = [
        (n, int(adjacency[n].sum()) - 1, labels[n], labels[n] == n) for n in range(rows)
    ]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_rows_equal(
        embedding_duplicates(embeddings_df, block_vectors=block), expected
    )


@pytest.mark.parametrize(
    "rows, length, blocks", [(0, 8, 0), (30, 8, 3), (30, 4096, 48)]
)
def test_num_blocks_grows_with_vector_dimension(spark, rows, length, blocks):
    quantized_df = spark.range(rows).selectExpr(f"array_repeat(1Y, {length}) AS codes")
    assert compute_num_blocks(quantized_df, block_vectors=10) == blocks


def test_handles_borderline_pairs_extreme_magnitudes_and_duplicate_rows(spark):
    above, below = (np.sqrt(1 / (0.95 + delta) ** 2 - 1) for delta in (1e-13, -1e-13))
    rows = [(1, [1e300, 0.0]), (2, [1e-300, above * 1e-300]), (3, [1.0, -below])]
    rows += [(1, [1e300, 0.0]), (None, [1.0, 0.0]), (4, None), (4, None)]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "vector n_links block kept"
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows_equal(embedding_duplicates(embeddings_df), expected)
