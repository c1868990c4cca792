"""Cluster near-duplicate embeddings using tiled int8 dot products with rigorous error bounds.

A unit vector u is quantized to int8 codes q with scale s and quantization error norm e:
u = s q + r, |r| = e. For two vectors, by Cauchy-Schwarz,

    |cos(u, v) - s_u s_v (q_u . q_v)| <= e_u + e_v + e_u e_v.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a tile. The first
pass shuffles only the codes and resolves every pair whose bounds lie on one side of the threshold.
The second pass joins in full vectors only for the tiles and rows with an unresolved pair. Tiles
emit counts and a spanning forest instead of all pairs. The result is exact, at quadratic compute
cost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.batches import Batches, to_list_array, counts_to_offsets
from faunaflow.operators.graphs import connected_components, update_component_roots
from faunaflow.session import register_module_by_value
from faunaflow.storage.scratch import materialize, materialized

register_module_by_value(__name__)

BLOCK_VECTORS = 65_536
# Vectors with more dimensions count as multiple vectors, capping a block at 128 MB in float64.
COMPONENTS_PER_VECTOR = 256
MATMUL_CHUNK_SIZE = 1024
MAX_QUANTIZED_VALUE = 127
# Tolerances added to the bounds, well above double- and single-precision rounding error.
DOUBLE_SLACK, SINGLE_SLACK = 1e-9, 1e-5

VALID_VECTOR_SQL = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)
"""
QUANTIZED_SCHEMA = (
    "vec_id long, fingerprint binary, copies long, vector array<double>, "
    "codes array<tinyint>, scale double, error double"
)
TILE_RESULT_SCHEMA = (
    "tile long, vec_id long, n_links long, linked_id long, unsettled boolean"
)


@materialized
def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Cluster near-duplicates and return (vec_id, n_links, component_id, kept) per ``vec_id``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    Each connected component is identified by its smallest id, which is flagged as ``kept``. An
    ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no
    links. Vectors of different dimensions are never linked. Rows are deterministically deduplicated
    by id. Rows with a null id and extra columns are ignored. Empty input gives empty output.
    """
    vectors_df = materialize(_deduplicate_by_id(embeddings))
    quantized_df = materialize(
        vectors_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.any_value("vector").alias("vector"),
        )
        .select("vec_id", "fingerprint", "copies", "vector")
        .mapInArrow(quantize, QUANTIZED_SCHEMA)
    )
    edges_df = _compare_blocks(quantized_df, threshold, block_vectors)
    components_df = connected_components(edges_df.select("vec_id", "linked_id"))
    fingerprint_stats_df = (
        quantized_df.join(
            edges_df.groupBy("vec_id").agg(F.sum("n_links").alias("n")),
            "vec_id",
            "left",
        )
        .join(components_df.toDF("vec_id", "component"), "vec_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(n, 0) + copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component",
        )
    )
    return (
        vectors_df.join(fingerprint_stats_df, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one (vec_id, fingerprint, vector) row per id.

    The fingerprint is null for vectors whose cosine similarity is undefined.
    """
    fingerprint_sql = (
        f"if({VALID_VECTOR_SQL}, unhex(sha2(array_join(vector, ' '), 256)), NULL)"
    )
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
        )
        .filter("vec_id IS NOT NULL")
        .selectExpr(
            "vec_id", f"struct({fingerprint_sql} AS fingerprint, vector) AS version"
        )
        .groupBy("vec_id")
        .agg(F.max("version").alias("version"))
        .select("vec_id", "version.*")
    )


def quantize(batches: Batches) -> Batches:
    """Quantize each finite, non-zero ``vector`` to int8, adding ``codes``, ``scale`` and ``error``."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        offsets = counts_to_offsets(dims)
        values = batch["vector"].flatten().to_numpy()
        abs_max = np.maximum.reduceat(np.abs(values), offsets[:-1])
        scaled = values / np.repeat(abs_max, dims) * MAX_QUANTIZED_VALUE
        codes = np.rint(scaled)
        scales = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
        errors = scales * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets[:-1]))
        yield (
            batch.append_column("codes", to_list_array(offsets, codes.astype(np.int8)))
            .append_column("scale", pa.array(scales))
            .append_column("error", pa.array(errors + DOUBLE_SLACK))
        )


def compute_num_blocks(
    quantized_df: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> int:
    """Return the number of blocks needed for any two to fit in a task, at any vector dimension."""
    weighted_count = F.sum(F.ceil(F.size("codes") / COMPONENTS_PER_VECTOR))
    return math.ceil((quantized_df.agg(weighted_count).first()[0] or 0) / block_vectors)


def _compare_blocks(
    quantized_df: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Run the quantized and exact passes over the tiles and return ``TILE_RESULT_SCHEMA`` rows."""
    spark = quantized_df.sparkSession
    min_blocks_for_parallelism = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    num_blocks = max(
        compute_num_blocks(quantized_df, block_vectors), min_blocks_for_parallelism
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked_df = quantized_df.drop("fingerprint").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )

    def compare_tiles(tiles_df: DataFrame) -> DataFrame:
        # An explicit partition count stops AQE from coalescing tiles because of their small size.
        grouped = tiles_df.repartition(num_partitions, "tile").groupBy("tile")
        return materialize(
            grouped.applyInArrow(
                lambda tile: _find_tile_edges(tile, threshold), TILE_RESULT_SCHEMA
            )
        )

    first_pass_df = compare_tiles(
        blocked_df.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS other")
        .selectExpr(
            "*", f"least(block, other) * {num_blocks} + greatest(block, other) AS tile"
        )
        .drop("vector", "other")
    )
    unresolved_df = first_pass_df.filter("unsettled").select("tile", "vec_id")
    return first_pass_df.union(compare_tiles(unresolved_df.join(blocked_df, "vec_id")))


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Find the edges in a tile that the error bounds confirm.

    If the tile includes full vectors, check the unresolved pairs exactly instead.
    """
    sorted_tile = tile.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    ids = sorted_tile["vec_id"].to_numpy()
    copies = sorted_tile["copies"].to_numpy()
    n_links = np.zeros(len(sorted_tile), np.int64)
    is_unresolved = np.zeros(len(sorted_tile), bool)
    roots = np.arange(len(sorted_tile))
    for pairs, is_confirmed in _candidate_pairs(sorted_tile, threshold):
        unresolved_pairs = pairs[:, ~is_confirmed]
        if "vector" in sorted_tile.column_names:
            edges = unresolved_pairs[
                :,
                _cosine_similarities(sorted_tile["vector"], unresolved_pairs)
                >= threshold,
            ]
        else:
            edges = pairs[:, is_confirmed]
            is_unresolved[unresolved_pairs] = True
        np.add.at(n_links, edges.ravel(), copies[edges[::-1]].ravel())
        roots = update_component_roots(edges, roots)
    result_cols = {
        "n_links": n_links,
        "linked_id": ids[roots],
        "unsettled": is_unresolved,
    }
    return pa.table({"tile": sorted_tile["tile"], "vec_id": ids} | result_cols).filter(
        (n_links > 0) | is_unresolved
    )


def _candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs whose upper bound meets the threshold, flagged if the lower bound does too."""
    scales = tile["scale"].to_numpy()
    errors = tile["error"].to_numpy()
    for left, right, products in _quantized_dot_products(tile):
        # Using the right side's maximum error prunes nearly all pairs with one comparison each.
        max_margins = (
            errors[left] + (1 + errors[left]) * errors[right].max() + SINGLE_SLACK
        )
        cutoffs = ((threshold - max_margins) / scales[left]).astype(products.dtype)
        flat_indices = np.flatnonzero(
            products * scales[right].astype(products.dtype) >= cutoffs[:, None]
        )
        first = left[flat_indices // len(right)]
        second = right[flat_indices % len(right)]
        estimates = products.ravel()[flat_indices] * scales[first] * scales[second]
        margins = errors[first] + errors[second] + errors[first] * errors[second]
        is_candidate = (first < second) & (estimates + margins >= threshold)
        if is_candidate.any():
            is_confirmed = estimates - margins >= threshold
            yield np.stack([first[is_candidate], second[is_candidate]]), is_confirmed[
                is_candidate
            ]


def _quantized_dot_products(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, integer dot products) for a tile's blocks, in chunks."""
    codes = tile["codes"].combine_chunks()
    blocks = tile["block"].to_numpy()
    dims = codes.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
        dtype = np.float32 if dim * MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
        dim_mask = dims == dim
        left_rows, right_rows = (
            np.flatnonzero(dim_mask & (blocks == block)) for block in blocks[[0, -1]]
        )
        right_chunks = [
            (right, _to_matrix(codes, right).astype(dtype).T)
            for right in _chunk_rows(right_rows)
        ]
        for left in _chunk_rows(left_rows):
            left_codes = _to_matrix(codes, left).astype(dtype)
            for right, right_codes in right_chunks:
                if left[0] < right[-1]:
                    yield left, right, left_codes @ right_codes


def _cosine_similarities(vectors: pa.ChunkedArray, pairs: np.ndarray) -> np.ndarray:
    similarities = np.empty(pairs.shape[1])
    for chunk in _chunk_rows(np.arange(len(similarities))):
        first, second = (
            _rescale_rows(_to_matrix(vectors, indices)) for indices in pairs[:, chunk]
        )
        norms = np.linalg.norm(first, axis=1) * np.linalg.norm(second, axis=1)
        similarities[chunk] = (first * second).sum(axis=1) / norms
    return similarities


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow when squaring, with no rounding error."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    return pc.list_flatten(vectors.take(indices)).to_numpy().reshape(len(indices), -1)


def _chunk_rows(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + MATMUL_CHUNK_SIZE]
        for start in range(0, len(indices), MATMUL_CHUNK_SIZE)
    ]
