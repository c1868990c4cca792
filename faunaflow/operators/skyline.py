"""Skyline (Pareto frontier) computation in a fixed number of distributed steps."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.session import register_module_by_value
from faunaflow.storage.scratch import materialize

register_module_by_value(__name__)

BLOCK_POINTS = 65_536
POINTS_PER_BITMAP = 4096


def skyline(
    df: DataFrame, measures: Sequence[str], block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return the distinct rows that no other row dominates.

    A row dominates another if it is at least as high in all ``measures`` and higher in at least one.

    Each task first prunes rows dominated by a fixed number of pivots (the points with the highest
    sums), which removes nearly all rows, and then rows dominated within their own batch. The
    remaining candidates are hashed into blocks, and each pair of blocks is compared independently.
    """
    measures = list(measures)
    measure_sum = sum(F.col(measure).cast("double") for measure in measures)
    sorted_df = df.select(measures).orderBy(measure_sum.desc())
    pivots = _to_matrix(
        sorted_df.limit(min(block_points, POINTS_PER_BITMAP)).toArrow(), measures
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_skyline = pivots[:, ~_dominated_mask(pivots, pivots)]
        for batch in batches:
            pruned_batch = batch.filter(
                ~_dominated_mask(_to_matrix(batch, measures), pivot_skyline)
            )
            points = _to_matrix(pruned_batch, measures)
            yield pruned_batch.filter(~_dominated_mask(points, points))

    candidates_df = materialize(df.mapInArrow(prune_batches, df.schema).distinct())
    num_blocks = max(1, math.ceil(candidates_df.count() / block_points))
    dominated_df = _find_dominated_points(
        candidates_df.select(measures).distinct(), num_blocks
    )
    return candidates_df.join(dominated_df.distinct(), measures, "left_anti").select(
        df.columns
    )


def _find_dominated_points(points_df: DataFrame, num_blocks: int) -> DataFrame:
    """Find the dominated points in a set of distinct points, using one tile per pair of blocks."""
    measures = points_df.columns

    def find_dominated_in_tile(tile: pa.Table) -> pa.Table:
        tile_points = _to_matrix(tile, measures)
        return tile.select(measures).filter(_dominated_mask(tile_points, tile_points))

    block_id = F.pmod(F.xxhash64(*measures), F.lit(num_blocks))
    # An explicit partition count stops adaptive query execution from coalescing the small tiles.
    num_partitions = min(
        num_blocks**2,
        int(points_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        points_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .withColumn(
            "tile",
            F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other"),
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(find_dominated_in_tile, points_df.schema)
    )


def _dominated_mask(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points dominated by any reference point."""
    is_dominated = np.zeros(points.shape[1], bool)
    for ref_start in range(0, reference_points.shape[1], POINTS_PER_BITMAP):
        bitmap_index = _BitmapIndex(
            reference_points[:, ref_start : ref_start + POINTS_PER_BITMAP]
        )
        remaining_indices = np.flatnonzero(~is_dominated)
        for start in range(0, len(remaining_indices), POINTS_PER_BITMAP):
            chunk_indices = remaining_indices[start : start + POINTS_PER_BITMAP]
            is_dominated[chunk_indices] = bitmap_index.dominate(
                points[:, chunk_indices]
            )
    return is_dominated


class _BitmapIndex:
    """Range-encoded bitmap index for dominance checks.

    For each measure and distinct value, a bitmap marks the points at or above that value.
    """

    def __init__(self, points: np.ndarray):
        self.levels = [np.unique(values) for values in points]
        self.reaching = [
            np.pad(np.packbits(values >= levels[:, None], axis=1), ((0, 1), (0, 0)))
            for values, levels in zip(points, self.levels)
        ]

    def dominate(self, points: np.ndarray) -> np.ndarray:
        all_greater_equal = np.uint8(255)
        any_greater = np.uint8(0)
        for values, levels, bitmaps in zip(points, self.levels, self.reaching):
            all_greater_equal = (
                all_greater_equal & bitmaps[np.searchsorted(levels, values, "left")]
            )
            any_greater = (
                any_greater | bitmaps[np.searchsorted(levels, values, "right")]
            )
        return (all_greater_equal & any_greater).any(axis=1)


def _to_matrix(table: pa.Table | pa.RecordBatch, measures: Sequence[str]) -> np.ndarray:
    return np.stack([table[measure].to_numpy() for measure in measures])
