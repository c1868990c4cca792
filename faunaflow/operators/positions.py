"""Distributed row numbering that avoids shuffling a whole group to a single task."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.storage.scratch import materialize

PARTITION_COLUMN = "_slice"
SERIAL_COLUMN = "_serial"


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into balanced range partitions and add ``PARTITION_COLUMN`` and ``SERIAL_COLUMN``.

    Serial numbers increase in sort order and are consecutive within a partition. The result is
    materialized because range bounds are sampled, so recomputing it would change the partitioning.
    """
    position_cols = {
        PARTITION_COLUMN: F.spark_partition_id(),
        SERIAL_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "pos",
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based row index within each ``by`` group. Group keys must not be null.

    This is a scalable ``row_number`` over ``order_by``. Rows are counted per sorted partition, and
    only the per-partition counts are combined. If given, ``size`` names an additional column
    holding the group's row count.
    """
    sorted_df = sort_into_partitions(df, [*by, *order_by])
    partition_stats_df = sorted_df.groupBy(*by, PARTITION_COLUMN).agg(
        F.count("*").alias("_rows"), F.min(SERIAL_COLUMN).alias("_first")
    )
    if by:
        with_offsets_df = sorted_df.join(
            _partition_offsets_per_group(partition_stats_df, by),
            [*by, PARTITION_COLUMN],
        )
    else:
        with_offsets_df = sorted_df.withColumns(_partition_offsets(partition_stats_df))
    new_cols = [(F.col(SERIAL_COLUMN) + F.col("_shift")).alias(index_col)]
    if size:
        new_cols.append(F.col("_size").alias(size))
    return with_offsets_df.select(*df.columns, *new_cols)


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[Column | str], length_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``start``, the sum of ``length_col`` over the preceding rows in a group of any size."""
    sorted_df = sort_into_partitions(df, [*by, *order_by])
    partition_totals_df = sorted_df.groupBy(*by, PARTITION_COLUMN).agg(
        F.sum(length_col).alias(length_col)
    )

    def sum_preceding(group_cols: Sequence[str], order_col: str) -> Column:
        return F.sum(length_col).over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        ) - F.col(length_col)

    offsets_df = partition_totals_df.select(
        *by, PARTITION_COLUMN, sum_preceding(by, PARTITION_COLUMN).alias("_shift")
    )
    start = (
        F.col("_shift") + sum_preceding([*by, PARTITION_COLUMN], SERIAL_COLUMN)
    ).alias("start")
    return sorted_df.join(offsets_df, [*by, PARTITION_COLUMN]).select(
        *df.columns, start
    )


def offset_limit(
    df: DataFrame, offset: Column | int, limit: int, index_col: str = "pos"
) -> DataFrame:
    """Return rows whose index is in the range ``[offset, offset + limit)``."""
    return df.filter((F.col(index_col) >= offset) & (F.col(index_col) < offset + limit))


def _partition_offsets(partition_stats_df: DataFrame) -> dict[str, Column]:
    """Build columns for each partition's serial-to-index offset and the total row count."""
    stats = partition_stats_df.toArrow().sort_by(PARTITION_COLUMN)
    partition_ids, row_counts, min_serials = (
        stats[name].to_numpy() for name in (PARTITION_COLUMN, "_rows", "_first")
    )
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = row_counts.cumsum() - row_counts - min_serials
    offset_array = F.from_json(F.lit(json.dumps(offsets.tolist())), "array<long>")
    return {
        "_shift": F.get(offset_array, PARTITION_COLUMN),
        "_size": F.lit(int(row_counts.sum())).cast("long"),
    }


def _partition_offsets_per_group(
    partition_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the serial-to-index offset and group size for each group and partition.

    The result is materialized so Spark can choose the join strategy from its actual size.
    """
    window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(window.orderBy(PARTITION_COLUMN)) - F.col("_rows")
    offset = (rows_before - F.col("_first")).alias("_shift")
    return materialize(
        partition_stats_df.select(
            *by, PARTITION_COLUMN, offset, F.sum("_rows").over(window).alias("_size")
        )
    )
