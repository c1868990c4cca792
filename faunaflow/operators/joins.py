"""Join helpers that preserve parallelism when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.storage.scratch import materialize

TILE_SIZE = 512
MAX_KEY_RANGES = 32
BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48


def join_summary(
    df: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a summary aggregated by the same keys.

    Spark broadcasts a small summary automatically. For a large one, adaptive query execution (AQE)
    splits skewed partitions, but only if both join inputs come directly from a shuffle. The
    rebalance hint ensures this by adding a shuffle between the aggregation and the join.
    """
    return df.join(summary.hint("rebalance"), keys, how)


def lookup_key(
    df: DataFrame,
    dimension: DataFrame,
    name_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Look up dimension keys by name. Unmatched rows are dropped and duplicate names fan out.

    Spark estimates the size of exploded rows from their compressed source files and could
    broadcast millions of them. The dimension is measured instead and broadcast if it fits in
    ``broadcast_bytes``. Otherwise both sides are shuffled, handling skew as in ``join_summary``.
    """
    size_bytes = (
        dimension.agg(F.sum(F.octet_length(name_col) + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(dimension), name_col)
    return df.join(dimension.hint("rebalance").hint("merge"), name_col)


def matching(table: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join a large table to the distinct keys of ``df``.

    Nightly changes are small relative to the warehouse. As long as their keys can be broadcast,
    the table is only scanned, and at most the matching rows are shuffled.
    """
    return table.join(df.select(*keys).distinct(), list(keys), "left_semi")


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate covering all non-null keys of ``df`` in at most ``MAX_KEY_RANGES`` ranges.

    Unlike a join, it is pushed down to the scan, where it skips files and pages of a table sorted
    by the key. When there are only a few keys, each typically gets its own range.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(MAX_KEY_RANGES))
    bounds = (
        df.filter(F.isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    merged: list[list] = []
    for low, high in sorted(row[1:] for row in bounds):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return reduce(
        or_, (F.col(key).between(low, high) for low, high in merged), F.lit(False)
    )


def anti_join_existing(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose key is not in ``existing``. ``nullable`` columns use null-safe equality.

    An anti join cannot split skewed partitions on its right side, so that side is deduplicated
    map-side first.
    """
    existing_keys = existing.select(
        *(F.col(key).alias(f"_known_{key}") for key in keys)
    ).distinct()
    condition = " AND ".join(
        f"{key} {'<=>' if key in nullable else '='} _known_{key}" for key in keys
    )
    return df.join(existing_keys, F.expr(condition), "left_anti")


def anti_join_table(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``anti_join_existing``, for a table much larger than ``df``. Reads ``df`` twice."""
    return anti_join_existing(df, matching(table, df, keys), keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys.

    Such keys can produce huge output from small input, which AQE does not detect as skew. Their
    matches are therefore salted into a grid of tiles, each with about ``tile_size`` rows per side.
    """
    tagged_keys = union_all(
        df.select(*keys, F.lit(is_left).alias("_left"))
        for df, is_left in ((left, True), (right, False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr(f"ceil(count_if(_left) / {tile_size}) AS _rows"),
            F.expr(f"ceil(count_if(NOT _left) / {tile_size}) AS _columns"),
        )
        .filter("_rows * _columns > 1")
    )
    if grid_sizes.isEmpty():
        return left.join(right, keys)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(grid_sizes, keys, "left").fillna(1, ["_rows", "_columns"])
        return with_grid.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s")).alias(salt_col),
            F.expr(f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"),
        )

    # An explicit partition count stops AQE from coalescing tiles because of their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_row", "_column"]
    salted_left = add_salt(left, "_row", "_column").repartition(
        num_partitions, *salted_keys
    )
    return salted_left.join(
        add_salt(right, "_column", "_row").hint("merge"), salted_keys
    ).drop("_row", "_column")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
