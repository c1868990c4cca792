"""Deduplication by key and surrogate key assignment."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.positions import with_row_index


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the
    shuffle. Columns passed by name in ``order_by`` are dropped from the result.
    """
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. See ``first_per_key``."""
    return _one_per_key(df, keys, order_by, F.max_by)


def min_key_per_name(dimension_df: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Return the minimum key for each non-null name."""
    return (
        dimension_df.filter(F.isnotnull(name_col))
        .groupBy(name_col)
        .agg(F.min(key_col).alias(key_col))
    )


def assign_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, name_col: str, key_col: str
) -> DataFrame:
    """Assign consecutive keys to new rows, starting after the maximum existing key or at 1.

    Keys are assigned in ``name_col`` order, so reruns are deterministic.
    """
    (max_key,) = existing_df.select(key_col).dropna().orderBy(
        F.desc(key_col)
    ).first() or (0,)
    return with_row_index(new_df, [name_col], key_col).withColumn(
        key_col, F.col(key_col) + max_key + 1
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    excluded_cols = {*keys, *(column for column in order_by if isinstance(column, str))}
    values = F.struct(*(column for column in df.columns if column not in excluded_cols))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*")
