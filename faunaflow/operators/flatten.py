"""Explode nested values into rows. Empty or null collections produce no rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import parse_array


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, evaluating each only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. Generator
    output is never inlined, so wrapping the expressions in a generator prevents re-evaluation.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def flatten_root(files: DataFrame, json_col: str) -> DataFrame:
    """Replace a JSON array string column with ``pos`` and ``record``, one row per element."""
    records = F.posexplode(parse_array(json_col)).alias("pos", "record")
    return (
        files.select("*", records)
        .drop(json_col)
        .withColumn("pos", F.expr("bigint(pos)"))
    )


def flatten_array(
    rows: DataFrame, keys: Sequence[str], array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode each array's distinct non-null elements into ``output_col``, keeping ``keys``."""
    distinct_elements = F.explode(F.array_distinct(array_col)).alias(output_col)
    return rows.select(*keys, distinct_elements).filter(F.isnotnull(output_col))


def flatten_members(
    rows: DataFrame, keys: Sequence[str], variant_col: str
) -> DataFrame:
    """Explode each JSON object's members into ``key`` and ``value``, keeping ``keys``."""
    return rows.select(
        *keys, F.explode(F.try_variant_get(variant_col, "$", "map<string,variant>"))
    )


def flatten_range(
    rows: DataFrame, size: Column, index_col: str, step: int = 4096
) -> DataFrame:
    """Repeat each row ``size`` times with a 0-based index, using arrays no longer than ``step``."""
    chunks = rows.filter(size > 0).select(
        "*", F.explode(F.sequence(F.lit(0), size - 1, F.lit(step))).alias("_start")
    )
    stop = F.least(F.col("_start") + step, size) - 1
    return chunks.withColumn(index_col, F.explode(F.sequence("_start", stop))).drop(
        "_start"
    )
