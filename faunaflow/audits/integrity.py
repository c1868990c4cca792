"""Checks for the warehouse's primary and foreign key constraints, which Parquet cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import union_all, anti_join_existing
from faunaflow.session import tune_for_narrow_rows

NATURAL_KEYS = {
    "species": ["species_name"],
    "moves": ["move_name"],
    "types": ["type_id"],
    "creatures": ["creature_id"],
    "stats": ["creature_id"],
    "type_history": ["type_id", "creature_id", "first_generation"],
    "creature_moves": ["move_id", "creature_id"],
}
# Surrogate keys always differ between rows, so they are excluded from conflict detection.
SURROGATE_KEYS = {"species": "species_id", "moves": "move_id"}

# Child table, column, and the parent table that has a column of the same name.
FOREIGN_KEYS = (
    ("creatures", "species_id", "species"),
    ("stats", "creature_id", "creatures"),
    ("type_history", "type_id", "types"),
    ("type_history", "creature_id", "creatures"),
    ("creature_moves", "move_id", "moves"),
    ("creature_moves", "creature_id", "creatures"),
)


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's duplicate natural keys and how many of them have conflicting values."""
    tune_for_narrow_rows(*tables.values())
    return union_all(_summarize_keys(name, tables[name]) for name in NATURAL_KEYS)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key value with the number of child rows that reference it.

    Child rows are aggregated before the join, so a hot key enters it as a single row. The distinct
    parent keys per task are bounded, and a shuffle hash join avoids sorting either side.
    """
    tune_for_narrow_rows(*tables.values())
    parents = {name: df.hint("shuffle_hash") for name, df in tables.items()}
    return union_all(
        anti_join_existing(
            tables[child].groupBy(column).count(), parents[parent], [column]
        ).selectExpr(
            f"'{child}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "count AS row_count",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def _summarize_keys(name: str, df: DataFrame) -> DataFrame:
    key_cols = NATURAL_KEYS[name]
    value_cols = [
        col for col in df.columns if col not in (*key_cols, SURROGATE_KEYS.get(name))
    ]
    row_counts = df.groupBy(*key_cols, *value_cols).agg(F.count("*").alias("copies"))
    if value_cols:
        key_counts = row_counts.groupBy(*key_cols).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("forms")
        )
    else:
        key_counts = row_counts.withColumn("forms", F.lit(1))
    return key_counts.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS key_count",
        "count_if(copies > 1) AS repeated_keys",
        "count_if(forms > 1) AS conflicting_keys",
        "coalesce(max(copies), 0) AS max_rows_per_key",
    )
