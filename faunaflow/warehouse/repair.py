"""Restore the warehouse's key integrity, which Parquet cannot enforce and repeated loads broke.

Species and moves are each deduplicated by name, keeping the smallest id. Orphan rows are then
removed, and finally each table is deduplicated by key. Identical rows are aggregated into a count,
so heavily duplicated rows do not cause task skew.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.audits.integrity import (
    FOREIGN_KEYS,
    NATURAL_KEYS,
    SURROGATE_KEYS,
    audit_foreign_keys,
)
from faunaflow.functions.arrays import row_total
from faunaflow.operators.joins import join_summary, union_all
from faunaflow.operators.keys import min_key_per_name
from faunaflow.schemas import LONG, STATS, STRING, WAREHOUSE_SCHEMAS, struct_of
from faunaflow.session import apply_defaults, run_concurrently, tune_for_narrow_rows
from faunaflow.storage.folder import Folder, ScratchFolder
from faunaflow.storage.scratch import materialize, scratch_scope
from faunaflow.storage.table import Table
from faunaflow.warehouse.tables import Warehouse

# A table only references tables in earlier levels.
DEPENDENCY_LEVELS = (
    ("species", "moves", "types"),
    ("creatures",),
    ("stats", "type_history", "creature_moves"),
)


class KeyIntegrityError(RuntimeError):
    """Raised if repaired tables still have a duplicate key or a dangling foreign key."""


@dataclass(frozen=True)
class _TableDraft:
    """A table's ``kept`` and ``removed`` rows, staged but not yet committed.

    ``successors`` holds each key a child table may reference and, if keys were merged, the
    ``survivor`` it maps to. Removing ``leftover`` cleans up any uncommitted files.
    """

    kept: Folder
    removed: Folder
    successors: DataFrame
    leftover: ScratchFolder


class Repair:
    """Rewrites all seven tables, saving the rows removed from each in a ``quarantine`` table.

    Each quarantined row has a ``reason`` (merged, orphan or duplicate) and a ``copies`` count.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.folder.spark
        quarantine_dir = warehouse.folder / "removed"
        self.quarantine = {
            name: Table(
                quarantine_dir / name, struct_of(schema, reason=STRING, copies=LONG)
            )
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }

    @scratch_scope()
    def run(self) -> None:
        """Stage and validate all repaired tables before committing any of them.

        Child tables are replaced before their parents, each after its quarantine is committed.
        An interrupted run loses no data, and rerunning it produces the same tables.
        """
        tune_for_narrow_rows(*map(self.warehouse.read, WAREHOUSE_SCHEMAS))
        drafts: dict[str, _TableDraft] = {}
        with _concurrent_writers(self.spark):
            for level in DEPENDENCY_LEVELS:
                jobs = [partial(self._draft, name, drafts) for name in level]
                drafts |= dict(zip(level, run_concurrently(self.spark, jobs)))
        validate_keys(
            {name: self._read(name, draft.kept) for name, draft in drafts.items()}
        )

        for name, draft in reversed(drafts.items()):
            batch_id = self.warehouse[name].last_batch() + 1
            if batch_id > self.quarantine[name].last_batch():
                self.quarantine[name].commit_append(draft.removed, batch_id)
            self.warehouse[name].commit_replace(draft.kept, batch_id)
            draft.leftover.remove()

    def creature_report(self) -> DataFrame:
        """Summarise kept and removed rows per creature id in any warehouse or quarantine table."""
        read = self.warehouse.read
        tune_for_narrow_rows(*map(read, WAREHOUSE_SCHEMAS))
        dfs = [
            read("creatures"),
            read("stats").select("creature_id", row_total(STATS).alias("total_stats")),
            # max(creature_name) below forces a sort, so pre-aggregate the large bridge table.
            read("creature_moves")
            .groupBy("creature_id")
            .agg(F.count("*").alias("link_rows")),
            read("type_history").selectExpr("creature_id", "1 AS history_rows"),
            *(
                table.read().selectExpr(
                    "creature_id",
                    "if(reason = 'orphan', copies, 0) AS orphan_rows",
                    "if(reason = 'duplicate', copies, 0) AS duplicate_rows",
                )
                for table in self.quarantine.values()
                if "creature_id" in table.schema.names
            ),
        ]
        value_columns = ("creature_name", "species_id", "total_stats")
        count_columns = ("link_rows", "history_rows", "orphan_rows", "duplicate_rows")
        return (
            union_all(dfs, fill_missing=True)
            .groupBy("creature_id")
            .agg(
                *(F.max(name).alias(name) for name in value_columns),
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in count_columns
                ),
            )
        )

    def _draft(
        self, name: str, parent_drafts: Mapping[str, _TableDraft]
    ) -> _TableDraft:
        """Stage a table's kept and removed rows, in a single pass unless keys are merged."""
        table = self.warehouse[name]
        if key := SURROGATE_KEYS.get(name):
            merged_df = materialize(
                _with_survivor_keys(table.read(), *NATURAL_KEYS[name], key)
            )
            kept_dir = table.draft(merged_df.filter("reason IS NULL"))
            removed_dir = self.quarantine[name].draft(
                merged_df.filter("reason IS NOT NULL")
            )
            return _TableDraft(
                kept_dir,
                removed_dir,
                merged_df.select(key, "survivor"),
                leftover=removed_dir,
            )
        staging_dir = table.folder.new_draft()
        staging_dir.write_parquet(
            _with_dispositions(self._judge(name, parent_drafts)), "fate"
        )
        kept_dir, removed_dir = (
            (staging_dir / f"fate={disposition}").create()
            for disposition in ("kept", "removed")
        )
        return _TableDraft(
            kept_dir,
            removed_dir,
            self._read(name, kept_dir).select(NATURAL_KEYS[name]),
            staging_dir,
        )

    def _read(self, name: str, folder: Folder) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(folder.path)

    def _judge(self, name: str, parent_drafts: Mapping[str, _TableDraft]) -> DataFrame:
        """Return a table's distinct rows with their ``copies`` count and any removal ``reason``."""
        df = self.warehouse.read(name)
        columns = df.columns
        df = df.withColumn("is_orphan", F.lit(False))
        for child, key, parent in FOREIGN_KEYS:
            if child == name:
                df = _remap_foreign_key(df, parent_drafts[parent].successors, key)
        counts_df = df.groupBy(*columns, "is_orphan").agg(F.count("*").alias("copies"))
        reason = F.when(F.col("is_orphan"), "orphan")
        if (key := NATURAL_KEYS[name]) != columns:
            counts_df = join_summary(
                counts_df,
                _best_rank_per_duplicate_key(counts_df, key, columns),
                key,
                "left",
            )
            reason = reason.when(
                _completeness_rank(columns) != F.col("best"), "duplicate"
            )
        return counts_df.select(*columns, reason.alias("reason"), "copies")


def validate_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyIntegrityError`` listing any tables with duplicate keys or dangling foreign keys.

    Both checks aggregate a unique key that is also a foreign key identically, so they share a scan.
    """
    unique_keys = [
        (name, tables[name], key)
        for name, key in (NATURAL_KEYS | SURROGATE_KEYS).items()
    ]
    unique_keys += [
        (name, tables[name].dropna(subset=NATURAL_KEYS[name]), NATURAL_KEYS[name])
        for name in SURROGATE_KEYS
    ]
    duplicate_dfs = (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df, key in unique_keys
    )
    violations_df = union_all(
        [*duplicate_dfs, audit_foreign_keys(tables).select("table_name", "row_count")]
    )
    if violation_counts := dict(
        violations_df.groupBy("table_name").sum("row_count").collect()
    ):
        raise KeyIntegrityError(
            f"keys do not hold in {sorted(violation_counts)}: {sum(violation_counts.values())} faults"
        )


def _with_survivor_keys(
    dimension_df: DataFrame, name_column: str, key_column: str
) -> DataFrame:
    """Add the ``survivor`` key that references to each dimension row should be remapped to."""
    min_keys_df = min_key_per_name(dimension_df, name_column, key_column).toDF(
        name_column, "survivor"
    )
    return join_summary(dimension_df, min_keys_df, name_column, "left").withColumns(
        {
            "survivor": F.coalesce("survivor", key_column),
            "copies": F.lit(1),
            "reason": F.when(F.col("survivor") != F.col(key_column), "merged"),
        }
    )


def _remap_foreign_key(
    df: DataFrame, parent_keys_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Remap a foreign key to its surviving key, and set ``is_orphan`` on rows with no parent.

    A key that is never merged is left untouched, so counting the rows needs no extra shuffle.
    """
    joined_df = df.join(
        parent_keys_df.withColumn("parent", F.col(foreign_key)), foreign_key, "left"
    )
    if "survivor" in parent_keys_df.columns:
        joined_df = joined_df.withColumn(
            foreign_key, F.coalesce("survivor", foreign_key)
        )
    flagged_df = joined_df.withColumn(
        "is_orphan", F.expr("is_orphan OR parent IS NULL")
    )
    return flagged_df.select(*df.columns)


def _best_rank_per_duplicate_key(
    counts_df: DataFrame, key_columns: list[str], columns: list[str]
) -> DataFrame:
    """Return the ``best`` rank among the non-orphan rows of each duplicate key.

    Orphans and null keys are only excluded after the aggregation. Until then the plan matches that
    of ``counts_df``, so Spark scans and shuffles the table once for both.
    """
    best_rank = F.min(F.when(~F.col("is_orphan"), _completeness_rank(columns))).alias(
        "best"
    )
    key_summary_df = counts_df.groupBy(key_columns).agg(
        best_rank, F.sum("copies").alias("copies")
    )
    return key_summary_df.filter("copies > 1").select(
        *(f"best.{column}" for column in key_columns), "best"
    )


def _completeness_rank(columns: list[str]) -> Column:
    """Build a sort key that orders rows by fewest nulls, then by column values with nulls last."""
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in columns)
    return F.expr(
        f"struct({null_count_sql}, {', '.join(f'{c} IS NULL, {c}' for c in columns)})"
    )


def _with_dispositions(classified_df: DataFrame) -> DataFrame:
    """Set ``fate`` to kept or removed. A kept row with extra copies is emitted once as each."""
    dispositions_sql = """
        CASE WHEN reason IS NOT NULL THEN array('removed')
             WHEN copies > 1 THEN array('kept', 'removed')
             ELSE array('kept') END
    """
    is_removed = F.col("fate") == "removed"
    return classified_df.withColumn(
        "fate", F.explode(F.expr(dispositions_sql))
    ).withColumns(
        {
            "reason": F.when(is_removed, F.coalesce("reason", F.lit("duplicate"))),
            "copies": F.when(is_removed, F.expr("copies - int(reason IS NULL)")),
        }
    )


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let a task write both ``fate`` partitions at once. Spark sorts on reaching this limit."""
    applied_keys = apply_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
