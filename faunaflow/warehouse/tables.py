"""The storage layer: three dimensions, the creatures, their stats and two bridge tables."""

from collections.abc import Mapping
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import row_total
from faunaflow.operators.joins import union_all
from faunaflow.schemas import STATS, WAREHOUSE_SCHEMAS
from faunaflow.session import run_concurrently
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import BATCH_COLUMN, MAX_LOG_BATCHES, Table


class Warehouse:
    """The tables stored in ``folder``. ``base_paths`` maps tables to existing Parquet base data."""

    def __init__(self, folder: Folder, base_paths: Mapping[str, str] | None = None):
        self.folder = folder
        self.tables = {
            name: Table(folder / name, schema, (base_paths or {}).get(name))
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def append_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently, matching columns by name."""
        jobs = [
            partial(self.tables[name].append, df) for name, df in dfs_by_table.items()
        ]
        run_concurrently(self.folder.spark, jobs)

    def compact(self, max_batches: int = MAX_LOG_BATCHES) -> list[str]:
        """Compact tables with more than ``max_batches`` appended batches and return their names.

        Rows are sorted by ``creature_id``, or by the key column in dimension tables.
        """

        def compact_table(table: Table) -> bool:
            columns = table.schema.names
            sort_columns = ["creature_id"] if "creature_id" in columns else columns[:1]
            return table.compact(sort_columns, max_batches)

        jobs = [partial(compact_table, table) for table in self.tables.values()]
        return list(compress(self.tables, run_concurrently(self.folder.spark, jobs)))

    def row_counts(self) -> dict[str, int]:
        names_df = union_all(
            self.read(name).select(F.lit(name).alias("name")) for name in self.tables
        )
        return dict.fromkeys(self.tables, 0) | dict(
            names_df.groupBy("name").count().collect()
        )

    def last_batches(self) -> dict[str, int]:
        return {name: table.last_batch() for name, table in self.tables.items()}

    def batch_sizes(self) -> dict[tuple[str, int], int]:
        """Return the row count for each table and batch."""
        batches_df = union_all(
            table.read_numbered().select(F.lit(name).alias("name"), BATCH_COLUMN)
            for name, table in self.tables.items()
        )
        sizes = batches_df.groupBy("name", BATCH_COLUMN).count().collect()
        return {(name, batch_id): row_count for name, batch_id, row_count in sizes}

    def creature_overview(self) -> DataFrame:
        """Return each creature with its species, stat total, move count and history row count."""

        def count_rows_per_creature(table_name: str, count_column: str) -> DataFrame:
            return (
                self.read(table_name)
                .groupBy("creature_id")
                .agg(F.count("*").alias(count_column))
            )

        totals_df = self.read("stats").select(
            "creature_id", row_total(STATS).alias("total_stats")
        )
        return (
            self.read("creatures")
            .join(self.read("species"), "species_id")
            .drop("species_id")
            .join(totals_df, "creature_id", "left")
            .join(
                count_rows_per_creature("creature_moves", "move_count"),
                "creature_id",
                "left",
            )
            .join(
                count_rows_per_creature("type_history", "history_rows"),
                "creature_id",
                "left",
            )
            .fillna(0, ["move_count", "history_rows"])
        )
