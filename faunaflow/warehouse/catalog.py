"""Register the warehouse's three layers, their tables and the mart views in the Spark catalog."""

import re
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import row_total
from faunaflow.operators.joins import union_all
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import Table
from faunaflow.warehouse.marts import MARTS, Mart
from faunaflow.warehouse.tables import Warehouse

LAYERS = ("staging", "storage", "marts")


class Catalog:
    """The databases ``<namespace>_staging``, ``<namespace>_storage`` and ``<namespace>_marts``.

    All tables are external, so the DDL never modifies their files. Every statement is idempotent.
    """

    def __init__(self, folder: Folder, namespace: str):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} cannot begin a database name")
        self.spark = folder.spark
        self.folder = folder
        self.namespace = namespace

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace}_{layer}.{table}"

    def create_layers(self) -> None:
        for layer in LAYERS:
            location = _quote_literal((self.folder / layer).qualified)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace}_{layer} LOCATION {location}"
            )

    def register(self, layer: str, tables: Mapping[str, Table]) -> None:
        """Register tables in a layer and refresh their catalog entries on every commit."""
        for name, table in tables.items():
            table.on_commit = partial(self._define, self.name(layer, name), table)
            table.on_commit()

    def publish(
        self, warehouse: Warehouse, marts: Iterable[Mart] | None = None
    ) -> None:
        """Publish all tables and marts, or just the given marts and their tables.

        The views are not materialized, so each read reflects the current table contents.
        """
        views = MARTS if marts is None else tuple(marts)
        table_names = (
            warehouse.tables
            if marts is None
            else {t for mart in views for t in mart.tables}
        )
        self.create_layers()
        self.register("storage", {name: warehouse[name] for name in table_names})
        for mart in views:
            qualified_names = {name: self.name("storage", name) for name in mart.tables}
            query = mart.sql_for(self.spark).format(**qualified_names)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name('marts', mart.name)} AS {query}"
            )

    def read(self, mart: Mart) -> DataFrame:
        return self.spark.table(self.name("marts", mart.name))

    def item_totals(self) -> DataFrame:
        """Aggregate every mart view by item name into (view_name, item_name, rows, measure)."""
        return union_all(
            self.read(mart)
            .groupBy(
                F.lit(mart.name).alias("view_name"), F.col(mart.item).alias("item_name")
            )
            .agg(
                F.count("*").alias("rows"),
                F.coalesce(F.sum(row_total(mart.measures)), F.lit(0)).alias("measure"),
            )
            for mart in MARTS
        )

    def _define(self, name: str, table: Table) -> None:
        """Register one external table, or a view over up to two if the table has a base."""
        external_name = f"{name}_loaded" if table.base else name
        self._point(external_name, table, table.location.create())
        if table.base:
            sources = [external_name]
            if table.version == 0:
                sources.append(f"{name}_base")
                self._point(sources[-1], table, Folder(self.spark, table.base))
            query = " UNION ALL ".join(f"SELECT * FROM {source}" for source in sources)
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _point(self, name: str, table: Table, data_folder: Folder) -> None:
        location = _quote_literal(data_folder.qualified)
        if self.spark.catalog.tableExists(name):
            # This also refreshes the session's cached file listing.
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            columns = ", ".join(
                f"{f.name} {f.dataType.simpleString()}" for f in table.schema
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
            )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
