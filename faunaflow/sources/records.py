"""Schema-on-read access to the records inside landed files and staged changes."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import versions_from_map
from faunaflow.functions.json import cast_variant, check_record_size
from faunaflow.operators.flatten import flatten_root
from faunaflow.schemas import RECORD_SCHEMA
from faunaflow.sources.landing import route_files

CREATURE_FIELDS = ("id", "name", "species", "stats", "moves", "types_by_generation")
# Sort keys that order saved and staged records, respectively, from earliest to latest.
FILE_ORDER = ("file_path", "pos")
FEED_ORDER = ("change_id", "filename", "pos")


def record_fields(names: Iterable[str]) -> list[Column]:
    """Extract typed fields from the ``record`` variant. The type map becomes ordered versions."""
    return [_record_field(name).alias(name) for name in dict.fromkeys(names)]


def filter_inserts(changes: DataFrame, resource: str | None = None) -> DataFrame:
    """Keep only INSERT changes. Purging a staged file does not delete warehouse rows."""
    inserts = changes.filter("change_action = 'INSERT'")
    return inserts.filter(F.col("resource") == resource) if resource else inserts


def parse_staged_records(
    changes: DataFrame, resource: str | None, fields: Iterable[str]
) -> DataFrame:
    """Return one row per inserted record, with the change columns, ``pos`` and ``fields``."""
    return explode_json_records(filter_inserts(changes, resource), "json_data", fields)


def parse_staged_creatures(changes: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return staged creature records that have an integer ``id``, renamed to ``creature_id``."""
    records = parse_staged_records(changes, "creature", ["id", *fields])
    return records.filter("id IS NOT NULL").withColumnRenamed("id", "creature_id")


def parse_saved_records(
    files: DataFrame, resource: str, fields: Iterable[str]
) -> DataFrame:
    """Parse a resource's files into one row per record: ``file_path``, ``pos`` and ``fields``."""
    content = check_record_size("content", "file_path").alias("content")
    resource_files = route_files(files, [resource]).select("file_path", content)
    return explode_json_records(resource_files, "content", fields)


def explode_json_records(
    files: DataFrame, json_col: str, fields: Iterable[str]
) -> DataFrame:
    """Explode a JSON array column into ``pos`` and the requested fields of each element."""
    return (
        flatten_root(files, json_col).select("*", *record_fields(fields)).drop("record")
    )


@cache
def _record_field(name: str) -> Column:
    value = cast_variant("record", RECORD_SCHEMA[name].dataType, f"$.{name}")
    return versions_from_map(value) if name == "types_by_generation" else value
