"""Validate source documents and normalize them into records for landing.

All transformations run row by row in the JVM and require no shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import versions_from_past
from faunaflow.functions.json import parse_strict, pluck_present, cast_variant
from faunaflow.functions.text import id_from_url
from faunaflow.ingest.quarantine import EntryQuarantine
from faunaflow.operators.flatten import compute_once
from faunaflow.schemas import DOCUMENT_RESOURCES, DOCUMENT_SCHEMAS, LONG, STRING
from faunaflow.sources.catalogue import UNAVAILABLE
from faunaflow.storage.scratch import materialize

NO_DOCUMENT = "no_document"

# Required fields per resource, in validation order. Only the first missing field is reported.
REQUIRED_FIELDS = {
    "creature": (
        "id",
        "name",
        "types",
        "stats",
        "moves",
        "species",
        "past_types",
        "species.name",
    ),
    "generation": ("id", "creature_species"),
}


def inspect_documents(
    fetched_df: DataFrame, resources: Sequence[str] = DOCUMENT_RESOURCES
) -> DataFrame:
    """Parse and validate rows that have ``resource``, ``found``, ``unavailable`` and ``body``.

    Adds the typed document in a column named after its resource, plus the rejection ``reason``
    and ``field``. Valid documents have a null ``reason``.
    """
    parsed_df = compute_once(fetched_df, document=parse_strict("body"))
    is_resource = {resource: F.col("resource") == resource for resource in resources}
    typed_df = compute_once(
        parsed_df,
        **{name: F.when(is_resource[name], _typed(name)) for name in is_resource},
    )
    error = F.when(~F.col("found"), _error_struct(NO_DOCUMENT))
    error = error.when(F.col("unavailable"), _error_struct(UNAVAILABLE))
    for resource in resources:
        error = error.when(is_resource[resource], _validation_error(resource))
    return typed_df.withColumn("fault", error).select(
        *fetched_df.columns, *resources, "fault.*"
    )


def inspect_type_entries(entries_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to type entries whose URL contains no ID."""
    return entries_df.withColumn(
        "reason", F.when(F.isnull(id_from_url("url", "type")), "no_id")
    )


def record_columns(resource: str) -> dict[str, Column]:
    """Return the expressions that build a resource's landed record from an inspected row."""
    if resource == "type":
        return {"id": id_from_url("url", "type"), "name": F.col("name")}
    if resource == "generation":
        return {
            "id": F.col("generation.id"),
            "creature_species": F.col("generation.creature_species.name"),
        }
    past_types = F.col("creature.past_types")
    return {
        "id": F.col("creature.id"),
        "name": F.col("creature.name"),
        "species": F.col("creature.species.name"),
        "stats": pluck_present(F.col("creature.stats"), "$.base_stat", LONG),
        "moves": pluck_present(F.col("creature.moves"), "$.move.name", STRING),
        "types_by_generation": versions_from_past(
            past_generations(past_types),
            F.transform(past_types, lambda entry: _type_names(entry["types"])),
            _type_names(F.col("creature.types")),
        ),
    }


@cache
def record_json(resource: str) -> Column:
    """Serialize the landed record to JSON, with type versions as an object keyed by generation."""
    columns = record_columns(resource)
    if "types_by_generation" in columns:
        columns["types_by_generation"] = F.map_from_entries(
            columns["types_by_generation"]
        )
    return F.to_json(F.struct(*_alias_columns(columns)), {"ignoreNullFields": "false"})


def past_generations(past_types: Column) -> Column:
    """Return the last generation of each past type entry, preserving input order."""
    return F.transform(
        past_types, lambda entry: id_from_url(entry["generation"]["url"], "generation")
    )


def filter_complete_documents(documents_df: DataFrame, resource: str) -> DataFrame:
    """Inspect rows of (url, body) and return the resource's valid documents."""
    return _inspect_by_url(documents_df, resource).filter("reason IS NULL")


def normalize_documents(
    documents_df: DataFrame, resource: str, quarantine: EntryQuarantine
) -> DataFrame:
    """Return the URL and normalized record of each valid document, and quarantine the rest."""
    columns = record_columns(resource)
    inspected_df = materialize(
        _inspect_by_url(documents_df, resource).select(
            "resource",
            "url",
            "reason",
            "field",
            rejected_body(),
            *_alias_columns(columns),
        )
    )
    quarantine.admit(inspected_df)
    return inspected_df.filter("reason IS NULL").select("url", *columns)


def normalize_types(listing_df: DataFrame, quarantine: EntryQuarantine) -> DataFrame:
    """Build type records directly from the listing, and quarantine entries without an ID."""
    inspected_df = inspect_type_entries(listing_df.filter("resource = 'type'"))
    quarantine.admit(inspected_df)
    return inspected_df.filter("reason IS NULL").select(
        "entry_no", *_alias_columns(record_columns("type"))
    )


def rejected_body() -> Column:
    """Return ``body`` for rejected rows and null for accepted rows, which no longer need it."""
    return F.when(F.isnotnull("reason"), F.col("body")).alias("body")


def _inspect_by_url(documents_df: DataFrame, resource: str) -> DataFrame:
    resource_df = documents_df.filter(F.col("url").contains(f"/{resource}/"))
    fetch_columns = {
        "resource": F.lit(resource),
        "found": F.lit(True),
        "unavailable": F.lit(False),
    }
    return inspect_documents(resource_df.withColumns(fetch_columns), [resource])


@cache
def _typed(resource: str) -> Column:
    return cast_variant("document", DOCUMENT_SCHEMAS[resource])


@cache
def _validation_error(resource: str) -> Column:
    error = F.when(F.isnull(resource), _error_struct("not_json"))
    for field in REQUIRED_FIELDS[resource]:
        error = error.when(
            F.isnull(f"{resource}.{field}"), _error_struct("missing_field", field)
        )
    if resource == "generation":
        has_null_name = F.exists("generation.creature_species.name", F.isnull)
        return error.when(
            has_null_name, _error_struct("bad_element", "creature_species")
        )
    past_types = F.col("creature.past_types")
    is_malformed = F.exists(past_types["types"], F.isnull) | F.exists(
        past_generations(past_types), F.isnull
    )
    return error.when(is_malformed, _error_struct("bad_element", "past_types"))


def _error_struct(reason: str, field: str | None = None) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(field).alias("field"))


def _type_names(types: Column) -> Column:
    return pluck_present(types, "$.type.name", STRING)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
