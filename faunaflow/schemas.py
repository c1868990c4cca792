"""Names and declared schemas of every layer, from source documents to warehouse tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
# Elements stay variants so that a missing JSON field can be distinguished from a null one.
VARIANT_ARRAY = ArrayType(VariantType())


def struct_of(*parents: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parents`` followed by the given nullable ``fields``."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RESOURCES = ("creature", "generation", "type")
# Types are fully described by their listing entry; other resources have one document per entry.
DOCUMENT_RESOURCES = ("creature", "generation")

# The six stats, in the order they appear in a record.
STATS = ("hp", "attack", "defense", "special_attack", "special_defense", "speed")


def validate_resources(resources: Iterable[str]) -> tuple[str, ...]:
    """Return deduplicated resource names, raising ``ValueError`` if empty or any is unknown."""
    names = tuple(dict.fromkeys(resources))
    if not names or not set(names) <= set(RESOURCES):
        raise ValueError(f"expected some of the resources {RESOURCES}, got {names}")
    return names


# Source API response schemas.
LISTING_PAGE_SCHEMA = struct_of(
    count=LONG, results=ArrayType(struct_of(name=STRING, url=STRING))
)
DOCUMENT_SCHEMAS = {
    "creature": struct_of(
        id=LONG,
        name=STRING,
        species=struct_of(name=STRING),
        stats=VARIANT_ARRAY,
        moves=VARIANT_ARRAY,
        types=VARIANT_ARRAY,
        past_types=ArrayType(
            struct_of(generation=struct_of(url=STRING), types=VARIANT_ARRAY)
        ),
    ),
    "generation": struct_of(
        id=LONG, creature_species=ArrayType(struct_of(name=STRING))
    ),
}

# Fields of a landed record. A creature has the first six, a type has id and name, and a
# generation has id and creature_species.
RECORD_SCHEMA = struct_of(
    id=LONG,
    name=STRING,
    species=STRING,
    stats=ArrayType(LONG),
    moves=ArrayType(STRING),
    types_by_generation=MapType(STRING, ArrayType(STRING)),
    creature_species=ArrayType(STRING),
)

# Versions start at 1 for each path. The content hash detects changes since the previous version.
STAGED_FILE_SCHEMA = struct_of(
    json_data=STRING,
    filename=STRING,
    amnd_user=STRING,
    amnd_date=TIMESTAMP,
    version=LONG,
    content_hash=LONG,
)
CHANGE_SCHEMA = struct_of(
    change_id=LONG,
    resource=STRING,
    json_data=STRING,
    filename=STRING,
    amnd_user=STRING,
    amnd_date=TIMESTAMP_NTZ,
    change_action=STRING,
)

WAREHOUSE_SCHEMAS = {
    "species": struct_of(species_id=LONG, species_name=STRING, first_generation=LONG),
    "types": struct_of(type_id=LONG, type_name=STRING),
    "moves": struct_of(move_id=LONG, move_name=STRING),
    "stats": struct_of(creature_id=LONG, **dict.fromkeys(STATS, LONG)),
    "creatures": struct_of(creature_id=LONG, creature_name=STRING, species_id=LONG),
    "creature_moves": struct_of(move_id=LONG, creature_id=LONG),
    "type_history": struct_of(type_id=LONG, creature_id=LONG, first_generation=LONG),
}

# Parquet tables in a dataset folder, which contains an export of every layer.
DATASET_SCHEMAS = {
    "api_listing": struct_of(entry_no=LONG, resource=STRING, name=STRING, url=STRING),
    "api_documents": struct_of(url=STRING, body=STRING),
    "landed_files": struct_of(
        file_path=STRING, landed_at=TIMESTAMP_NTZ, content=STRING
    ),
    "staged_changes": CHANGE_SCHEMA,
    **{f"stored_{name}": schema for name, schema in WAREHOUSE_SCHEMAS.items()},
}
