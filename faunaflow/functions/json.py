"""Strict JSON parsing using Spark's variant type.

A typed ``from_json`` is both too lenient and too strict for dirty files: it coerces numbers to
strings and accepts trailing content, yet nulls an entire array if one element has the wrong type.
These functions validate each value independently and return null for a type mismatch.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from faunaflow.functions.text import digits_to_long

ROOT_PATH = "$"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Input smaller than this cannot contain a value that exceeds the variant size limit.
MAX_SAFE_PARSE_BYTES = 16 * 2**20


def parse_strict(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value, so ``404 Not Found`` would parse as a number. To
    detect trailing content, the text is wrapped in an array with its own hash as a sentinel. The
    sentinel is the second element only if nothing follows the first value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(wrapped, "array<variant>", STRICT_JSON_OPTIONS)
    return F.get(
        _null_unless(parsed, lambda pair: F.get(pair, 1).try_cast("long") == sentinel),
        0,
    )


def parse_array(text: Column | str) -> Column:
    """Parse the text as an array of variants, returning null unless it is exactly one JSON array.

    Uses the same sentinel check as ``parse_strict``. Each element becomes a separate variant, so
    Spark's variant size limit applies per record rather than per file.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    parsed = F.from_json(wrapped, "array<array<variant>>", STRICT_JSON_OPTIONS)
    return F.get(
        _null_unless(
            parsed, lambda pair: F.get(F.get(pair, 1), 0).try_cast("long") == sentinel
        ),
        0,
    )


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON value.

    The common case, an array of objects, is validated without materializing its values.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',[{"_seal":'), sentinel, F.lit("}]]"))
    parsed = F.from_json(
        wrapped, "array<array<struct<_seal: long>>>", STRICT_JSON_OPTIONS
    )
    has_sentinel = F.get(F.get(parsed, 1), 0)["_seal"].eqNullSafe(sentinel)
    is_record_array = F.regexp_like(text, F.lit(r"\A\s*\[")) & has_sentinel
    return is_record_array | F.isnotnull(parse_strict(text))


def check_record_size(text_col: str, filename_col: str) -> Column:
    """Return the text, or raise an error naming the file if a record is too large for Spark.

    Otherwise the file would be treated as invalid JSON and its records silently dropped.
    """
    is_large = F.octet_length(text_col) >= MAX_SAFE_PARSE_BYTES
    is_unreadable = (
        is_large
        & F.isnull(parse_array(text_col))
        & F.isnotnull(F.json_array_length(text_col))
    )
    error = F.raise_error(
        F.format_string("%s holds a record that is too large to read", filename_col)
    )
    return F.when(is_unreadable & is_json(text_col), error).otherwise(F.col(text_col))


def raw_array_elements(array_text: Column | str) -> Column:
    """Split a valid JSON array into the original text of each element.

    Spark can only return reserialized elements, which rounds numbers, so Python's decoder is used
    to find the element boundaries.
    """

    def split_array(text: str) -> list[str]:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        separator = re.compile(r"[\s,]*")
        elements = []
        start = separator.match(text, text.index("[") + 1).end()
        while text[start] != "]":
            _, end = decoder.raw_decode(text, start)
            elements.append(text[start:end])
            start = separator.match(text, end).end()
        return elements

    @F.arrow_udf("array<string>")
    def split_arrays(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_array(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    return split_arrays(F.make_valid_utf8(array_text))


def get_field(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``. A missing field is SQL null; an explicit JSON null is not."""
    return F.try_variant_get(value, path, "variant")


def get_array_elements(value: Column | str, path: str = ROOT_PATH) -> Column:
    """Return the JSON array at ``path`` as an array of variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def is_object(value: Column | str, path: str = ROOT_PATH) -> Column:
    """Check whether the value at ``path`` is a JSON object, without decoding its fields."""
    return F.isnotnull(F.try_variant_get(value, path, "struct<>"))


def array_length(text: Column | str) -> Column:
    """Return the length of the root array, or null if the text is not a valid JSON array."""
    return F.array_size(parse_array(text))


def json_kind(value: Column | str) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(spark_type.isin("boolean", "string", "array", "object"), spark_type)
        .when(spark_type == "void", "null")
        .otherwise("number")
    )


def cast_variant(
    value: Column | str, schema: DataType, path: str = ROOT_PATH
) -> Column:
    """Cast the variant at ``path`` to ``schema``.

    Missing values and type mismatches become null at any depth, without affecting sibling values.
    Digit strings are accepted as integers; fractional numbers and booleans are not.
    """
    match schema:
        case StringType():
            return F.when(
                _has_type(value, path, "STRING"),
                F.try_variant_get(value, path, "string"),
            )
        case LongType():
            number = F.try_variant_get(value, path, "long")
            quoted_number = digits_to_long(cast_variant(value, StringType(), path))
            return F.when(_has_type(value, path, "BIGINT"), number).otherwise(
                quoted_number
            )
        case ArrayType(elementType=VariantType()):
            return get_array_elements(value, path)
        case ArrayType(elementType=inner_type):
            elementwise_cast = F.transform(
                get_array_elements(value, path), lambda x: cast_variant(x, inner_type)
            )
            if inner_type not in (StringType(), LongType()):
                return elementwise_cast
            # Fast path: most arrays contain only nulls and the expected type, so cast directly.
            spark_type = schema.simpleString().upper()
            direct_cast = F.try_variant_get(value, path, spark_type)
            return F.when(_has_type(value, path, spark_type), direct_cast).otherwise(
                elementwise_cast
            )
        case MapType(valueType=inner_type):
            variant_map = F.try_variant_get(value, path, "map<string,variant>")
            return F.transform_values(
                variant_map, lambda _, x: cast_variant(x, inner_type)
            )
        case StructType():
            fields = [
                cast_variant(value, f.dataType, f"{path}.{f.name}").alias(f.name)
                for f in schema
            ]
            return F.when(is_object(value, path), F.struct(*fields))
    raise TypeError(f"cannot read JSON as {schema.simpleString()}")


def pluck_present(items: Column, path: str, schema: DataType) -> Column:
    """Extract ``path`` from each variant that has it, preserving order, duplicates and nulls."""
    present = F.filter(items, lambda item: F.isnotnull(get_field(item, path)))
    return F.transform(present, lambda item: cast_variant(item, schema, path))


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if ``predicate`` holds, else null. Unlike ``when``, evaluates it once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def _has_type(value: Column | str, path: str, spark_type: str) -> Column:
    return (
        F.schema_of_variant(value if path == ROOT_PATH else get_field(value, path))
        == spark_type
    )
