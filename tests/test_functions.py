"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from faunaflow.functions.arrays import (
    array_to_columns,
    row_total,
    format_id_set,
    versions_from_past,
)
from faunaflow.functions.json import (
    array_length,
    is_json,
    json_kind,
    parse_strict,
    pluck_present,
    cast_variant,
)
from faunaflow.functions.text import id_from_url, json_file_stem
from faunaflow.schemas import VARIANT_ARRAY, LONG, STRING, struct_of
from faunaflow.sources.records import record_fields
from tests.support import make_df, plain


def assert_maps(spark, expression, cases: dict) -> None:
    """Assert that an expression on the ``text`` column maps each key of ``cases`` to its value."""
    input_df = make_df(spark, [(text,) for text in cases], "text string")
    assert dict(plain(input_df.select("text", expression).collect())) == cases


def test_strict_parsing_requires_single_complete_json_value(spark):
    valid = ["[1]", " \n{} ", "null", '"a"', "0"]
    invalid = [
        None,
        "",
        " ",
        "404 Not Found",
        "[1] x",
        "[1][2]",
        "[1]]",
        "1,2",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, F.isnotnull(parse_strict("text")), cases)
    assert_maps(spark, is_json("text"), cases)
    assert_maps(spark, array_length("text"), dict.fromkeys(cases) | {"[1]": 1})


def test_cast_to_long_accepts_integers_and_digit_strings(spark):
    invalid = [
        "1.5",
        "1e2",
        "true",
        "null",
        '""',
        '"-3"',
        '" 5"',
        '"6\\n"',
        '"٣"',
        str(2**63),
        "[1]",
    ]
    cases = {
        "7": 7,
        "-7": -7,
        '"007"': 7,
        str(2**63 - 1): 2**63 - 1,
    } | dict.fromkeys(invalid)
    assert_maps(spark, cast_variant(parse_strict("text"), LONG), cases)


def test_cast_variant_nulls_only_mistyped_values(spark):
    schema = struct_of(name=STRING, tags=ArrayType(STRING))
    cases = {
        '{"name": 5, "tags": ["a", 1, null, ["b"], "\\u00e9"]}': (
            None,
            ("a", None, None, None, "é"),
        ),
        '{"Name": "x", "tags": "[]"}': (None, None),
        '["not an object"]': None,
    }
    assert_maps(spark, cast_variant(parse_strict("text"), schema), cases)


def test_cast_variant_rejects_unsupported_types(spark):
    with pytest.raises(TypeError):
        cast_variant("text", DoubleType())


def test_pluck_present_skips_missing_fields_and_keeps_nulls(spark):
    items = cast_variant(parse_strict("text"), VARIANT_ARRAY)
    cases = {
        '[{"n": 1}, {"n": null}, {}, 3, null, {"n": "4"}]': (1, None, 4),
        "[]": (),
        "{}": None,
    }
    assert_maps(spark, pluck_present(items, "$.n", LONG), cases)


def test_array_length(spark):
    assert_maps(
        spark, array_length("text"), {"[]": 0, "[null, {}]": 2, "{}": None, "[1": None}
    )


def test_json_kind(spark):
    kinds = ["null", "boolean", "number", "number", "string", "array", "object"]
    texts = ["null", "false", "1", "1.5", '"1"', '[{"a": 1}]', '{"a": [1]}']
    assert_maps(spark, json_kind(parse_strict("text")), dict(zip(texts, kinds)))


def test_id_from_url(spark):
    invalid_urls = [
        None,
        "h/x/1/",
        "h/subtype/1/",
        "h/type/1//",
        "h/type/1/\n",
        "h/type/" + "9" * 20,
    ]
    cases = {"h/type/12/": 12, "h/type/12": 12, "h/type/1/type/3/": 3} | dict.fromkeys(
        invalid_urls
    )
    assert_maps(spark, id_from_url("text", "type"), cases)


def test_json_file_stem(spark):
    cases = {
        "a/type.json": "type",
        "type.json": "type",
        "type.JSON": None,
        "type.json/": None,
    }
    assert_maps(spark, json_file_stem("text"), cases)


def test_version_keys_sort_numerically_and_non_numeric_keys_are_ignored(spark):
    text = json.dumps(
        {"types_by_generation": {"10": ["a"], "x": ["b"], "9": None, "0": []}}
    )
    records_df = spark.range(1).select(parse_strict(F.lit(text)).alias("record"))
    versions = records_df.select(record_fields(["types_by_generation"])).first()[0]
    assert plain(versions) == ((0, ()), (9, None), (10, ("a",)))


def test_short_arrays_produce_null_columns_and_null_total(spark):
    arrays_df = make_df(spark, [([11, 2, 3],), ([1],), (None,)], "items array<long>")
    expanded_df = arrays_df.select(
        *array_to_columns("items", ["a", "b"]), format_id_set("items")
    )
    totals_df = expanded_df.withColumn("total", row_total(["a", "b"]))
    assert plain(totals_df.collect()) == (
        (11, 2, "2+3+11", 13),
        (1, None, "1", None),
        (None,) * 4,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=5), min_size=10, max_size=30))
def test_past_types_become_valid_from_versions(spark, histories):
    rows = [
        (ends, [[f"past {n}"] for n in range(len(ends))])
        for ends in [[5, 5], [6, 2], *histories]
    ]
    versions = versions_from_past(F.col("ends"), F.col("past"), F.lit(["now"]))
    result_df = make_df(
        spark, rows, "ends array<long>, past array<array<string>>"
    ).select("*", versions)
    for ends, past_types, actual in plain(result_df.collect()):
        types_by_start = dict(
            zip([0, *(end + 1 for end in ends)], [*past_types, ("now",)])
        )
        assert list(actual) == sorted(types_by_start.items())
