"""Tests for reading a snapshot split across many files. The malformed inputs are synthetic."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faunaflow.functions.json import get_array_elements, parse_strict, cast_variant
from faunaflow.plans.ingestion.queries import read_snapshot
from faunaflow.schemas import LONG, STRING
from faunaflow.sources.landing import (
    SMALL_FILE_BYTES,
    coalesce_small_files,
    scan_folder,
)
from tests.catalogues import START_TIME, write_dataset
from tests.support import assert_rows_equal, get_final_plan, make_df


def test_small_files_are_coalesced_without_losing_records(spark, tmp_path):
    contents = [json.dumps([{"id": n}] * 2) for n in range(200)] + [
        None,
        "",
        "[",
        "{}",
        "[null]",
    ]
    files = [
        (f"{n}/creature.json", START_TIME, content)
        for n, content in enumerate(contents)
    ]
    records_df = read_snapshot(spark, write_dataset(tmp_path, {"landed_files": files}))
    expected = [(f"{n}/creature.json", pos, n) for n in range(200) for pos in (0, 1)]
    assert_rows_equal(
        records_df.select("file_path", "pos", "id"),
        [*expected, (files[-1][0], 0, None)],
    )
    assert records_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_large_files_do_not_share_partitions_with_small_files(folder, tmp_path):
    sizes = [1] * 100 + [SMALL_FILE_BYTES] + [SMALL_FILE_BYTES + 1] * 4
    for n, size in enumerate(sizes):
        (tmp_path / f"{n}.json").write_text(" " * size)
    coalesced_df = coalesce_small_files(scan_folder(folder))
    assignments = coalesced_df.select(
        F.length("content"), F.spark_partition_id()
    ).collect()
    assert sorted(size for size, _ in assignments) == sizes
    large_file_partitions = {
        partition for size, partition in assignments if size > SMALL_FILE_BYTES
    }
    assert len(large_file_partitions) > 1
    assert large_file_partitions.isdisjoint(
        partition for size, partition in assignments if size <= SMALL_FILE_BYTES
    )


def test_array_cast_matches_elementwise_cast(spark):
    values = [
        "1",
        "-7",
        str(2**63),
        "1.0",
        "1e2",
        "true",
        "null",
        '"a"',
        '"05"',
        "[1]",
        '{"a":1}',
    ]
    json_arrays = [
        f"[{a},{b},{c}]" for a in values for b in values for c in (a, "null")
    ]
    df = make_df(
        spark, [(text,) for text in [*json_arrays, *values, "[]", None]], "text string"
    )
    variant_col = parse_strict("text")
    for element_type in (LONG, STRING):
        elementwise_col = F.transform(
            get_array_elements(variant_col),
            lambda element: cast_variant(element, element_type),
        )
        comparison_df = df.select(
            cast_variant(variant_col, ArrayType(element_type)), elementwise_col
        )
        assert all(
            array_cast == elementwise_cast
            for array_cast, elementwise_cast in comparison_df.collect()
        )
    arrays_df = spark.range(1).select(
        parse_strict(F.format_string("[%d]", "id")).alias("list")
    )
    assert "ARRAY<BIGINT>" in get_final_plan(
        arrays_df.select(cast_variant("list", ArrayType(LONG)))
    )
