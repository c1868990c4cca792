"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from faunaflow.ingest.normalize import filter_complete_documents
from faunaflow.operators.joins import join_summary, lookup_key, anti_join_table
from faunaflow.operators.skyline import skyline
from faunaflow.operators.versions import latest_version
from faunaflow.plans.analytics.queries import top_creatures_per_type
from faunaflow.plans.ingestion.queries import flatten_staged_records
from faunaflow.plans.warehouse.queries import current_types, mart_count_by_move
from faunaflow.schemas import WAREHOUSE_SCHEMAS
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.records import parse_staged_records
from faunaflow.warehouse.cursor import Cursor
from faunaflow.warehouse.loader import Loader
from faunaflow.warehouse.marts import TOTAL_STATS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    configured,
    get_final_plan,
    make_df,
    measured,
)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: join_summary(df, df.groupBy("key").count(), "key"),
        lambda df: lookup_key(df, df.groupBy("key").count(), "key", broadcast_bytes=0),
        lambda df: latest_version(df.withColumn("v", F.col("key") % 2), "key", "v"),
    ],
    ids=["lookup", "lookup_key", "latest_version"],
)
def test_operator_uses_skew_join_when_broadcast_is_disabled(spark, hot_rows, operator):
    with configured(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_final_plan(operator(hot_rows))


def test_job_uses_skew_join_in_caller_provided_session(spark, hot_rows, tmp_path):
    history_df = hot_rows.selectExpr(
        "x AS type_id", "key AS creature_id", "1L AS first_generation"
    )
    history_df.write.parquet(f"{tmp_path}/stored_type_history.parquet")
    caller_session = spark.newSession()
    with configured(caller_session, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_final_plan(
            current_types(caller_session, str(tmp_path))
        )


def test_total_stats_spreads_many_to_many_join_key_across_tasks(spark, many_slices):
    creatures = [(1, "same", 1)] * 1500 + [(1, f"alias {n}", 1) for n in range(500)]
    creatures += [(2, None, 1)] * 1200 + [(3, "plain", 1)]
    stats = (
        [(1, *[1] * 6)] * 999
        + [(1, *[None] * 6), (3, *[2] * 6)]
        + [(4, *[3] * 6)] * 1200
    )
    tables = {"creatures": creatures, "stats": stats}
    totals_df = TOTAL_STATS.over(
        {
            name: make_df(spark, rows, WAREHOUSE_SCHEMAS[name])
            for name, rows in tables.items()
        }
    )
    task_col = F.spark_partition_id().alias("task")
    kind_col = F.expr("left(creature_name, 5) AS kind")
    with_task_df = totals_df.select(task_col, kind_col, "total_stats")
    counts_df = spark.createDataFrame(
        with_task_df.groupBy(with_task_df.columns).count().toArrow()
    )
    expected = [("same", 6, 1500 * 999), ("same", None, 1500), ("alias", 6, 500 * 999)]
    expected += [("alias", None, 500), (None, None, 1200), ("plain", 12, 1)]
    assert_rows_equal(counts_df.groupBy("kind", "total_stats").sum("count"), expected)
    assert (
        max(
            row_count
            for _, row_count in counts_df.groupBy("task").sum("count").collect()
        )
        < 500_000
    )


def test_skyline_job_count_is_independent_of_frontier_size(spark):
    job_counts = []
    for size in (2_000, 20_000):
        with measured(spark) as metrics, configured(spark, LARGE_DATA_SETTINGS):
            points_df = spark.range(size).selectExpr("id AS a", "-id AS b")
            assert skyline(points_df, ["a", "b"], block_points=1500).count() == size
        job_counts.append(metrics["jobs"])
    assert job_counts[0] == job_counts[1]


def test_small_anti_join_prefilters_table_with_broadcast_semi_join(spark, hot_rows):
    plan = get_final_plan(
        anti_join_table(spark.range(3).toDF("key"), hot_rows, ["key"])
    )
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


def test_document_is_parsed_once_when_validating_multiple_fields(spark, datasets):
    documents_df = Dataset(spark, datasets["small"]).read("api_documents")
    plan = get_final_plan(
        filter_complete_documents(documents_df, "creature").select("url")
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_raw_json_is_not_copied_to_exploded_records(spark, datasets, lake):
    changes_df = Dataset(spark, datasets["small"]).read("staged_changes")
    for records_df in (
        Loader(lake.warehouse).parse(changes_df),
        parse_staged_records(changes_df, None, ["id"]),
    ):
        (passthrough_cols,) = re.findall(
            r"Generate posexplode\(.*\), \[(.*?)\], false", get_final_plan(records_df)
        )
        assert (
            "filename" in passthrough_cols
            and "json_data" not in passthrough_cols
            and "items" not in passthrough_cols
        )


def test_action_and_cursor_filters_are_pushed_down(spark, datasets, folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        records_df = flatten_staged_records(spark, datasets["small"])
        assert "EqualTo(change_action,INSERT)" in get_final_plan(records_df)
        cursor = Cursor(folder)
        cursor.advance({"type": 17})
        pending_df = cursor.pending(
            Dataset(spark, datasets["small"]).read("staged_changes")
        )
        assert "GreaterThan(change_id,17)" in get_final_plan(pending_df)


def test_count_by_move_prunes_unused_columns(spark, datasets):
    plan = get_final_plan(mart_count_by_move(spark, datasets["small"]))
    assert "ReadSchema: struct<move_id:bigint>" in plan and "creature_id" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, datasets):
    plan = get_final_plan(top_creatures_per_type(spark, datasets["small"]))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
