"""Test helpers for building DataFrames, comparing results and running reference SQL in DuckDB."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faunaflow.schemas import DATASET_SCHEMAS

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew handling.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


class Stopped(Exception):
    """Raised to simulate a job failing mid-run."""


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=DATASET_SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for a block: ``jobs`` run, ``rows`` read from files and rows ``shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.update(
        jobs=len(job_ids),
        rows=sum(attempt.inputRecords() for attempt in attempts),
        shuffled=sum(attempt.shuffleWriteRecords() for attempt in attempts),
    )


def plain(value: object) -> object:
    """Normalize a Spark or DuckDB value to nested tuples so rows are comparable across engines."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value


def sort_rows(rows: Iterable) -> list[tuple]:
    """Normalize and sort rows, excluding floating-point columns from the sort key."""
    return sorted(
        map(plain, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sort_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_equal(*pair)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for table_name in DATASET_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result_df, cursor.fetchall())


def _rows_equal(left: tuple, right: tuple) -> bool:
    return left == right or all(
        a == b or (type(a) is type(b) is float and math.isclose(a, b, rel_tol=1e-9))
        for a, b in zip(left, right, strict=True)
    )
