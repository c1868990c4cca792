"""Tests that the shuffle partition count scales with input size unless set by the user."""

import pytest

from faunaflow.session import (
    SHUFFLE_PARTITIONS_KEY,
    tune_for_narrow_rows,
    tune_shuffle_partitions,
)


@pytest.fixture
def scan(spark, tmp_path):
    """Return a Parquet-backed DataFrame in a new session with the shuffle partition count unset."""
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    session.range(1000).write.parquet(f"{tmp_path}/table")
    return session.read.parquet(f"{tmp_path}/table")


def partitions_after_tuning(df, *partition_bytes: int) -> int:
    return int(
        tune_shuffle_partitions(df, *partition_bytes).sparkSession.conf.get(
            SHUFFLE_PARTITIONS_KEY
        )
    )


def test_shuffle_partitions_scale_with_largest_input(scan, tmp_path):
    file_bytes = sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet"))
    assert partitions_after_tuning(scan) == 200
    assert partitions_after_tuning(scan, 2) == (file_bytes + 1) // 2
    assert partitions_after_tuning(scan, 1) == file_bytes
    assert partitions_after_tuning(scan, 2) == file_bytes


def test_user_configured_partition_count_is_preserved(scan):
    tune_shuffle_partitions(scan, 2)
    scan.sparkSession.conf.set(SHUFFLE_PARTITIONS_KEY, "7")
    assert partitions_after_tuning(scan, 1) == 7


def test_narrow_row_tuning_uses_only_sources_with_size_estimates(scan):
    session = scan.sparkSession
    session.conf.set("spark.sql.files.maxPartitionBytes", "1GB")
    tune_for_narrow_rows(
        session.createDataFrame([(1,)], "id long").crossJoin(session.range(2**30))
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "1024"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1GB"
