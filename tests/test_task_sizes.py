"""Tests that jobs on narrow warehouse rows limit partition sizes, even in a caller-provided session."""

import pytest

from faunaflow.analytics.moves import move_centrality
from faunaflow.plans.analytics import queries as analytics
from faunaflow.plans.audits import queries as audits
from faunaflow.plans.warehouse import queries as warehouse
from faunaflow.sources.dataset import Dataset

JOBS = [
    warehouse.repair_warehouse,
    analytics.species_summary,
    audits.audit_foreign_keys,
    audits.audit_primary_keys,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_limits_scan_and_advisory_partition_sizes(spark, datasets, job):
    caller_session = spark.newSession()
    job(caller_session, datasets["empty"])
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for conf_key in (advisory_size_key, "spark.sql.files.maxPartitionBytes"):
        size_bytes = caller_session._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
            caller_session.conf.get(conf_key)
        )
        assert size_bytes <= 16 * 2**20


def test_move_centrality_uses_skew_join_for_hot_key(spark, tmp_path):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    creature_moves_df = caller_session.range(1_200_000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, id, 1) AS move_id", "xxhash64(id) AS creature_id"
    )
    creature_moves_df.write.parquet(f"{tmp_path}/stored_creature_moves.parquet")
    ranks_df = move_centrality(
        *Dataset(caller_session, str(tmp_path)).stored("creature_moves"), iterations=2
    )
    ranks_df.collect()
    assert "skew=true" in ranks_df._jdf.queryExecution().executedPlan().toString()
