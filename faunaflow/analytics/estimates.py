"""Approximate reports from fixed-size sketches, which are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.functions.arrays import row_total
from faunaflow.schemas import STATS
from faunaflow.sources.records import parse_staged_creatures

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (1, 25, 50, 75, 90, 99)


def approx_creatures_per_move(links: DataFrame, moves: DataFrame) -> DataFrame:
    """Estimate the distinct creature count per move name, across all move ids with that name."""
    sketches = links.groupBy("move_id").agg(
        F.hll_sketch_agg("creature_id", HLL_LG_CONFIG_K).alias("sketch")
    )
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    return (
        moves.filter("move_name IS NOT NULL")
        .join(sketches, "move_id", "left")
        .groupBy("move_name")
        .agg(estimate.alias("creature_estimate"))
    )


def approx_popular_moves(links: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the moves that make up at least ``min_percent`` of all links.

    A heavy-hitter sketch with ``200 / min_percent`` counters has no false negatives. A second scan
    counts only its candidates, so the long tail of rare moves is never shuffled.
    """
    candidates = links.stat.freqItems(["move_id"], min_percent / 200).first()[0]
    candidate_id = F.when(F.col("move_id").isin(candidates), F.col("move_id"))
    return (
        links.groupBy(candidate_id.alias("move_id"))
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("links", F.sum("row_estimate").over(Window.partitionBy()))
        .filter("move_id IS NOT NULL")
        .filter(F.col("row_estimate") * 100 >= F.col("links") * min_percent)
        .drop("links")
    )


def approx_stat_quantiles(
    stats: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each stat and of their total in a single scan."""
    measures = [*STATS, "total"]
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = stats.withColumn("total", row_total(STATS)).agg(
        *(
            F.percentile_approx(name, fractions, PERCENTILE_ACCURACY).alias(name)
            for name in measures
        )
    )
    return (
        quantiles.unpivot([], measures, "stat_name", "stat_value")
        .withColumn("pct", F.lit(list(percentiles)).cast("array<bigint>"))
        .select("stat_name", F.inline(F.arrays_zip("pct", "stat_value")))
    )


def approx_staged_creatures(changes: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of staged creatures.

    The windows merge one sketch per calendar day, so no record is read twice.
    """
    daily = (
        parse_staged_creatures(changes, [])
        .groupBy(F.to_date("amnd_date").alias("load_day"))
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("creature_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    window = Window.orderBy(F.unix_date("load_day"))
    merged = F.hll_union_agg("sketch")
    return daily.select(
        "load_day",
        "record_count",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(merged.over(window.rangeBetween(-6, 0))).alias(
            "week_estimate"
        ),
        F.hll_sketch_estimate(merged.over(window)).alias("total_estimate"),
    )
