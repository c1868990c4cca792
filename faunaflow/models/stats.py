"""MLlib regression and clustering models for the six creature stats."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.models.evaluation import EvaluationResult, assign_split
from faunaflow.schemas import STATS
from faunaflow.storage.scratch import materialize

log = logging.getLogger(__name__)

OTHER_STATS = [stat for stat in STATS if stat != "speed"]


def predict_missing_speed(stats: DataFrame) -> EvaluationResult:
    """Predict speed from the other five stats and report mean absolute error on the test set."""
    valid_df = _drop_conflicting_stats(stats).dropna(subset=OTHER_STATS)
    df = materialize(
        valid_df.withColumn("role", assign_split(F.isnotnull("speed"), "missing"))
    )
    features_df = _assemble_features(df, OTHER_STATS)
    train_df = features_df.filter("role = 'train'")
    if train_df.isEmpty():
        predictions = df.withColumn("predicted_speed", F.lit(None).cast("double"))
    else:
        # A small L2 penalty keeps the equations solvable when stats are collinear.
        regression = LinearRegression(
            labelCol="speed", predictionCol="predicted_speed", regParam=1e-6
        )
        predictions = regression.fit(train_df).transform(features_df)
    test_df = predictions.filter("role = 'test'")
    mae = test_df.selectExpr("avg(abs(predicted_speed - speed))").first()[0]
    log.info("mean absolute error of the predicted speed on test rows: %s", mae)
    return EvaluationResult(
        predictions.select("creature_id", "role", "speed", "predicted_speed"), mae
    )


def stat_archetypes(stats: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster creatures by stats with k-means and compute each one's distance to its centroid."""
    features_df = _assemble_features(
        materialize(_drop_conflicting_stats(stats.dropna())), STATS
    )
    if features_df.isEmpty():
        clustered = features_df.withColumn("archetype", F.lit(0))
    else:
        k_means = KMeans(
            k=k, seed=seed, tol=0.25, maxIter=50, predictionCol="archetype"
        )
        clustered = k_means.fit(features_df).transform(features_df)
    centroids = clustered.groupBy("archetype").agg(
        *(F.avg(stat).alias(f"mean_{stat}") for stat in STATS)
    )
    squared_distance = " + ".join(f"pow({stat} - mean_{stat}, 2)" for stat in STATS)
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "archetype").selectExpr(
        "creature_id",
        "bigint(archetype) AS archetype",
        f"sqrt({squared_distance}) AS distance",
    )


def _drop_conflicting_stats(stats: DataFrame) -> DataFrame:
    """Deduplicate to one row per creature, dropping creatures with conflicting rows."""
    is_consistent = " AND ".join(
        f"min({stat}) <=> max({stat}) AND count({stat}) IN (0, count(*))"
        for stat in STATS
    )
    deduplicated = stats.groupBy("creature_id").agg(
        *(F.min(stat).alias(stat) for stat in STATS),
        F.expr(is_consistent).alias("agree"),
    )
    return deduplicated.filter("agree").drop("agree")


def _assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)
