"""Predict a creature's type from its moves and stats."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.analytics.types import creature_types
from faunaflow.models.evaluation import EvaluationResult, assign_split
from faunaflow.models.votes import collect_features_by_creature, predict_labels
from faunaflow.schemas import STATS
from faunaflow.session import tune_for_narrow_rows
from faunaflow.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)


def predict_type(
    creatures: DataFrame, history: DataFrame, stats: DataFrame, links: DataFrame
) -> EvaluationResult:
    """Predict a type for every creature and report accuracy on the test set."""
    tune_for_narrow_rows(creatures, history, stats, links)
    predictions = _build_predictions(creatures, history, _features(stats, links))
    is_correct = F.array_contains("type_ids", F.col("predicted_type_id")).cast("int")
    accuracy = predictions.filter("role = 'test'").agg(F.avg(is_correct)).first()[0]
    log.info("share of test creatures whose predicted type is right: %s", accuracy)
    return EvaluationResult(
        predictions.select("creature_id", "role", "predicted_type_id"), accuracy
    )


@materialized
def _build_predictions(
    creatures: DataFrame, history: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each creature's split (``role``), actual ``type_ids`` and predicted type.

    Creatures with no prediction fall back to the most frequent type in the training set.
    """
    creature_ids = creatures.select("creature_id").distinct()
    split_df = creature_ids.join(creature_types(history), "creature_id", "left").select(
        "creature_id",
        "type_ids",
        assign_split(F.isnotnull("type_ids"), "unlabelled").alias("role"),
    )
    dataset = materialize(
        split_df.join(collect_features_by_creature(features), "creature_id", "left")
    )
    labelled = dataset.withColumn(
        "labels", F.expr("if(role = 'train', type_ids, NULL)")
    )
    counts = (
        labelled.select(F.explode("labels").alias("type_id")).groupBy("type_id").count()
    )
    most_frequent_type = counts.agg(
        F.max(F.struct("count", "type_id"))["type_id"]
    ).scalar()
    prediction = F.coalesce("label", most_frequent_type).alias("predicted_type_id")
    return predict_labels(labelled).select(
        "creature_id", "type_ids", "role", prediction
    )


def _features(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Hash moves and stat profiles (which stats are highest and lowest) into 64-bit features."""
    values = F.array(*STATS)
    argmax, argmin = (
        F.array_position(values, fn(values)) for fn in (F.array_max, F.array_min)
    )
    profile = (argmax * len(STATS) + argmin).alias("value")
    profiles = stats.select("creature_id", F.lit(False).alias("is_move"), profile)
    moves = links.selectExpr("creature_id", "true AS is_move", "move_id AS value")
    features = moves.unionByName(profiles).dropna()
    return features.select(
        "creature_id", F.xxhash64("is_move", "value").alias("feature")
    )
