"""Model prediction jobs. Each logs its evaluation metric on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from faunaflow.models import moves, stats, types
from faunaflow.sources.dataset import Dataset


def predict_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's type from its moves and stats."""
    tables = Dataset(spark, data_dir).stored(
        "creatures", "type_history", "stats", "creature_moves"
    )
    return types.predict_type(*tables).predictions


def predict_missing_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's speed from its other five stats."""
    return stats.predict_missing_speed(
        *Dataset(spark, data_dir).stored("stats")
    ).predictions


def stat_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six groups by their stats."""
    return stats.stat_archetypes(*Dataset(spark, data_dir).stored("stats"))


def recommend_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten moves per creature using collaborative filtering."""
    return moves.recommend_moves(
        *Dataset(spark, data_dir).stored("creature_moves")
    ).predictions
