"""Train/test split and evaluation result shared by the models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout metric. ``measure`` is None if the holdout is empty."""

    predictions: DataFrame
    measure: float | None


def assign_split(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled creatures to ``train`` or ``test`` deterministically by ID."""
    is_test = F.col("creature_id") % TEST_SPLIT_MODULUS == 0
    return F.when(~has_label, unlabelled_split).when(is_test, "test").otherwise("train")
