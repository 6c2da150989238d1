"""Count parcels per class and validate that each class has enough training examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwatch.operators.metrics import class_balance


class InsufficientExamplesError(ValueError):
    """Raised when a class has too few examples to train on."""


@dataclass(frozen=True)
class ClassBalance:
    positives: int
    negatives: int

    @property
    def positive_weight(self) -> float:
        """The positive-class weight that gives both classes the same total weight."""
        return self.negatives / self.positives


def check_class_balance(
    labelled_df: DataFrame, label_col: str = "label", min_count: int = 1
) -> ClassBalance:
    """Return the class counts, raising ``InsufficientExamplesError`` if either is below ``min_count``."""
    counts = class_balance(labelled_df, label_col).first()
    if min(counts.positive_count, counts.negative_count) < min_count:
        raise InsufficientExamplesError(
            f"Training needs at least {min_count} demolished and {min_count} standing parcels, but there "
            f"are {counts.positive_count} demolished and {counts.negative_count} standing."
        )
    return ClassBalance(counts.positive_count, counts.negative_count)
