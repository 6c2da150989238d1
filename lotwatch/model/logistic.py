"""A class-balanced logistic regression, used as a baseline for the boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.model.balance import check_class_balance

# Keeps the coefficient of a rare indicator finite even if it perfectly separates the classes.
RIDGE_PENALTY = 0.01


def fit_and_score_logistic(matrix: DataFrame) -> DataFrame:
    """Fit on all rows of a design matrix and replace its ``features`` with the fitted ``log_odds``."""
    positive_weight = check_class_balance(matrix).positive_weight
    training_df = matrix.withColumns(
        {
            "features": array_to_vector("features"),
            "weight": F.when(F.col("label") == 1, positive_weight).otherwise(1.0),
        }
    )
    model = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, family="binomial"
    ).fit(training_df)
    passthrough_cols = [column for column in matrix.columns if column != "features"]
    return model.transform(training_df).select(
        *passthrough_cols, vector_to_array("rawPrediction")[1].alias("log_odds")
    )
