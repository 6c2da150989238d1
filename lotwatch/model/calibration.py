"""Calibrate scores to probabilities with isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_isotonic_calibration(
    scored_df: DataFrame, score_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the non-decreasing least-squares fit of a 0/1 ``label_col`` on ``score_col``.

    Tied scores are aggregated first to avoid partition skew. Adjacent violators are then pooled within
    each range partition, and only the pooled points are collected. ``scored_df`` is read twice.
    """
    rates_df = scored_df.groupBy(score_col).agg(
        F.avg(label_col).alias("rate"), F.count("*").alias("rows")
    )
    model = IsotonicRegression(
        featuresCol=score_col,
        labelCol="rate",
        weightCol="rows",
        predictionCol=output_col,
    ).fit(rates_df)
    return model.transform(scored_df).withColumn(
        output_col, F.least(F.greatest(output_col, F.lit(0.0)), F.lit(1.0))
    )
