"""The demolition model: an encoder and class-weighted boosted trees."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, PIN, PROBABILITY
from lotwatch.model import attribution
from lotwatch.model.balance import check_class_balance
from lotwatch.model.boosting import FitSpec, fit_ensembles
from lotwatch.model.encoding import Encoder
from lotwatch.model.ensemble import Ensemble, predict_log_odds, to_probability
from lotwatch.model.growth import BoostSettings
from lotwatch.session import repartition_across_cores
from lotwatch.sources import paths


@dataclass(frozen=True)
class RiskModel:
    """A fitted encoder and ensemble for scoring any snapshot's feature table. Methods expect materialized tables."""

    encoder: Encoder
    ensemble: Ensemble

    @classmethod
    def train(
        cls,
        features: DataFrame,
        settings: BoostSettings = BoostSettings(),
        encoder: Encoder | None = None,
    ) -> RiskModel:
        """Fit on all rows with balanced class weights.

        Raises:
            TooFewExamples: if either class is absent.
        """
        fit_spec = FitSpec(
            settings, check_class_balance(features, LABEL).positive_weight
        )
        encoder = encoder or Encoder.fit(features, settings.bins)
        (ensemble,) = fit_ensembles(
            encoder.compact_matrix(features), PIN, encoder.candidates, [fit_spec]
        )
        return cls(encoder, ensemble)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``demolition_probability``. Missing values in the input columns are left unchanged."""
        log_odds = predict_log_odds([self.ensemble], self.encoder.compact)[0]
        return repartition_across_cores(features).withColumn(
            PROBABILITY, to_probability(log_odds)
        )

    def explain(
        self,
        training_df: DataFrame,
        features: DataFrame | None = None,
        used_only: bool = False,
    ) -> DataFrame:
        """Compute Shapley contributions for each row of ``features``, defaulting to the training rows.

        Contributions are ordered like the encoder's ``feature_names`` or, with ``used_only``, ``used_names``.
        """
        matrix = self.encoder.compact_matrix(repartition_across_cores(training_df))
        positive_weight = check_class_balance(training_df, LABEL).positive_weight
        weights = attribution.leaf_weights(self.ensemble, matrix, positive_weight)
        if features is not None:
            matrix = repartition_across_cores(features).select(
                PIN, self.encoder.compact.alias("features")
            )
        explained = attribution.explain_rows(
            self.ensemble, weights, matrix, PIN, used_only
        )
        return explained.withColumn(PROBABILITY, to_probability(F.col("log_odds")))

    def importance(self, training_df: DataFrame) -> DataFrame:
        """Return each feature's mean absolute contribution over all training rows."""
        explained = self.explain(training_df, used_only=True)
        return attribution.feature_importance(
            explained, self.encoder.feature_names, self.used_names
        )

    @property
    def used_names(self) -> list[str]:
        """Names of the features used by the trees. All other features have zero contribution."""
        names = self.encoder.feature_names
        return [names[feature] for feature in self.ensemble.used_features]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file, with its feature order, vocabularies and medians."""
        document = {
            "feature_names": self.encoder.feature_names,
            "encoder": asdict(self.encoder),
            "trees": {
                name: array.tolist() for name, array in asdict(self.ensemble).items()
            },
        }
        paths.write_text(spark, path, json.dumps(document))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        document = json.loads(paths.read_text(spark, path))
        encoder = Encoder(**document["encoder"])
        if encoder.feature_names != document["feature_names"]:
            raise ValueError(
                f"The model at {path} was trained on other features than are built now."
            )
        return cls(
            encoder,
            Ensemble(**{name: np.array(a) for name, a in document["trees"].items()}),
        )
