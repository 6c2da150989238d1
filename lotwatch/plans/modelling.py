"""Model training, evaluation and explainability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import reports
from lotwatch.features.cohort import is_condominium
from lotwatch.features.columns import FEATURE_TABLE_COLUMNS, LABEL, PIN, PROBABILITY
from lotwatch.features.table import labelled_features
from lotwatch.model import validation
from lotwatch.model.calibration import with_isotonic_calibration
from lotwatch.model.encoding import MODEL_COLUMNS, Encoder
from lotwatch.model.ensemble import loss_by_tree_count, to_probability
from lotwatch.model.growth import BoostSettings
from lotwatch.model.logistic import fit_and_score_logistic
from lotwatch.model.profiles import PROFILE_FEATURES, cluster_demolition_profiles
from lotwatch.model.risk import RiskModel
from lotwatch.model.validation import SEARCH_SPACE, Search
from lotwatch.operators import metrics
from lotwatch.operators.frames import union_all
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.outputs import Outputs
from lotwatch.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_across_cores,
)
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import OUTCOME_YEARS, Study


def model_parcel_scores(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train on all cohort parcels, and predict each parcel's demolition probability."""
    model, features = train_model(spark, folder, study, settings)
    return model.score(features).select(PIN, F.col(LABEL).cast("int"), PROBABILITY)


def parcel_attributions(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Compute each feature's contribution to each parcel's log-odds score."""
    model, features = train_model(spark, folder, study, settings)
    return model.explain(features)


def model_feature_importance(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    output: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Rank the features by mean absolute Shapley contribution, and write the importance file."""
    model, features = train_model(spark, folder, study, settings)
    return _resolve_outputs(spark, output).write_importance(model.importance(features))


def model_metrics_report(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    output: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Evaluate the model on its training set, and write the metrics report."""
    model, features = train_model(spark, folder, study, settings)
    outputs = _resolve_outputs(spark, output)
    importance, report = run_concurrently(
        spark,
        [
            lambda: outputs.write_importance(model.importance(features)),
            lambda: materialize(
                reports.evaluation_report(model.score(features), PROBABILITY, study)
            ),
        ],
    )
    outputs.write_metrics(report, importance, settings)
    return report.drop("separation_ratio", "captured_count", "decision_threshold")


def model_validation_export(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    output: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Write the validation sample: known demolitions across the ranking, plus the top false positives."""
    model, features = train_model(spark, folder, study, settings, FEATURE_TABLE_COLUMNS)
    return _resolve_outputs(spark, output).write_validation(
        materialize(model.score(features))
    )


def boosting_progress(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Compute the training loss after each tree, to show how many trees the model needs."""
    model, features = train_model(spark, folder, study, settings)
    losses = loss_by_tree_count(
        model.ensemble, model.encoder.compact_matrix(repartition_across_cores(features))
    )
    return losses.withColumnRenamed("row_count", "parcel_count")


def hyperparameter_search(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    search: Search = Search(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Run a random search, and rank the trials by cross-validated average precision on the tuning sample."""
    features = _build_features(spark, folder, study)
    trials = validation.random_search(
        features, Encoder.fit(features, settings.bins), search, settings
    )
    rows = [
        F.struct(
            F.lit(rank).alias("setting_rank"),
            *(
                F.lit(getattr(trial.settings, name)).alias(name)
                for name in SEARCH_SPACE
            ),
            F.lit(trial.mean_average_precision).alias("mean_average_precision"),
            F.lit(trial.sample_rows).cast("long").alias("sample_rows"),
        )
        for rank, trial in enumerate(trials, start=1)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def out_of_fold_scores(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Score each parcel with a model trained on the other folds."""
    return validation.out_of_fold_scores(
        _build_features(spark, folder, study), settings
    ).select(
        PIN,
        F.col("label").alias(LABEL),
        "fold",
        to_probability(F.col("score")).alias(PROBABILITY),
    )


def calibrated_parcel_risk(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Calibrate out-of-fold scores to observed rates, so the probabilities sum to the expected demolition count."""
    scored = materialize(
        out_of_fold_scores(spark, folder, study, settings).drop("fold")
    )
    return with_isotonic_calibration(
        scored, PROBABILITY, LABEL, "calibrated_probability"
    )


def held_out_metrics_report(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Compute the metrics report from out-of-fold scores, to show how optimistic the in-sample metrics are."""
    return reports.evaluation_report(
        out_of_fold_scores(spark, folder, study, settings), PROBABILITY, study
    )


def out_of_time_backtest(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Score the study snapshot with a model trained on a snapshot whose outcomes were known a year earlier."""
    training_year = study.snapshot_year - OUTCOME_YEARS - 1
    test_df, train_df = _build_snapshot_pair(spark, folder, study, training_year)
    training_labels = train_df.select(
        PIN, F.col(LABEL).cast("int").alias("training_label")
    )
    scored = (
        RiskModel.train(train_df, settings)
        .score(test_df)
        .select(PIN, F.col(LABEL).cast("int"), PROBABILITY)
    )
    return training_labels.join(scored, PIN)


def score_later_snapshot(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    output: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Save and reload the model, then score the snapshot three years later to show changes in parcel risk."""
    later_year = study.snapshot_year + OUTCOME_YEARS
    current_features, later_features = _build_snapshot_pair(
        spark, folder, study, later_year
    )
    path = _resolve_outputs(spark, output).path("model", "json")
    RiskModel.train(current_features, settings).save(spark, path)

    model = RiskModel.load(spark, path)
    current_column = f"probability_{study.snapshot_year}"
    later_column = f"probability_{later_year}"
    current_scores = model.score(current_features).select(
        PIN, F.col(PROBABILITY).alias(current_column)
    )
    return (
        model.score(later_features)
        .join(current_scores, PIN)
        .select(
            PIN,
            *(
                F.col(name).alias(f"{name}_{later_year}")
                for name in ("building_age", "land_ratio")
            ),
            current_column,
            F.col(PROBABILITY).alias(later_column),
        )
    )


def condo_scope_comparison(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train with and without condominium units, and compare the false positives."""
    all_parcels = _build_features(spark, folder, replace(study, include_condos=True))
    scopes = {
        "with_condos": all_parcels,
        "without_condos": all_parcels.filter(~is_condominium()),
    }

    def evaluate_scope(scope: str, features: DataFrame) -> DataFrame:
        scored = reports.to_metrics_input(
            RiskModel.train(features, settings).score(features), PROBABILITY
        )
        return metrics.evaluate(
            scored,
            metrics.count_metrics() | metrics.confusion_metrics() | metrics.roc_auc(),
        ).select(
            F.lit(scope).alias("scope"),
            F.col("row_count").alias("parcel_count"),
            F.col("positive_count").alias("demolished_count"),
            *("tn", "fp", "fn", "tp", "roc_auc"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(evaluate_scope, *scope) for scope in scopes.items()]
        )
    )


def logistic_baseline_scores(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Score the parcels with a class-balanced logistic regression, as a baseline for the boosted trees."""
    features = _build_features(spark, folder, study)
    scored = fit_and_score_logistic(Encoder.fit(features).design_matrix(features))
    return scored.withColumnRenamed("label", LABEL).withColumn(
        PROBABILITY, to_probability(F.col("log_odds"))
    )


def demolition_profile_clusters(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Cluster the demolished parcels into two profiles, to distinguish teardowns from distressed properties."""
    return cluster_demolition_profiles(
        _build_features(spark, folder, study, [PIN, LABEL, *PROFILE_FEATURES])
    )


def _build_features(
    spark: SparkSession,
    folder: str,
    study: Study,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    return labelled_features(SourceFolder(spark, folder), study.alone, columns)


def train_model(
    spark: SparkSession,
    folder: str,
    study: Study,
    settings: BoostSettings,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> tuple[RiskModel, DataFrame]:
    """Train the model, and return it with its training feature table."""
    features = _build_features(spark, folder, study, columns)
    return RiskModel.train(features, settings), features


def _build_snapshot_pair(
    spark: SparkSession, folder: str, study: Study, other_year: int
) -> list[DataFrame]:
    """Build the feature tables for the study's snapshot year and ``other_year`` in one pass."""
    columns = [SNAPSHOT_YEAR, *MODEL_COLUMNS]
    features = labelled_features(
        SourceFolder(spark, folder), study.alone.also_at(other_year), columns
    )
    return [
        features.filter(F.col(SNAPSHOT_YEAR) == year)
        for year in (study.snapshot_year, other_year)
    ]


def _resolve_outputs(spark: SparkSession, output: str | None) -> Outputs:
    return Outputs(output or new_scratch_path(spark, "model"))
