"""Encode the feature table as a design matrix: one vector per parcel, with missing values imputed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, NUMERIC_FEATURES, PIN
from lotwatch.functions.text import string_array_literal
from lotwatch.model.growth import BoostSettings
from lotwatch.model.histograms import SplitCandidates
from lotwatch.operators.frames import unpivot_columns
from lotwatch.operators.ordering import top_categories
from lotwatch.operators.quantiles import quantile, value_distribution
from lotwatch.session import run_concurrently

OTHER, UNKNOWN = "OTHER", "UNKNOWN"

# The lowest and the highest bin of a numeric feature are halved this many times, so that a tree can
# isolate groups as rare as demolitions.
TAIL_HALVINGS = 6


@dataclass(frozen=True)
class Category:
    """A categorical column to one-hot encode. Values outside the ``keep`` most frequent map to ``OTHER``."""

    column: str
    prefix: str
    keep: int | None
    missing: str


CATEGORIES = (
    Category("community_area", "ca_", keep=30, missing=OTHER),
    Category("property_class", "pc_", keep=20, missing=OTHER),
    Category("char_ext_wall", "ew_", keep=None, missing=UNKNOWN),
)

# Feature table columns required for encoding.
MODEL_COLUMNS = (
    PIN,
    LABEL,
    *NUMERIC_FEATURES,
    *(category.column for category in CATEGORIES),
)


@dataclass(frozen=True)
class Encoder:
    """Encoding parameters fitted on the training parcels and applied unchanged to other data.

    Attributes:
        levels: Ordered one-hot levels for each categorical column.
        medians: Imputation value for each numeric feature.
        quantiles: Candidate split thresholds for each numeric feature, in ascending order.
    """

    levels: dict[str, list[str]]
    medians: dict[str, float]
    quantiles: dict[str, list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame, bins: int = BoostSettings.bins) -> Encoder:
        """Fit an encoder on a materialized feature table."""
        levels, numeric_stats = run_concurrently(
            features_df.sparkSession,
            [
                lambda: _collect_levels(features_df),
                lambda: numeric_summary(features_df, bins=bins).collect(),
            ],
        )
        return cls(
            levels,
            medians=dict.fromkeys(NUMERIC_FEATURES, 0.0)
            | {r.feature: r.median for r in numeric_stats},
            quantiles={name: [] for name in NUMERIC_FEATURES}
            | {r.feature: r.quantiles for r in numeric_stats},
        )

    @property
    def feature_names(self) -> list[str]:
        indicators = [
            c.prefix + level for c in CATEGORIES for level in self.levels[c.column]
        ]
        return [*NUMERIC_FEATURES, *indicators]

    @property
    def candidates(self) -> SplitCandidates:
        """Candidate splits for tree training."""
        return SplitCandidates(
            [self.quantiles[name] for name in NUMERIC_FEATURES],
            [len(self.levels[c.column]) for c in CATEGORIES],
        )

    @cached_property
    def compact(self) -> Column:
        """The input array for the trees: numeric features followed by one level index per categorical column."""
        numeric_cols = [
            F.coalesce(F.col(n).cast("double"), F.lit(self.medians[n]))
            for n in NUMERIC_FEATURES
        ]
        return F.array(
            *numeric_cols,
            *(self._level_number(category).cast("double") for category in CATEGORIES),
        )

    @cached_property
    def vector(self) -> Column:
        """The feature array with categories one-hot encoded, in ``feature_names`` order."""
        return F.concat(
            F.slice(self.compact, 1, len(NUMERIC_FEATURES)),
            *map(self._indicators, CATEGORIES),
        )

    def compact_matrix(self, features_df: DataFrame) -> DataFrame:
        """Return ``pin14``, ``label`` and the ``compact`` array as ``features``."""
        return features_df.select(
            PIN, F.col(LABEL).cast("int").alias("label"), self.compact.alias("features")
        )

    def design_matrix(self, features_df: DataFrame) -> DataFrame:
        """Return ``pin14``, ``label`` and the full ``vector`` as ``features``."""
        return features_df.select(
            PIN, F.col(LABEL).cast("int").alias("label"), self.vector.alias("features")
        )

    def _level_number(self, category: Category) -> Column:
        """Find the level index by binary search. Unmatched values map to ``OTHER`` if it is a level, else -1."""
        levels = self.levels[category.column]
        level_array = string_array_literal(levels)
        value = F.coalesce(category.column, F.lit(category.missing))
        return F.aggregate(
            F.lit([1 << power for power in range(len(levels).bit_length(), -1, -1)]),
            F.lit(0),
            lambda index, stride: F.when(
                F.get(level_array, index + stride) <= value, index + stride
            ).otherwise(index),
            lambda index: F.when(F.get(level_array, index) == value, index).otherwise(
                levels.index(OTHER) if OTHER in levels else -1
            ),
        )

    def _indicators(self, category: Category) -> Column:
        # One-hot encode by slicing [0, ..., 0, 1, 0, ..., 0] so that the 1 falls at the level index.
        num_levels = len(self.levels[category.column])
        zeros = F.array_repeat(F.lit(0.0), num_levels)
        return F.slice(
            F.concat(zeros, F.array(F.lit(1.0)), zeros),
            num_levels + 1 - self._level_number(category),
            num_levels,
        )


def unpivot_numeric_features(
    features_df: DataFrame,
    id_cols: Sequence[str] = (),
    names: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per parcel and numeric feature, including nulls."""
    values = {name: F.col(name).cast("double") for name in names}
    return unpivot_columns(features_df, id_cols, values, "feature", "value")


def numeric_summary(
    features_df: DataFrame,
    names: Sequence[str] = NUMERIC_FEATURES,
    bins: int = BoostSettings.bins,
) -> DataFrame:
    """Return ``present_count``, ``sum``, exact ``median`` and ``quantiles`` for each feature with non-null values.

    ``quantiles`` are the upper bounds of ``bins`` equal-frequency bins, with progressively finer bins at both
    tails. They include the minimum, so that even a very rare flag can be split on, and exclude the maximum.
    """
    row_count = F.col("rows")
    running_count = F.col("running_rows")
    total = F.col("total_rows")

    def rank_to_bin(rank: Column) -> Column:
        tail_distance = F.greatest(
            F.least(rank, total - rank) / total * bins,
            F.lit(2.0 ** -(TAIL_HALVINGS + 1)),
        )
        return F.array(
            F.floor(rank / total * bins),
            F.least(F.floor(F.log2(tail_distance)), F.lit(-1)),
        )

    crosses_quantile = rank_to_bin(running_count) != rank_to_bin(
        running_count - row_count
    )
    is_split_point = (crosses_quantile | (running_count == row_count)) & (
        running_count < total
    )
    return (
        value_distribution(
            unpivot_numeric_features(features_df, names=names), "value", ["feature"]
        )
        .groupBy("feature")
        .agg(
            F.sum(row_count).alias("present_count"),
            F.sum(F.col("value") * row_count).alias("sum"),
            quantile("value", 0.5).alias("median"),
            F.sort_array(F.collect_list(F.when(is_split_point, F.col("value")))).alias(
                "quantiles"
            ),
        )
    )


def category_levels(features_df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one (``column``, ``level``) row per parcel and category, grouping rare values as ``OTHER``."""

    def build_level_col(category: Category) -> Column:
        value = F.col(category.column)
        if category.keep is not None:
            top_levels = top_categories(
                features_df, category.column, category.keep
            ).collect()
            value = F.when(
                ~value.isin([row.category for row in top_levels]), OTHER
            ).otherwise(value)
        return F.coalesce(value, F.lit(category.missing))

    levels = {category.column: build_level_col(category) for category in CATEGORIES}
    return unpivot_columns(features_df, id_cols, levels, "column", "level")


def _collect_levels(features_df: DataFrame) -> dict[str, list[str]]:
    distinct_levels = category_levels(features_df).distinct().collect()
    return {
        c.column: sorted(row.level for row in distinct_levels if row.column == c.column)
        for c in CATEGORIES
    }
