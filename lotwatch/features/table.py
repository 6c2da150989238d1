"""The feature table: one labelled row per cohort parcel and snapshot year.

Dated records are included only up to the snapshot. Owner, zoning, vacancy, tax sale and violation
status have no history in the sources, so their current values are used. This can leak some future
information into earlier snapshots.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features.cohort import build_cohort
from lotwatch.features.columns import FEATURE_TABLE_COLUMNS, LABEL, PIN
from lotwatch.features.parts import FEATURE_GROUPS, FeatureGroup
from lotwatch.features.roll import ParcelRoll
from lotwatch.functions.numbers import ratio
from lotwatch.operators.metrics import class_balance
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.session import run_concurrently, configure, materialize
from lotwatch.sources.tables import Sources
from lotwatch.study import Study

log = logging.getLogger(__name__)

NEVER_RENOVATED = 99.0

# Fill values for parcels with no matching record. All other missing values stay null.
DEFAULTS = {
    LABEL: 0.0,
    "violation_count_5yr": 0.0,
    "has_open_violation": 0.0,
    "years_since_renovation": NEVER_RENOVATED,
    "renovation_investment": 0.0,
    "nearby_demo_count_2yr": 0.0,
    "nearby_new_construction_count": 0.0,
    "is_vacant": 0.0,
    "in_tax_sale": 0.0,
}

# Features computed after the feature groups are joined: name -> (input columns, formula).
DERIVED_FEATURES: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "lot_size_sf": (("char_land_sf",), lambda land_area: land_area),
    "underbuilt_ratio": (
        ("char_bldg_sf", "char_land_sf", "max_far"),
        lambda floor_area, land_area, max_far: ratio(
            ratio(floor_area, land_area), max_far
        ),
    ),
    "sale_price_to_assessed_ratio": (("sale_price", "total_val"), ratio),
}


def build_feature_table(
    sources: Sources, study: Study, columns: Sequence[str] = FEATURE_TABLE_COLUMNS
) -> DataFrame:
    """Build the requested feature table columns, reading only the sources they depend on.

    Feature groups are computed concurrently and materialized. They are narrow, and materializing them
    keeps a failure in one from recomputing the others. A multi-year study yields one row per parcel
    and year; include ``snapshot_year`` in ``columns`` to distinguish them.
    """
    derived = {
        name: DERIVED_FEATURES[name] for name in columns if name in DERIVED_FEATURES
    }
    required_columns = {
        PIN,
        SNAPSHOT_YEAR,
        *columns,
        *(name for inputs, _ in derived.values() for name in inputs),
    }
    roll = ParcelRoll(sources["parcels"], study)

    def compute_group(group: FeatureGroup) -> DataFrame:
        df = group.build(sources, roll, study)
        selected_columns = required_columns.intersection(
            [PIN, SNAPSHOT_YEAR, *group.columns]
        )
        return materialize(
            df.select(*(column for column in df.columns if column in selected_columns))
        )

    spark = configure(sources["parcels"].sparkSession)
    feature_dfs = run_concurrently(
        spark,
        [
            partial(compute_group, group)
            for group in FEATURE_GROUPS
            if required_columns.intersection(group.columns)
        ],
    )
    table = fill_defaults(
        assemble_features(build_cohort(sources["parcels"], study), feature_dfs, study)
    )
    derived_columns = {
        name: formula(*map(F.col, inputs))
        for name, (inputs, formula) in derived.items()
    }
    return table.withColumns(derived_columns).select(*columns)


def labelled_features(
    sources: Sources, study: Study, columns: Sequence[str] = FEATURE_TABLE_COLUMNS
) -> DataFrame:
    """Build and materialize the feature table for reuse, logging its row and demolition counts."""
    table = materialize(build_feature_table(sources, study, columns))
    counts = class_balance(table, LABEL).first()
    log.info(
        "Feature table: %d parcels, %d demolished",
        counts.row_count,
        counts.positive_count,
    )
    return table


def assemble_features(
    cohort: DataFrame, feature_dfs: Sequence[DataFrame], study: Study
) -> DataFrame:
    """Left-join feature groups onto the cohort by PIN and snapshot year. Groups without a year apply to all years."""

    def with_snapshot_year(df: DataFrame) -> DataFrame:
        return (
            df
            if SNAPSHOT_YEAR in df.columns
            else df.withColumn(SNAPSHOT_YEAR, F.explode(F.lit(study.years)))
        )

    table = with_snapshot_year(cohort)
    for feature_df in feature_dfs:
        table = table.join(with_snapshot_year(feature_df), [PIN, SNAPSHOT_YEAR], "left")
    return table


def fill_defaults(table: DataFrame) -> DataFrame:
    """Cast the joined counts, flags and years to double and fill nulls from ``DEFAULTS``."""
    present_columns = [
        name for name in (*DEFAULTS, "sale_year") if name in table.columns
    ]
    cast_df = table.withColumns(
        {name: F.col(name).cast("double") for name in present_columns}
    )
    return cast_df.fillna(
        {name: DEFAULTS[name] for name in present_columns if name in DEFAULTS}
    )
