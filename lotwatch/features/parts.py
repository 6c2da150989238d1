"""Registry of the feature groups in the feature table. To add a feature source, register a ``FeatureGroup``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwatch.features import (
    assessments,
    buildings,
    distress,
    nearby,
    permits,
    places,
    sales,
)
from lotwatch.features.cohort import active_parcels
from lotwatch.features.columns import LABEL, PIN
from lotwatch.features.roll import ParcelRoll
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.sources.tables import Sources
from lotwatch.study import Study


@dataclass(frozen=True)
class FeatureGroup:
    """Feature ``columns`` produced by ``build``: one row per PIN, or per PIN and snapshot year if time-varying."""

    build: Callable[[Sources, ParcelRoll, Study], DataFrame]
    columns: tuple[str, ...]


def _build_labels(sources: Sources, roll: ParcelRoll, study: Study) -> DataFrame:
    # Link against all active parcels, because a permit can also match a parcel outside the cohort.
    return permits.demolition_labels(
        sources["permits"], roll.parcels(), sources["parcel_shapes"], study
    )


def _build_renovation_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    return permits.renovation_features(sources["permits"], roll, study)


def _build_nearby_permit_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    count_cols = (
        [nearby.CONSTRUCTION_COUNT] if study.nearby_by_area else nearby.COUNT_COLUMNS
    )
    recent_permits = nearby.recent_permits(sources["permits"], study, count_cols)
    lot_geometries = roll.outlines(cohort_only=True)
    radius_counts = roll.to_parcels(
        nearby.count_permits_near_lots(
            recent_permits, lot_geometries, study.radius_ft, count_cols
        )
    )
    if not study.nearby_by_area:
        return radius_counts
    parcels = active_parcels(sources["parcels"], study)
    area_counts = nearby.area_demolition_counts(
        sources["permits"], parcels, sources["community_areas"], study
    )
    return radius_counts.join(area_counts, [PIN, SNAPSHOT_YEAR], "full")


def _build_zoning_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    districts = sources["zoning_districts"]
    lookup = sources["zoning_lookup"]
    return roll.to_parcels(
        places.assign_zoning(roll.cohort_centroids(), districts, lookup, "lot")
    )


def _build_neighbourhood_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    return roll.to_parcels(
        places.assign_area(roll.cohort_centroids(), sources["community_areas"], "lot")
    )


def _build_assessment_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    assessed_values = sources["assessed_values"]
    return assessments.with_value_changes(
        assessments.assessment_snapshot(assessed_values, study), assessed_values, study
    )


def _build_building_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    return buildings.building_snapshot(sources["building_characteristics"], study)


def _build_violation_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    return distress.violation_features(sources["violations"], roll.parcels(), study)


def _build_sale_features(sources: Sources, roll: ParcelRoll, study: Study) -> DataFrame:
    return sales.latest_sale(sources["property_sales"], study)


def _build_registry_features(
    sources: Sources, roll: ParcelRoll, study: Study
) -> DataFrame:
    return distress.registry_flags(sources["vacancy_registry"], sources["tax_sales"])


FEATURE_GROUPS = (
    FeatureGroup(
        _build_renovation_features, ("years_since_renovation", "renovation_investment")
    ),
    FeatureGroup(_build_nearby_permit_features, nearby.COUNT_COLUMNS),
    FeatureGroup(_build_labels, (LABEL,)),
    FeatureGroup(_build_zoning_features, ("zone_class", "max_far")),
    FeatureGroup(_build_neighbourhood_features, ("community_area",)),
    FeatureGroup(
        _build_assessment_features,
        (
            "land_ratio",
            "land_val",
            "building_val",
            "total_val",
            "land_val_change_pct",
            "building_val_change_pct",
        ),
    ),
    FeatureGroup(
        _build_building_features,
        ("building_age", "char_bldg_sf", "char_land_sf", "char_ext_wall"),
    ),
    FeatureGroup(
        _build_violation_features, ("violation_count_5yr", "has_open_violation")
    ),
    FeatureGroup(_build_sale_features, ("sale_year", "sale_price")),
    FeatureGroup(_build_registry_features, ("is_vacant", "in_tax_sale")),
)
