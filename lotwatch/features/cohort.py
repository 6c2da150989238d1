"""Parcel filters and cohort selection.

*Active* parcels are the city's parcels that are not soft-deleted; permits and violations are linked
to these. The *cohort* is the modelled subset: residential and bare land parcels that have a geometry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.columns import PIN
from lotwatch.functions.geometry import shape_id
from lotwatch.functions.numbers import nan_to_null
from lotwatch.functions.text import get_json_field
from lotwatch.operators.frames import skew_join
from lotwatch.study import Study


def is_active(study: Study) -> Column:
    return (F.col("city") == study.city) & F.col("deleted_at").isNull()


def is_residential() -> Column:
    return F.col("property_class").startswith(codes.RESIDENTIAL_CLASS_PREFIX)


def is_condominium() -> Column:
    return F.col("property_class").eqNullSafe(codes.CONDOMINIUM_CLASS)


def active_parcels(parcels: DataFrame, study: Study) -> DataFrame:
    return parcels.filter(is_active(study))


def cohort_requirements(study: Study) -> dict[str, Column]:
    """Return the cohort inclusion predicates, keyed by the exclusion reason for parcels that fail them."""
    return {
        "other_city": F.col("city") == study.city,
        "deleted": F.col("deleted_at").isNull(),
        "no_geometry": F.col("geom_2025").isNotNull(),
        "condominium": F.lit(study.include_condos) | ~is_condominium(),
        "other_class": is_residential()
        | (F.col("property_class") == codes.BARE_LAND_CLASS),
    }


def filter_cohort_parcels(parcels: DataFrame, study: Study) -> DataFrame:
    """Filter the tax roll to cohort parcels, keeping all columns."""
    for predicate in cohort_requirements(study).values():
        parcels = parcels.filter(predicate)
    return parcels


def build_cohort(parcels: DataFrame, study: Study) -> DataFrame:
    """Return the cohort with parcel and owner attributes from the tax roll."""
    return with_corporate_owner(filter_cohort_parcels(parcels, study)).select(
        PIN,
        "pin10",
        "address",
        "city",
        F.col("building_age").cast("double").alias("building_age_raw"),
        nan_to_null("building_size").alias("building_size_raw"),
        nan_to_null("lot_size").alias("lot_size_raw"),
        "property_class",
        "taxpayer_name",
        "is_llc_owner",
    )


def with_corporate_owner(
    parcels: DataFrame, pattern: str = codes.CORPORATE_NAME_PATTERN
) -> DataFrame:
    """Add ``taxpayer_name`` from the taxpayer record and an ``is_llc_owner`` flag for names matching ``pattern``."""
    with_taxpayer = parcels.withColumn(
        "taxpayer_name", get_json_field(F.col("address_latest"), "name")
    )
    is_corporate = F.upper("taxpayer_name").rlike(pattern)
    return with_taxpayer.withColumn(
        "is_llc_owner", F.when(is_corporate, 1).otherwise(0)
    )


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep rows whose ``pin14`` is in the cohort."""
    return df.join(cohort.select(PIN), PIN, "left_semi")


def with_pin_state(df: DataFrame, parcels: DataFrame, study: Study) -> DataFrame:
    """Add ``pin_state``: ``active`` or ``inactive`` for PINs on the tax roll, otherwise ``unknown``."""
    state = F.when(is_active(study), "active").otherwise("inactive")
    pin_states = parcels.select(PIN, state.alias("pin_state"))
    return skew_join(df, pin_states, [PIN], "left").fillna({"pin_state": "unknown"})


def get_parcel_lots(parcels: DataFrame, geometry_col: str = "geom_2025") -> DataFrame:
    """Return ``pin14``, its geometry as ``geom``, and the geometry's ID as ``lot``.

    Units in a building share a lot, so spatial joins on lots process a multi-unit building only once.
    """
    return parcels.filter(
        F.col(PIN).isNotNull() & F.col(geometry_col).isNotNull()
    ).select(
        PIN, shape_id(geometry_col).alias("lot"), F.col(geometry_col).alias("geom")
    )
