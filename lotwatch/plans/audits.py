"""Data quality checks to run on the source tables before relying on a model built from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lotwatch.features.buildings import MEASURE_COLUMNS, coerce_numeric
from lotwatch.features.cohort import cohort_requirements, with_pin_state
from lotwatch.features.columns import PIN
from lotwatch.operators.frames import union_all
from lotwatch.session import run_concurrently
from lotwatch.sources.schemas import NUMBER, SCHEMAS, SHAPE, TEXT
from lotwatch.sources.tables import SourceError, SourceFolder
from lotwatch.study import Study

# Maps each table that references parcels by PIN to its PIN column.
PIN_COLUMNS = {
    "assessed_values": "pin",
    "building_characteristics": "pin",
    "parcel_shapes": PIN,
    "property_sales": PIN,
    "vacancy_registry": PIN,
    "tax_sales": PIN,
}


def source_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, nulls and blanks in every column of the twelve source tables.

    Raises:
        SourceError: if a table or column is missing, a column has the wrong type, or the parcels
            table has null or duplicate PINs.
    """
    sources = SourceFolder(spark, folder)

    def audit_table(table_name: str) -> DataFrame:
        missing_counts = F.array(*map(_missing_value_counts, SCHEMAS[table_name]))
        summary = sources[table_name].agg(missing_counts.alias("gaps"))
        return summary.select(F.lit(table_name).alias("table_name"), F.inline("gaps"))

    audits = run_concurrently(
        spark, [partial(audit_table, table_name) for table_name in sources]
    )
    validate_parcel_keys(sources["parcels"])
    return union_all(audits)


def validate_parcel_keys(parcels: DataFrame) -> None:
    """Raise ``SourceError`` unless PINs are non-null and unique, as all joins to the parcels table assume."""
    invalid_key = (
        parcels.groupBy(PIN)
        .count()
        .filter(F.col(PIN).isNull() | (F.col("count") > 1))
        .first()
    )
    if invalid_key is not None:
        pin, row_count = invalid_key
        raise SourceError(
            f"parcels.{PIN} must be filled and unique, but {row_count} rows have {pin!r}."
        )


def _missing_value_counts(field: StructField) -> Column:
    name = field.name
    is_null = (
        f"{name} IS NULL OR isnan({name})"
        if field.dataType == NUMBER
        else f"{name} IS NULL"
    )
    is_blank = {TEXT: f"trim({name}) = ''", SHAPE: f"size({name}) = 0"}.get(
        field.dataType, "false"
    )
    return F.expr(
        f"""struct('{name}' AS column_name, count(*) AS row_count,
                   count_if({is_null}) AS null_count, count_if({is_blank}) AS blank_count)"""
    )


def source_pin_audit(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count the rows in each PIN-keyed source that do and do not match an active parcel."""
    sources = SourceFolder(spark, folder)
    source_pins = union_all(
        sources[table_name].select(
            F.lit(table_name).alias("table_name"), F.col(column).alias(PIN)
        )
        for table_name, column in PIN_COLUMNS.items()
    )
    pin_counts = source_pins.groupBy("table_name", PIN).count()
    pin_state = F.when(F.col(PIN) != "", F.col("pin_state")).otherwise("missing")
    return (
        with_pin_state(pin_counts, sources["parcels"], study)
        .groupBy("table_name", pin_state.alias("pin_state"))
        .agg(F.sum("count").alias("row_count"), F.count(PIN).alias("pin_count"))
    )


def numeric_text_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the assessor's numeric strings to numbers and count the unparseable values in each row."""
    characteristics = SourceFolder(spark, folder)["building_characteristics"]
    return coerce_numeric(characteristics).select(
        "pin", "year", *MEASURE_COLUMNS, "unreadable_count"
    )


def cohort_exclusion_counts(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count all parcels by outcome: included in the cohort, or the first exclusion reason that applies."""
    parcels = SourceFolder(spark, folder)["parcels"]
    exclusions = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in cohort_requirements(study).items()
    ]
    return (
        parcels.groupBy(F.coalesce(*exclusions, F.lit("cohort")).alias("outcome"))
        .agg(
            F.count("*").alias("parcel_count"),
            F.count_distinct("pin10").alias("site_count"),
        )
        .withColumn("share", F.col("parcel_count") / parcels.agg(F.count("*")).scalar())
    )
