"""Streaming jobs that process the files currently available in a source table.

Each job returns the stored result. A rerun with the same ``output`` processes only the files added
since the last run. If ``output`` is not set, the job starts with no state in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.session import new_scratch_path
from lotwatch.sources.tables import SourceFolder
from lotwatch.streaming.aggregates import latest_sale_stream, violation_stream
from lotwatch.streaming.links import demolition_label_stream, renovation_stream
from lotwatch.streaming.nearby import nearby_permit_stream
from lotwatch.study import Study


def stream_violation_features(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Incrementally update each parcel's violation counts as violations arrive."""
    sources = SourceFolder(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return violation_stream(
        sources.stream("violations"), sources["parcels"], output, study
    ).catch_up()


def stream_latest_sale(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Incrementally update each PIN's latest arm's-length sale, accepting arbitrarily late records."""
    sources = SourceFolder(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return latest_sale_stream(
        sources.stream("property_sales"), output, study
    ).catch_up()


def stream_demolition_labels(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Incrementally update demolition labels, retracting location links superseded by permit amendments."""
    sources = SourceFolder(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return demolition_label_stream(
        sources.stream("permits"),
        sources["parcels"],
        sources["parcel_shapes"],
        output,
        study,
    ).catch_up()


def stream_renovation_features(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Incrementally update each parcel's last renovation and recent spending as permits arrive."""
    sources = SourceFolder(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return renovation_stream(
        sources.stream("permits"), sources["parcels"], output, study
    ).catch_up()


def stream_nearby_permit_counts(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Incrementally update each parcel's nearby demolition and construction counts as permits arrive."""
    sources = SourceFolder(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return nearby_permit_stream(
        sources.stream("permits"), sources["parcels"], output, study
    ).catch_up()
