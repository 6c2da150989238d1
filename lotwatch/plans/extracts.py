"""Jobs that write tables. If ``output`` is not set, they write to a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features.columns import PIN
from lotwatch.features.linkage import PERMIT_NUMBER
from lotwatch.features.permits import is_demolition, is_new_construction
from lotwatch.features.table import labelled_features
from lotwatch.operators.frames import explode_by_conditions
from lotwatch.operators.ordering import top_categories
from lotwatch.operators.temporal import in_range
from lotwatch.session import new_scratch_path
from lotwatch.sources import paths
from lotwatch.sources.csv import read_csv, write_table_csv
from lotwatch.sources.tables import SourceFolder
from lotwatch.streaming.assessments import open_assessments_table, upsert_assessments
from lotwatch.study import Study

# The years with the most rows are upserted separately. Any remaining years, mostly typos, share one batch.
SEPARATE_SHARD_COUNT = 25


def permit_window_extract(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Write the permits in the four label and feature windows, partitioned by window and year.

    Writes to ``<output>/current``, which a rerun overwrites. Returns a summary of each partition.
    """
    year = study.snapshot_year
    is_recent = in_range("issue_date", study.last_two_years[year])
    window_conditions = {
        "outcome": is_demolition() & in_range("issue_date", study.outcomes[year]),
        "nearby_demolition": is_demolition() & is_recent,
        "nearby_construction": is_new_construction() & is_recent,
        "renovation": ~is_demolition() & in_range("issue_date", study.history[year]),
    }
    partition_columns = ["window_name", "issue_year"]
    permits = explode_by_conditions(
        SourceFolder(spark, folder)["permits"], "window_name", window_conditions
    )
    permits = permits.withColumn("issue_year", F.year("issue_date"))

    # Rebalancing writes one file per small partition and still splits large partitions across tasks.
    writer = permits.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    current_path = paths.replace_current(
        spark, output or new_scratch_path(spark, "permit-windows"), writer.parquet
    )

    stored = spark.read.schema(permits.schema).parquet(current_path)
    return stored.groupBy(*partition_columns).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(PERMIT_NUMBER).alias("permit_count"),
        F.min("issue_date").alias("first_date"),
        F.max("issue_date").alias("last_date"),
    )


def feature_table_csv_export(
    spark: SparkSession, folder: str, study: Study = Study(), output: str | None = None
) -> DataFrame:
    """Export the feature table as CSV sorted by PIN, and return the data read back from the files."""
    table = labelled_features(SourceFolder(spark, folder), study.alone)
    path = write_table_csv(
        table, output or new_scratch_path(spark, "feature-export"), PIN
    )
    return read_csv(spark, path, table.schema)


def assessment_yearly_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert assessments year by year into a stored table of each PIN's current assessment."""
    assessments = SourceFolder(spark, folder)["assessed_values"]
    table = open_assessments_table(
        spark, output or new_scratch_path(spark, "assessments")
    )
    top_years = [
        year
        for (year,) in top_categories(assessments, "year", SEPARATE_SHARD_COUNT)
        .select("category")
        .collect()
    ]
    for year in top_years:
        upsert_assessments(table, assessments.filter(F.col("year") == year))
    if len(top_years) == SEPARATE_SHARD_COUNT:
        upsert_assessments(table, assessments.filter(~F.col("year").isin(top_years)))
    table.compact()
    return table.read()
