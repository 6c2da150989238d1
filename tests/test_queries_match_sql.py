"""Check that each query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import inspect
from functools import partial

import pytest

from lotwatch.plans import (
    audits,
    baseline,
    extracts,
    geography,
    linking,
    market,
    parcels,
    sql,
    streams,
)
from lotwatch.session import run_concurrently
from tests.helpers import assert_matches_sql, write_sources

QUERIES = {
    name: query
    for module in (
        audits,
        baseline,
        extracts,
        geography,
        linking,
        market,
        parcels,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in sql.names() and query.__module__ == module.__name__
}

# One representative query for each way a job could fail on an empty table.
EMPTY_INPUT_QUERIES = (
    "assessment_yearly_merge",
    "baseline_top_decile_lift",
    "feature_table_csv_export",
    "land_ratio_profile",
    "stream_demolition_labels",
)


def check(spark, name: str, source_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, source_dir), source_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_and_dirty_data(spark, city, town, name):
    run_concurrently(
        spark, [partial(check, spark, name, source_dir) for source_dir in (city, town)]
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    check(spark, name, write_sources(tmp_path))
