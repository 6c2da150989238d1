"""Tests for analyses of the model's top list, on a dataset with far more undemolished parcels than the list holds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, PIN, PROBABILITY
from lotwatch.model.risk import RiskModel
from lotwatch.plans import modelling, top_list
from tests.helpers import FEW_TREES, assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def model(features) -> RiskModel:
    return RiskModel.train(features, FEW_TREES)


@pytest.fixture(scope="module")
def scores(model, features) -> dict[str, float]:
    return dict(collect_sorted_rows(model.score(features), PIN, PROBABILITY))


@pytest.fixture(scope="module")
def riskiest(features, scores) -> list[Row]:
    """Return the expected top list: the 500 highest-scoring undemolished parcels, ranked in plain Python."""
    negative_rows = features.filter(F.col(LABEL) == 0).collect()
    assert len(negative_rows) > 1000
    return sorted(negative_rows, key=lambda row: (-scores[row.pin14], row.pin14))[:500]


def test_top_list_profile_aggregates_by_area(spark, city, scores, riskiest):
    profile = top_list.model_top_list_profile(spark, city, settings=FEW_TREES).collect()
    assert sum(row.cohort_count for row in profile) == len(scores)
    for area in profile:
        area_rows = [
            row
            for row in riskiest
            if (row.community_area or "UNKNOWN") == area.community_area
        ]
        ages = [row.building_age for row in area_rows if row.building_age is not None]
        assert (area.listed_count, area.corporate_count) == (
            len(area_rows),
            sum(row.is_llc_owner for row in area_rows),
        )
        assert area.median_building_age == (np.median(ages) if ages else None)


def test_top_list_segments_count_parcels_by_property_class(spark, city, riskiest):
    segments_df = top_list.model_top_list_segments(
        spark, city, settings=FEW_TREES
    ).filter("dimension = 'property_class'")
    assert dict(collect_sorted_rows(segments_df, "segment", "parcel_count")) == Counter(
        row.property_class for row in riskiest
    )


def test_top_parcels_per_area_returns_five_riskiest_in_top_three_areas(
    spark, city, riskiest
):
    area_counts = Counter(row.community_area for row in riskiest if row.community_area)
    top_areas = sorted(area_counts, key=lambda area: (-area_counts[area], area))[:3]
    expected = [
        row
        for area in top_areas
        for row in [row for row in riskiest if row.community_area == area][:5]
    ]
    columns = [
        PIN,
        "zone_class",
        "building_age",
        "is_llc_owner",
        "nearby_demo_count_2yr",
    ]
    actual_df = top_list.model_top_parcels_per_area(
        spark, city, settings=FEW_TREES
    ).orderBy("area_rank", "rank_in_area")
    assert actual_df.select(*columns).collect() == [
        tuple(row[name] for name in columns) for row in expected
    ]


def test_top_list_is_compared_with_cohort_and_all_homes(
    spark, city, features, riskiest
):
    stats = {
        row[:2]: row
        for row in top_list.model_top_list_vs_cohort(
            spark, city, settings=FEW_TREES
        ).collect()
    }
    top_stats = stats["top_list", "land_ratio"]
    ratios = [row.land_ratio for row in riskiest if row.land_ratio is not None]
    assert [top_stats.p25, top_stats.median, top_stats.p75] == pytest.approx(
        np.quantile(ratios, [0.25, 0.5, 0.75]).tolist()
    )
    assert stats["cohort", "land_ratio"].median == pytest.approx(
        features.agg(F.median("land_ratio")).first()[0]
    )
    residential_filter = "city = 'TARNWICK' AND deleted_at IS NULL AND geom_2025 IS NOT NULL AND property_class LIKE '2%'"
    assert run_sql(city, f"SELECT count(*) FROM parcels WHERE {residential_filter}")[
        1
    ] == [(stats["all_homes", "is_vacant"].value_count,)]


def test_validation_sample_is_summarised_by_area(spark, city, scores, riskiest):
    scores_by_group = defaultdict(list)
    for row in (
        modelling.model_validation_export(spark, city, settings=FEW_TREES)
        .filter(F.col(LABEL) == 1)
        .collect()
    ):
        scores_by_group["known_demolition", row.community_area or "UNKNOWN"].append(
            scores[row.pin14]
        )
    for row in riskiest[:10]:
        scores_by_group["false_positive", row.community_area or "UNKNOWN"].append(
            scores[row.pin14]
        )
    actual = collect_sorted_rows(
        top_list.validation_sample_by_area(spark, city, settings=FEW_TREES)
    )
    assert_same_rows(
        actual,
        [
            (*key, len(values), float(np.median(values)))
            for key, values in scores_by_group.items()
        ],
    )
    assert sum(count for _, _, count, _ in actual) == 40


def test_top_list_reasons_are_largest_positive_contributions_per_parcel(
    spark, city, model, features, riskiest
):
    contributions = dict(
        collect_sorted_rows(model.explain(features), PIN, "contributions")
    )
    expected = []
    for risk_rank, row in enumerate(riskiest, start=1):
        top_contributions = sorted(
            zip(contributions[row.pin14], model.encoder.feature_names), reverse=True
        )[:3]
        expected += [
            (risk_rank, reason_rank, row.pin14, name)
            for reason_rank, (value, name) in enumerate(top_contributions, 1)
            if value > 0
        ]
    assert (
        collect_sorted_rows(
            top_list.top_list_reasons(spark, city, settings=FEW_TREES),
            "risk_rank",
            "reason_rank",
            PIN,
            "feature",
        )
        == expected
    )
