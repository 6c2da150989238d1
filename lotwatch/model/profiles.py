"""Two profiles of demolition: development-driven teardowns and distress-driven clearances."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, PIN
from lotwatch.model.encoding import numeric_summary, unpivot_numeric_features
from lotwatch.operators.sampling import SEED
from lotwatch.session import materialize

# Development pressure features, followed by distress features.
PROFILE_FEATURES = (
    "land_ratio",
    "land_val_change_pct",
    "building_age",
    "nearby_new_construction_count",
    "is_llc_owner",
    "has_open_violation",
    "is_vacant",
    "in_tax_sale",
)

MAX_ITERATIONS = 300


def cluster_demolition_profiles(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Cluster the demolished parcels of a materialized feature table into two profiles with k-means.

    Returns ``pin14``, its ``standardised`` features, its ``profile`` (0 for the cluster with the
    smallest PIN) and its ``distance`` from the cluster centroid. Nulls are imputed with the medians
    of the full table.
    """
    medians = {
        row.feature: row.median
        for row in numeric_summary(features, PROFILE_FEATURES).collect()
    }
    imputed = features.filter(F.col(LABEL) == 1).select(
        PIN,
        *(
            F.coalesce(name, F.lit(medians.get(name, 0.0))).alias(name)
            for name in PROFILE_FEATURES
        ),
    )
    nonconstant_stats = (
        unpivot_numeric_features(imputed, names=PROFILE_FEATURES)
        .groupBy("feature")
        .agg(
            F.avg("value"),
            F.stddev_pop("value"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
        .collect()
    )
    scaled = {
        name: (F.col(name) - mean) / stddev
        for name, mean, stddev, _ in nonconstant_stats
    }
    vector = F.array(*(scaled.get(name, F.lit(0.0)) for name in PROFILE_FEATURES))
    standardised = materialize(imputed.select(PIN, vector.alias("standardised")))

    if nonconstant_stats:
        points = standardised.withColumn("features", array_to_vector("standardised"))
        k_means = KMeans(
            k=2,
            seed=seed,
            initSteps=4,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster",
        )
        clustered = k_means.fit(points).transform(points).drop("features")
    else:
        clustered = standardised.withColumn("cluster", F.lit(0))

    mean = F.array(
        *(F.avg(F.col("standardised")[i]) for i in range(len(PROFILE_FEATURES)))
    )
    centroids = clustered.groupBy("cluster").agg(
        mean.alias("mean"), F.min(PIN).alias("first_pin")
    )
    squared_diffs = F.zip_with(
        "standardised", "mean", lambda value, centre: (value - centre) ** 2
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        PIN,
        "standardised",
        (F.col("first_pin") != standardised.agg(F.min(PIN)).scalar())
        .cast("int")
        .alias("profile"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
