"""Active parcels as two narrow tables shared by all features, each built lazily in a single scan."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.cohort import active_parcels, cohort_requirements
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import LinkTargets
from lotwatch.functions.geometry import shape_id
from lotwatch.operators.frames import skew_join
from lotwatch.operators.grid import with_bbox
from lotwatch.operators.spatial import prepared_shape_centroid
from lotwatch.session import as_table
from lotwatch.study import Study


class ParcelRoll:
    def __init__(self, parcels: DataFrame, study: Study):
        self._study = study
        self._rows = active_parcels(parcels, study).select(
            PIN,
            "address",
            F.when(F.col("geom_2025").isNotNull(), shape_id("geom_2025")).alias("lot"),
            F.col("geom_2025").alias("geom"),
            reduce(and_, cohort_requirements(study).values()).alias("in_cohort"),
        )
        self._tables: dict[str, DataFrame] = {}
        self._storing = {"parcels": Lock(), "lots": Lock()}

    def parcels(self) -> DataFrame:
        """Return ``pin14``, ``address``, ``lot`` and ``in_cohort`` for each active parcel."""
        return self._once("parcels", lambda: self._rows.drop("geom"))

    def outlines(self, cohort_only: bool = False) -> DataFrame:
        """Return each distinct ``lot`` with its ``geom``, prepared for spatial joins."""
        return (
            self._lots()
            .filter(F.col("in_cohort") | F.lit(not cohort_only))
            .drop("in_cohort", "centroid")
        )

    def cohort_centroids(self) -> DataFrame:
        """Return ``lot`` and ``centroid`` for cohort lots with a positive area."""
        return (
            self._lots()
            .filter("in_cohort AND centroid.area > 0")
            .select("lot", "centroid")
        )

    def to_parcels(self, lot_df: DataFrame) -> DataFrame:
        """Expand lot-level rows to parcel level, replacing ``lot`` with each parcel's ``pin14``."""
        return skew_join(self.parcels().select(PIN, "lot"), lot_df, ["lot"]).drop("lot")

    def targets(self) -> LinkTargets:
        """Build link targets like ``LinkTargets.on_roll``, reusing the shared tables."""
        lots = self.parcels().select(PIN, "lot").dropna()
        return LinkTargets(
            self.parcels(),
            lots,
            self._study.tolerance_ft,
            pins_repeat=False,
            outlines=self.outlines(),
        )

    def _lots(self) -> DataFrame:
        def build() -> DataFrame:
            distinct_lots = (
                self._rows.dropna(subset="lot")
                .groupBy("lot", "geom")
                .agg(F.bool_or("in_cohort").alias("in_cohort"))
            )
            return with_bbox(distinct_lots, "geom").withColumn(
                "centroid", prepared_shape_centroid("geom")
            )

        return self._once("lots", build)

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._storing[name]:
            if name not in self._tables:
                self._tables[name] = as_table(build())
        return self._tables[name]
