"""Exact Jaccard self-join on word shingles that uses set relations to avoid redundant comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017:

1. Identical sets are deduplicated, and likely near-duplicates are grouped into families (``shingles``).
2. Inverted lists with positional block skipping generate candidate family pairs (``prefix_index``).
3. Overlaps between members are derived from the overlaps of their family leaders (``bundles``).

Long lists and large families are split into bounded chunks, so no single task processes a large group.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.bundles import (
    BUNDLE_SCHEMA,
    CLOSE,
    LEADER,
    build_bundles,
    compare_bundles,
)
from lotwatch.llm.prefix_index import candidate_family_pairs
from lotwatch.llm.shingles import build_set_profiles
from lotwatch.llm.tables import materialize, select_texts
from lotwatch.operators.components import connected_components
from lotwatch.operators.frames import skew_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
GROUP_SIZE = 1024
_SHINGLES_PER_BUNDLE = 1 << 20
_BITMAP_WORDS = 1 << 19


class JaccardJoin:
    """Links documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    A set holds the distinct shingles of ``width`` words, split on ASCII whitespace with A to Z lowercased.
    Shingles are compared by 64-bit hash, and a shorter text is a single shingle. Null texts and texts without
    words have an empty set and no links. Rows with a null ``doc_id`` also have no links, and rows that share
    an id form one node. ``group_size`` is the number of sets a task holds at once; it does not affect results.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        group_size: int = GROUP_SIZE,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100.")
        self._percent = percent
        texts_df = select_texts(documents).withColumn("text_hash", F.hash("text"))
        self._profiles = materialize(build_set_profiles(texts_df, width, percent))
        valid_df = self._profiles.filter(
            (F.col("size") > 0) & F.col("doc_id").isNotNull()
        )
        self._sets = materialize(
            valid_df.groupBy("fingerprint", "family", "size", "oddness").agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("text_hash", "doc_id").alias("text_hash"),
                F.count("*").alias("copies"),
            )
        )
        self._across = materialize(
            candidate_family_pairs(valid_df, percent, group_size)
        )
        assignments_df = materialize(self._seat_members(group_size))
        self._bundles = materialize(
            _prefilter_by_bitmap(texts_df, assignments_df, "doc_id")
            .join(assignments_df, ["doc_id", "text_hash"])
            .distinct()
            .repartition("family", "part")
            .sortWithinPartitions("family", "part", F.desc("leads"), "doc_id")
            .mapInArrow(
                partial(build_bundles, width=width, percent=percent), BUNDLE_SCHEMA
            )
        ).withColumn("bundle", F.struct("weight", "family", "part", "kind"))
        self_pairs_df = self._bundles.filter(F.col("kind") == LEADER).select(
            F.col("family").alias("a"), F.col("family").alias("b")
        )
        self._family_pairs = self._across.union(self_pairs_df)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with the same non-empty set)."""
        return self._per_row(
            self._sets.select("fingerprint", F.col("doc_id").alias("set_id")), "set_id"
        )

    def links(self) -> DataFrame:
        """Return every link ``a < b`` between distinct sets, identified by ``set_id``, with its ``similarity``."""
        unlabelled_df = self._bundles.withColumn("label", F.lit(None).cast("long"))
        return self._compare(
            _candidate_bundle_pairs(self._family_pairs, unlabelled_df), True
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        All sets are first compared with the leaders only. Other bundle pairs are compared only if their
        members are not all connected yet, so a large cluster of near-duplicates takes linear time.
        """
        is_leader = F.col("kind") == LEADER
        leader_pairs_df = _candidate_bundle_pairs(
            self._across,
            self._bundles.withColumn(
                "label", F.when(~is_leader, F.lit(0).cast("long"))
            ),
        )
        leader_edges_df = self._bundles.filter(F.col("kind") == CLOSE).select(
            "leader_id", F.explode("sets.ids")
        )
        edges_df = (
            self._compare(leader_pairs_df, False)
            .drop("similarity")
            .union(leader_edges_df)
        )
        components_df = materialize(connected_components(edges_df).drop("size"))

        component = F.coalesce("component", "node")
        member_bundles_df = (
            self._bundles.filter(~is_leader)
            .select("family", "bundle", F.explode("sets.ids").alias("node"))
            .join(components_df, "node", "left")
            .groupBy("family", "bundle")
            .agg(
                F.when(F.min(component) == F.max(component), F.min(component)).alias(
                    "label"
                )
            )
        )
        new_edges_df = materialize(
            self._compare(
                _candidate_bundle_pairs(
                    self._family_pairs, materialize(member_bundles_df)
                ),
                False,
            ).drop("similarity")
        )
        if not new_edges_df.isEmpty():
            components_df = connected_components(
                new_edges_df.union(components_df)
            ).drop("size")

        labelled_df = self._sets.withColumnRenamed("doc_id", "node").join(
            components_df, "node", "left"
        )
        return self._per_row(
            labelled_df.select("fingerprint", component.alias("component_id")),
            "component_id",
        )

    def _per_row(self, lookup_df: DataFrame, id_col: str) -> DataFrame:
        joined_df = skew_join(
            self._profiles.select("doc_id", "size", "fingerprint"),
            lookup_df,
            ["fingerprint"],
            "left",
        )
        resolved_id = F.when(F.col("doc_id").isNotNull(), F.coalesce(id_col, "doc_id"))
        return joined_df.select(
            "doc_id", F.col("size").alias("n_shingles"), resolved_id.alias(id_col)
        )

    def _seat_members(self, group_size: int) -> DataFrame:
        """Partition each family that needs comparing, replicating its leader (most typical set) to every partition."""
        leader_key = F.struct(
            "oddness", (-F.col("copies")).alias("rarity"), "doc_id", "text_hash", "size"
        )
        families_df = self._sets.groupBy("family").agg(
            F.count("*").alias("n"),
            F.sum("size").alias("shingles"),
            F.min(leader_key).alias("leader"),
        )
        paired_df = self._across.select(
            F.explode(F.array("a", "b")).alias("family"), F.lit(True).alias("paired")
        ).distinct()
        load = F.greatest(
            F.col("n") / group_size,
            (F.col("shingles") + F.col("n") * F.col("leader.size"))
            / _SHINGLES_PER_BUNDLE,
        )
        candidates_df = (
            families_df.join(paired_df, "family", "left")
            .filter("paired OR n > 1")
            .withColumn("parts", F.ceil(load))
        )

        is_leader = (F.col("doc_id") == F.col("leader.doc_id")) & (
            F.col("text_hash") == F.col("leader.text_hash")
        )
        partition_ids = F.when(
            is_leader, F.sequence(F.lit(0), F.col("parts") - 1)
        ).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), "parts")))
        return skew_join(self._sets, candidates_df, ["family"]).select(
            "doc_id",
            "text_hash",
            "family",
            is_leader.alias("leads"),
            F.explode(partition_ids).alias("part"),
        )

    def _compare(self, pairs_df: DataFrame, every_link: bool) -> DataFrame:
        """Compare bundle pairs, joining the smaller bundle first so the larger one is shuffled only once."""
        pairs_df = materialize(pairs_df)
        keys_df = pairs_df.select(F.explode(F.array("light", "heavy")).alias("bundle"))
        bundles_df = _prefilter_by_bitmap(
            self._bundles.select("bundle", "sets"), keys_df, "bundle"
        )
        joined_df = pairs_df.join(bundles_df.toDF("light", "left"), "light").join(
            bundles_df.toDF("heavy", "right"), "heavy"
        )
        compare = partial(compare_bundles, percent=self._percent, every_link=every_link)
        return joined_df.select("left", "right").mapInArrow(
            compare, "a long, b long, similarity double"
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each connected component, preserving all columns."""
    components_df = JaccardJoin(documents, width, percent).components()
    duplicates_df = materialize(
        components_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    canonical_df = documents.join(
        duplicates_df, documents["doc_id"] == duplicates_df["doc_id"], "anti"
    )
    return canonical_df.dropDuplicates(["doc_id", "text"])


def _candidate_bundle_pairs(
    family_pairs_df: DataFrame, bundles_df: DataFrame
) -> DataFrame:
    """Return bundle pairs ``light <= heavy`` from candidate families, except those sharing a non-null ``label``.

    Labels are joined and filtered before bundles, so the excluded pairs are never generated.
    """
    labels_df = bundles_df.select("family", "label").distinct()
    pairs_df = family_pairs_df.join(labels_df.toDF("a", "a_label"), "a").join(
        labels_df.toDF("b", "b_label"), "b"
    )
    pairs_df = pairs_df.filter(~(F.col("a_label") == F.col("b_label")).eqNullSafe(True))
    for side in "ab":
        side_df = bundles_df.select(
            F.struct("family", "label").alias("class"),
            F.col("bundle").alias(f"{side}_bundle"),
        )
        pairs_df = pairs_df.withColumn(
            "class",
            F.struct(
                F.col(side).alias("family"), F.col(f"{side}_label").alias("label")
            ),
        )
        pairs_df = pairs_df.join(side_df, "class")
    unique_pairs_df = pairs_df.filter(
        (F.col("a") < F.col("b")) | (F.col("a_bundle") <= F.col("b_bundle"))
    )
    return unique_pairs_df.select(
        F.least("a_bundle", "b_bundle").alias("light"),
        F.greatest("a_bundle", "b_bundle").alias("heavy"),
    )


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` by a fixed-size bitmap of ``keys_df`` to reduce a join's shuffle. May keep false positives."""
    word_idx = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, hash({key}))")
    bitmap_df = keys_df.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (word_idx == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )
