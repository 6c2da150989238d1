from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.dimension_scan import (
    column_blocks,
    distance_fraction_bounds,
    filter_candidate_pairs,
)
from lotwatch.llm.neighbours import SearchSettings, VectorIndex


def create_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )
    return df.withColumns(
        dict.fromkeys(["id", "vector", "list", "score"], F.lit("other"))
    )


def recall(result_df, ids, vectors, k) -> float:
    """Return mean recall@k, asserting that each query has k correctly ranked rows with exact scores."""
    rows_by_query = defaultdict(list)
    pos_by_id = {vec_id: pos for pos, vec_id in enumerate(ids)}
    recalls = []
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert set(rows_by_query) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[pos_by_id[query_id]]).sum(1)
        scores[pos_by_id[query_id]] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[pos_by_id[row.vec_id]] for row in rows], rel=1e-12
        )
        recalls.append(
            np.isin(
                [row.vec_id for row in rows], ids[np.lexsort((ids, -scores))[:k]]
            ).mean()
        )
    return np.mean(recalls)


def test_recall_on_sample_data(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").toArrow()
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(queries.nearest_neighbours(spark, data_dir / "sf0.1"), ids, vectors, 20)
        >= 0.93
    )


def test_cell_size_and_recall_with_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, vectors.tolist())
    index = VectorIndex.build(embeddings_df, SearchSettings(block_values=4000))
    assert (
        index.lists.groupBy("cell")
        .agg(F.sum(F.size("ids")).alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 150
    )
    assert (
        recall(
            index.search(embeddings_df.filter("vec_id % 20 = 0"), 10),
            np.arange(3000),
            vectors,
            10,
        )
        >= 0.93
    )


def test_prunes_most_candidates_before_last_block():
    rng = np.random.default_rng(2)
    query_vectors = rng.normal(size=(50, 128))
    vectors = rng.normal(size=(2000, 128))
    vectors[:500] = np.repeat(query_vectors, 10, axis=0) + 0.7 * vectors[:500]
    scores = query_vectors @ vectors.T
    fraction_bounds = distance_fraction_bounds(128, 16, 0.002)
    score_thresholds = np.sort(scores)[:, -10]
    args = (
        query_vectors,
        score_thresholds,
        column_blocks(vectors, 16),
        (vectors**2).sum(1),
    )
    assert (
        len(filter_candidate_pairs(*args, fraction_bounds[:3])[0]) < 0.05 * scores.size
    )
    pairs = filter_candidate_pairs(*args, fraction_bounds)
    assert len(pairs[0]) >= 490 and (scores[pairs] >= score_thresholds[pairs[0]]).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
        [9.0, 9.0],
    ]
    valid_vectors = [[1.0, 0.0], [2.0, 0.0], [2.0, 0.0], [2.0, 0.0], [-1e100, 1.0]]
    embeddings_df = create_embeddings_df(
        spark, valid_vectors + invalid_vectors, [0, 2, 1, 1, 3, *range(4, 11), None]
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id IN (0, 4, 6, 8)"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1e100),
    ]
    assert (
        VectorIndex.build(create_embeddings_df(spark, []))
        .search(embeddings_df, 5)
        .count()
        == 0
    )
