from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.sharding import hilbert_shards, with_hilbert_index, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df


def assert_contiguous_shards(rows, num_shards):
    """Assert that shards follow Hilbert curve order with consecutive slots, and return the rows grouped by shard."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return rows_by_shard


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells_df = spark.createDataFrame(
        [(c,) for c in itertools.product(range(2**bits), repeat=dimensions)],
        "cell array<int>",
    )
    rows = sorted(
        with_hilbert_index(cells_df, "cell", dimensions, bits).collect(),
        key=lambda row: row.curve_index,
    )
    assert [row.curve_index for row in rows] == list(range(len(rows)))
    assert (np.abs(np.diff([row.cell for row in rows], axis=0)).sum(1) == 1).all()


def test_query_balances_shards_without_python_udfs(spark, city):
    result_df = queries.document_shards(spark, city)
    actual = collect_by_id(result_df)
    assert np.ptp(list(map(len, assert_contiguous_shards(actual.values(), 8)))) <= 1
    for row in spark.read.parquet(f"{city}/documents.parquet").collect():
        assert actual[row.doc_id][1:4] == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            "rows",
        )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_cell_is_split_by_weight_regardless_of_partitioning(
    spark, like_a_cluster
):
    df = spark.range(1003).select(
        F.col("id").alias("doc_id"),
        F.expr("IF(id % 3 = 0, id, NULL) AS x"),
        F.expr("NULLIF(id % 50, 7) AS size"),
    )
    rows = hilbert_shards(df, ["x"], 7, weight="size").collect()
    shard_weights = np.array(
        [
            sum(row.size or 0 for row in shard_rows)
            for shard_rows in assert_contiguous_shards(rows, 7)
        ]
    )
    assert np.abs(shard_weights - shard_weights.mean()).max() <= 49
    assert set(rows) == set(
        hilbert_shards(df.repartition(5), ["x"], 7, weight="size").collect()
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "format_string('%02d', id DIV 64) AS y"
    )
    write_shards(
        hilbert_shards(df, ["x", "y"], 4), str(tmp_path / "shards"), rows_per_file=64
    )
    files = [
        pq.ParquetFile(path).read().to_pandas()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, files)) == 4096
    for column, value in (("x", 20**3), ("y", "41")):
        assert (
            np.mean(
                [file[column].min() <= value <= file[column].max() for file in files]
            )
            < 0.25
        )


def test_handles_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, [None, 1, 2, 3, 4, 5, 6, 7, 7]
    ).withColumn("shard", F.lit(None).cast("string"))
    sharded_df = hilbert_shards(docs_df, ["text", "shard", "row"], 12)
    assert sharded_df.columns == [*docs_df.columns[:-1], "curve_index", "shard", "slot"]
    assert (
        sorted(map(len, assert_contiguous_shards(sharded_df.collect(), 12)))
        == [0] * 3 + [1] * 9
    )
    assert (
        hilbert_shards(
            create_documents_df(spark, []), ["text"], 3, weight="doc_id"
        ).count()
        == 0
    )
