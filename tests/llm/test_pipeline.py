from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwatch.llm.pieces import PieceModel
from lotwatch.llm.tables import read_table, materialize
from lotwatch.llm.tokenization import decode
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.llm.test_jaccard import brute_force_jaccard


def test_each_stage_filters_expected_documents(spark, city):
    docs_df = read_table(spark, city, "documents")
    retained_ids = {}
    labels = collect_by_id(read_table(spark, city, "labels"))
    texts = dict(docs_df.select("doc_id", "text").collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, city))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, retained_ids[name] = result_df, set(
            collect_by_id(result_df.select("doc_id"))
        )

    def retention_rate(input_ids, output_ids, label, value):
        matching_ids = {
            doc_id
            for doc_id in input_ids
            if doc_id in labels and labels[doc_id][label] == value
        }
        return len(matching_ids & output_ids) / len(matching_ids)

    assert retention_rate(texts, retained_ids["toxicity"], "toxic", 1) < 0.15
    assert retention_rate(texts, retained_ids["toxicity"], "toxic", 0) > 0.99
    assert (
        retention_rate(retained_ids["toxicity"], retained_ids["quality"], "quality", 0)
        < 0.05
    )
    assert (
        retention_rate(retained_ids["toxicity"], retained_ids["quality"], "quality", 1)
        > 0.98
    )
    components = brute_force_jaccard(
        {doc_id: texts[doc_id] for doc_id in retained_ids["quality"]}, 5, 80
    )[1]
    assert (
        retained_ids["near_duplicates"]
        == {component for *_, component in components}
        < retained_ids["quality"]
    )
    items = [row.text for row in read_table(spark, city, "benchmark").collect()]
    contaminated_ids = {
        doc_id
        for doc_id in retained_ids["near_duplicates"]
        if any(item in texts[doc_id] for item in items)
    }
    assert (
        contaminated_ids
        and retained_ids["decontamination"]
        == retained_ids["near_duplicates"] - contaminated_ids
    )

    decoded_df = corpus_pipeline.run(spark, city).select(
        "doc_id", decode("token_ids", PieceModel.load(spark))
    )
    assert dict(decoded_df.collect()) == {
        doc_id: texts[doc_id] for doc_id in retained_ids["decontamination"]
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    invalid_utf8_col = F.when(
        F.col("doc_id") == 4, F.lit(b"a\xff\xc3").cast("string")
    ).otherwise(F.col("text"))
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, "long " * 50_000], [*range(8), 7, None]
    ).withColumn("text", invalid_utf8_col)
    result_df = stage(spark, docs_df, str(data_dir / "sf0.001"))
    assert result_df.columns == (
        ["doc_id", "token_ids", "n_tokens"]
        if name == "tokenization"
        else docs_df.columns
    )
    assert result_df.count() in {"near_duplicates": [9], "quality": range(11)}.get(
        name, [10]
    )
    assert stage(spark, docs_df.limit(0), str(data_dir / "sf0.001")).count() == 0
