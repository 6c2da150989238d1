from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import queries
from lotwatch.llm.decontamination import closest_match, with_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best_match = (len(pattern), -1)
    for end, text_symbol in enumerate(text):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != text_symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert closest_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent, index_bytes", [(20, 10**6), (35, 900)])
def test_finds_all_matches_within_edit_distance_threshold(spark, percent, index_bytes):
    rng = random.Random(percent)
    items = [
        generate_words(rng, length, 30) for length in (8, 9, 10, 14, 15, 22, 37, 70, 90)
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        edited_item = apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        texts.append(
            generate_words(rng, rng.randrange(9), 30)
            + edited_item
            + generate_words(rng, rng.randrange(9), 30)
        )
    docs_df = create_documents_df(spark, [" ".join(words) for words in texts])
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = collect_by_id(
        with_leaks(
            docs_df, benchmark_df, error_percent=percent, max_index_bytes=index_bytes
        )
    )
    for doc_id, words in enumerate(texts):
        matches = [
            (*reference_edit_distance(item, words), item_id, len(item) * percent // 100)
            for item_id, item in enumerate(items)
        ]
        assert actual[doc_id].leaks == sorted(
            (dist, item_id, end)
            for dist, end, item_id, max_dist in matches
            if dist <= max_dist
        )
    assert 30 < sum(bool(row.leaks) for row in actual.values()) < 145


def test_handles_edge_case_rows(spark):
    # Synthetic benchmark question.
    item = "Which of the seven blue otters wrote the letter to Élise first?"
    reformatted_item = (
        "“WHICH of the seven-blue otters,\nwrote the letter to éLISE first”"
    )
    item_halves = ["Which of the seven blue otters", "wrote the letter to Élise first?"]
    texts = [
        reformatted_item,
        "filler " * 300_000 + item,
        (item + " ") * 5000,
        *item_halves,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "same text"), (None, item)],
    )
    actual = collect_by_id(
        with_leaks(
            create_documents_df(spark, texts)
            .coalesce(1)
            .sortWithinPartitions("doc_id"),
            benchmark_df,
        ).drop("text")
    )
    assert [
        [leak.item_id for leak in actual[doc_id].leaks] for doc_id in range(len(texts))
    ] == [[None, 1]] * 3 + [[]] * 11
    assert with_leaks(create_documents_df(spark, []), benchmark_df).count() == 0
    assert (
        with_leaks(create_documents_df(spark, [item]), create_benchmark_df(spark, []))
        .first()
        .leaks
        == []
    )


def test_query_flags_all_verbatim_matches_in_sample_data(spark, city):
    items = [
        row.text for row in spark.read.parquet(f"{city}/benchmark.parquet").collect()
    ]
    rows = spark.read.parquet(f"{city}/documents.parquet").collect()
    verbatim_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, city).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )
