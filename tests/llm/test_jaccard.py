from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.jaccard import JaccardJoin, drop_near_duplicates
from lotwatch.llm.prefix_index import size_compatible_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    whitespace_tokenize,
)


def brute_force_jaccard(texts: dict, width: int, percent: int):
    """Return similarity edges between distinct shingle sets, and each document's set size and connected component."""
    shingle_sets, canonical_ids = {}, {}
    for doc_id, words in sorted(
        (doc_id, whitespace_tokenize(text)) for doc_id, text in texts.items()
    ):
        shingle_sets[doc_id] = frozenset(
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        )
        canonical_ids.setdefault(shingle_sets[doc_id], doc_id)
    edges, components = {}, {
        doc_id: canonical_ids[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    for (x, a), (y, b) in itertools.combinations(canonical_ids.items(), 2):
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(
            x & y
        ) >= percent * len(x | y):
            edges[a, b] = len(x & y) / len(x | y)
            low, high = sorted((components[a], components[b]))
            components = (
                {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
                if low < high
                else components
            )
    return edges, [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    "width, percent, group_size", [(3, 90, 1024), (5, 80, 7), (1, 55, 5)]
)
def test_links_and_components_match_brute_force(spark, width, percent, group_size):
    rng = random.Random(width)
    base_words = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 90)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(200)),
    ]
    texts += [shared_prefix + generate_words(rng, rng.randrange(30)) for _ in range(80)]
    texts += [generate_words(rng, rng.randrange(12), 4) for _ in range(120)]
    for original in (generate_words(rng, rng.randrange(5, 200)) for _ in range(40)):
        texts += [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(3)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS + ["SAME\ttext"]
    rng.shuffle(texts)

    expected_edges, expected_components = brute_force_jaccard(
        dict(enumerate(texts)), width, percent
    )
    join = JaccardJoin(create_documents_df(spark, texts), width, percent, group_size)
    assert sorted(map(tuple, join.components().collect())) == expected_components
    assert sorted(map(tuple, join.links().collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected_edges.items()
    )
    assert (
        sorted(map(tuple, join.members().collect()))
        == brute_force_jaccard(dict(enumerate(texts)), width, 100)[1]
    )


def test_query_matches_brute_force(spark, city):
    texts = dict(
        spark.read.parquet(f"{city}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        sorted(map(tuple, queries.near_duplicate_components(spark, city).collect()))
        == brute_force_jaccard(texts, 3, 90)[1]
    )


def test_size_filter_returns_exactly_the_compatible_pairs():
    list_ids, sizes, max_sizes = (
        np.random.default_rng(1).integers([0, 10, 8], [4, 20, 22], (300, 3)).T
    )
    actual = [
        tuple(sorted(pair))
        for x, y in size_compatible_pairs(list_ids, sizes, max_sizes)
        for pair in zip(x, y)
    ]
    all_pairs = itertools.combinations(range(300), 2)
    assert sorted(actual) == [
        (x, y)
        for x, y in all_pairs
        if list_ids[x] == list_ids[y]
        and sizes[x] <= max_sizes[y]
        and sizes[y] <= max_sizes[x]
    ]


def test_comparisons_are_bounded_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_compare = JaccardJoin._compare
    base_words = generate_words(rng, 200)

    def count_and_compare(join, pairs_df, every_link):
        pair_counts.append(pairs_df.count())
        return original_compare(join, pairs_df, every_link)

    monkeypatch.setattr(JaccardJoin, "_compare", count_and_compare)
    join = JaccardJoin(
        create_documents_df(
            spark,
            [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(10_000)],
        ),
        3,
        90,
        50,
    )
    assert join.components().agg(F.max("component_id")).first()[0] == 0
    assert (
        join._bundles.agg(F.max(F.size("sets.ids"))).first()[0] < 100
        and sum(pair_counts) < 3000
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, "twice"),
        (3, "twice"),
        (None, "twice"),
        (4, None),
        (5, None),
        (6, "Twice"),
    ]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        row.doc_id or 0 for row in deduplicated_df.select("doc_id").collect()
    ) == [0, 1, 3, 4, 5]
    assert JaccardJoin(create_documents_df(spark, [])).components().count() == 0
