from __future__ import annotations

import random
import re

import pytest

from lotwatch.llm import queries
from lotwatch.llm.licenses import block_stride, find_licenses
from lotwatch.llm.notices import PHRASES, TEMPLATES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_license_matches(texts, percent):
    for doc_id, words in enumerate(map(words_of, texts)):
        for template_id, (label, notice) in enumerate(TEMPLATES):
            template_words = words_of(notice)
            stride = block_stride(len(words_of(notice)))
            template_bigrams = set(zip(template_words, template_words[1:]))
            for start in range(0, len(words) - 1, stride):
                block = words[start : start + 2 * stride + 1]
                overlap = len(template_bigrams & set(zip(block, block[1:])))
                if 100 * overlap >= percent * len(template_bigrams):
                    yield doc_id, label, template_id, start, start + len(
                        block
                    ) - 1, overlap / len(template_bigrams)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_find_licenses_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = list(EDGE_CASE_TEXTS)
    for _, notice in TEMPLATES * 6:
        edited_notice = apply_random_edits(rng, notice.split(), rng.randrange(4))
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(150))
                + edited_notice
                + generate_words(rng, rng.randrange(40))
            )
        )
    actual = sorted(
        map(
            tuple,
            find_licenses(create_documents_df(spark, texts), percent=percent).collect(),
        )
    )
    assert (
        actual == sorted(brute_force_license_matches(texts, percent))
        and len(actual) > 50
    )


def test_report_counts_phrases_and_adds_labels(spark, tmp_path):
    # Synthetic license notices.
    expected_labels = {
        "MIT_License! mit\nlicense apache license": "apache,mit",
        "mİt license, émit license, mit licenses, general public": "",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED": "all-rights-reserved,cc-by-nc",
        "mit " * 200_000 + "GNU Lesser General Public License": "gpl,lgpl",
        "all rights reserved " * 20_000: "all-rights-reserved",
    }
    texts = [*expected_labels, *EDGE_CASE_TEXTS]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.license_report(spark, tmp_path)
    actual = collect_by_id(report_df)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        labels_by_pos = {
            pos: label
            for label, phrase in PHRASES
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        expected_stats = (
            len(words),
            len(labels_by_pos),
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
        )
        assert actual[doc_id][1:] == (
            *expected_stats,
            ",".join(sorted(set(labels_by_pos.values()))),
            expected_labels.get(text, ""),
            bool(expected_labels.get(text)),
        )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert find_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two words"):
        find_licenses(create_documents_df(spark, []), [("short", "word")])
