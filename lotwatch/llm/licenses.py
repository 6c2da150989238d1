"""Licence notice detection with an exact set-similarity join, using only built-in DataFrame functions.

Templates and text blocks are represented as token sets. Tokens are word bigrams, because short
notices of different licences share nearly all their unigrams. With tokens ordered by ascending
frequency, the prefix, length and positional filters (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008) prune almost all block-template pairs with no false negatives.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.notices import PHRASES, TEMPLATES
from lotwatch.llm.tables import select_texts
from lotwatch.operators.frames import with_column_once

CONTAINMENT_PERCENT = 80

# Split lowercased text on non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PREFIX_ENTRIES_SCHEMA = "array<struct<token: string, stride: int, at: int, template: int, label: string, wanted: array<string>, need: int>>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Find every text block that contains at least ``percent`` of the tokens of a ``(label, text)`` template.

    Returns ``doc_id``, ``label``, ``template`` (its index in the list), the block's zero-based ``first_word``
    and ``last_word``, and the ``containment``. Blocks overlap by half and are more than twice as long as the
    templates they are compared with, so a notice fits within one block regardless of its position or line
    breaks. Null and empty texts match nothing, and duplicate rows produce duplicate matches.

    The texts are read twice and never shuffled. Only the templates are broadcast.
    """
    template_words = [
        [word for word in re.split(_SEPARATOR_PATTERN, text.lower()) if word]
        for _, text in templates
    ]
    if (
        not 0 < percent <= 100
        or not template_words
        or min(map(len, template_words)) < 2
    ):
        raise ValueError(
            "percent must be from 1 to 100, and there must be templates, each of two words or more."
        )
    token_sets = [
        {f"{first} {second}" for first, second in zip(words, words[1:])}
        for words in template_words
    ]
    tokenized_df = with_column_once(
        with_words(documents), "tokens", _bigrams(F.col("words"))
    ).select("doc_id", "tokens")
    order = _rank_tokens_by_frequency(tokenized_df, sorted(set().union(*token_sets)))

    prefix_entries = []
    for template_idx, (label, _) in enumerate(templates):
        tokens = sorted(token_sets[template_idx], key=order.get)
        min_overlap = -(-percent * len(tokens) // 100)
        base_entry = dict(
            stride=block_stride(len(template_words[template_idx])),
            template=template_idx,
            label=label,
            wanted=tokens,
            need=min_overlap,
        )
        prefix_entries += [
            dict(base_entry, token=token, at=pos)
            for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
        ]
    prefixes_df = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(prefix_entries)), _PREFIX_ENTRIES_SCHEMA))
    )

    n_block_tokens, n_template_tokens, min_overlap = (
        F.size("held"),
        F.size("wanted"),
        F.col("need"),
    )
    block_prefix = F.slice(
        "held",
        1,
        F.greatest(
            n_block_tokens - min(entry["need"] for entry in prefix_entries) + 1,
            F.lit(0),
        ),
    )
    candidates_df = (
        _candidate_blocks(tokenized_df, prefix_entries, order)
        .select("*", F.posexplode(block_prefix).alias("position", "token"))
        .join(F.broadcast(prefixes_df), ["token", "stride"])
        .filter(n_block_tokens >= min_overlap)
        .filter(
            F.least(n_block_tokens - F.col("position"), n_template_tokens - F.col("at"))
            >= min_overlap
        )
    )
    # A pair can join on several tokens; deduplicate by keeping the row for its rarest shared token.
    return (
        with_column_once(candidates_df, "shared", F.array_intersect("wanted", "held"))
        .filter(
            (F.size("shared") >= min_overlap) & (F.get("shared", 0) == F.col("token"))
        )
        .select(
            "doc_id",
            "label",
            "template",
            "first_word",
            "last_word",
            (F.size("shared") / n_template_tokens).alias("containment"),
        )
    )


def find_phrases(
    documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and exact phrase matches as ``places`` (``word``, ``label``)."""
    words = F.col("words")

    def match_phrase(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            F.sequence(F.lit(1), F.size(words)),
            lambda pos: F.slice(words, pos, len(phrase)) == F.lit(phrase),
        )
        matches = F.transform(
            starts,
            lambda pos: F.struct(
                (pos - 1).cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(F.array_contains(words, phrase[0]), matches).otherwise(F.array())

    all_matches = F.concat(
        *(match_phrase(label, phrase.split()) for label, phrase in phrases)
    )
    return with_words(documents).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        all_matches.alias("places"),
    )


def with_words(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the lowercased ``words`` of each text."""
    words = F.array_remove(F.split(F.lower("text"), _SEPARATOR_PATTERN), "")
    return with_column_once(select_texts(documents), "words", words).drop("text")


def block_stride(n_template_words: int) -> int:
    """Return the stride (half a block): the smallest of 16, 64, 256, ... at least 1.25 times the template length."""
    stride = 16
    while 4 * stride < 5 * n_template_words:
        stride *= 4
    return stride


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def _rank_tokens_by_frequency(
    tokenized_df: DataFrame, vocabulary: list[str]
) -> dict[str, int]:
    """Rank template tokens by ascending corpus frequency. Other tokens cannot contribute to an overlap."""
    occurrences_df = tokenized_df.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(vocabulary)
    )
    counts = dict(occurrences_df.groupBy("token").count().collect())
    return {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda token: counts.get(token, 0))
        )
    }


def _candidate_blocks(
    tokenized_df: DataFrame, prefix_entries: list[dict], order: Mapping[str, int]
) -> DataFrame:
    """Return blocks containing any template prefix token, with their template tokens in ``held``, rarest first."""
    prefix_tokens = sorted({entry["token"] for entry in prefix_entries})
    hits = F.array_compact(
        F.transform("tokens", lambda token, pos: F.when(token.isin(prefix_tokens), pos))
    )

    def build_blocks(stride: int) -> Column:
        block_starts = F.array_distinct(
            F.transform("hits", lambda pos: pos - pos % stride)
        )
        return F.transform(
            F.array_union(
                block_starts,
                F.transform(
                    block_starts, lambda start: F.greatest(start - stride, F.lit(0))
                ),
            ),
            lambda start: F.struct(
                F.lit(stride).alias("stride"),
                start.cast("long").alias("first_word"),
                F.least(start + 2 * stride, F.size("tokens"))
                .cast("long")
                .alias("last_word"),
                F.slice("tokens", start + 1, 2 * stride).alias("block"),
            ),
        )

    blocks = F.concat(
        *map(build_blocks, sorted({entry["stride"] for entry in prefix_entries}))
    )
    blocks_df = (
        with_column_once(tokenized_df, "hits", hits)
        .filter(F.size("hits") > 0)
        .select("doc_id", F.inline(blocks))
    )
    return with_column_once(
        blocks_df, "held", F.array_intersect(F.lit(list(order)), "block")
    ).drop("block")
