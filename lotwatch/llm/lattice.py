"""Subword segmentation using Viterbi decoding over a lattice built with joins.

Every substring of a word that is a vocabulary piece is an edge. A unigram model selects the
highest-scoring path. BPE has no such scores, but its result is the unique path in which no two
adjacent pieces would have merged across their boundary. The decoder therefore also rejects those
transitions, so it produces exactly the same ids as applying the merges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.llm.pieces import NEVER, Piece, PieceModel
from lotwatch.llm.tables import materialize, task_count

# The Spark SQL fold is quadratic in word length. Longer words use an iterative Python fallback.
MAX_FOLDED_LENGTH = 128
_CHARACTERS_PER_TASK = 200_000
_PROBE_LENGTH = 3

# See ``Piece``. ``left`` and ``right`` are the character lengths of the two parts merged to form the piece.
_EDGE_TYPE = pa.struct(
    {
        "size": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "rank": pa.int32(),
        "left": pa.int32(),
        "right": pa.int32(),
        "head": pa.list_(pa.struct({"size": pa.int32(), "until": pa.int32()})),
        "tail": pa.list_(pa.int32()),
    }
)
_EDGE_LIST_TYPE = pa.struct({"id": pa.int32(), "edges": pa.list_(_EDGE_TYPE)})
_SUFFIX_TYPE = pa.struct(
    {
        "ending": pa.string(),
        "preceded_by": pa.string(),
        "reach": pa.int32(),
        "id": pa.int32(),
    }
)


def segment_words(
    words_df: DataFrame, model: PieceModel, max_folded_length: int = MAX_FOLDED_LENGTH
) -> DataFrame:
    """Add the piece ``ids`` to a materialized DataFrame of distinct, non-empty ``word`` values."""
    spark = words_df.sparkSession
    length = F.length("word")
    total_chars, max_word_length = words_df.agg(
        F.zeroifnull(F.sum(length)), F.zeroifnull(F.max(length))
    ).first()
    # Repartition by word so that grouping the edges needs no further shuffle.
    partitioned_df = words_df.repartition(
        task_count(spark, total_chars, _CHARACTERS_PER_TASK), "word"
    )

    segmented_df = (
        _edges_by_position(partitioned_df.where(length <= max_folded_length), model)
        .groupBy(*words_df.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("stop", "edges")))["edges"].alias(
                "lattice"
            )
        )
        .select(*words_df.columns, _viterbi(F.col("lattice")).alias("ids"))
    )
    if max_word_length <= max_folded_length:
        return segmented_df

    def segment_long_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                _segment_long_word(word, model) for word in batch["word"].to_pylist()
            ]
            yield batch.append_column("ids", pa.array(paths, pa.list_(pa.int32())))

    return segmented_df.union(
        partitioned_df.where(length > max_folded_length).mapInArrow(
            segment_long_words, segmented_df.schema
        )
    )


def _edges_by_position(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per word and position ``stop``, with the ``edges`` that end there, longest first.

    All these edges are suffixes of the longest piece suffix ending at ``stop``, so only that row of the
    join is kept. An initial probe with a few characters narrows down the candidate lengths.
    """
    suffixes_df = _vocabulary_table(
        words_df.sparkSession, model, _suffix_rows, _SUFFIX_TYPE
    )
    edges_df = _vocabulary_table(
        words_df.sparkSession, model, _edge_list_rows, _EDGE_LIST_TYPE
    )
    stop, size = F.col("stop"), F.col("size")
    substring = F.substring("word", stop - size + 1, size)
    can_extend = (stop > size) & F.contains(
        "preceded_by", F.substring("word", stop - size, 1)
    )
    candidate_sizes = (
        F.when(
            F.col("reach").isNull(),
            F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        )
        .when(can_extend, F.sequence(size + 1, F.least("reach", stop)))
        .otherwise(F.array(size))
    )
    return (
        words_df.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("size", F.least(stop, F.lit(_PROBE_LENGTH)))
        .withColumn("ending", substring)
        .join(suffixes_df, "ending", "left")
        .select(*words_df.columns, "stop", F.explode(candidate_sizes).alias("size"))
        .withColumn("ending", substring)
        .join(suffixes_df, "ending", "left")
        .where(F.when(F.col("reach").isNull(), size == 1).otherwise(~can_extend))
        .join(edges_df, "id", "left")
        .withColumn(
            "edges",
            F.coalesce("edges", F.array(_byte_fallback_edge(F.col("ending"), model))),
        )
    )


def _vocabulary_table(
    spark: SparkSession,
    model: PieceModel,
    make_rows: Callable[[dict[str, Piece]], Iterator[tuple]],
    row_type: pa.StructType,
) -> DataFrame:
    """Build a broadcast table bounded by the vocabulary size. Runs in a task to avoid extra copies on the driver."""
    pieces = model.pieces

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            rows = make_rows(pieces)
            while chunk := list(islice(rows, 2048)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return F.broadcast(
        materialize(
            spark.range(1, numPartitions=1).mapInArrow(
                build_batches, from_arrow_type(row_type)
            )
        )
    )


def _suffix_rows(pieces: dict[str, Piece]) -> Iterator[tuple]:
    """Yield each piece suffix with its preceding characters, maximum piece length, and longest suffix piece's id."""
    preceded_by = defaultdict(str)
    max_lengths = defaultdict(int)
    for text in pieces:
        for start in range(len(text)):
            preceded_by[text[start:]] += text[:start][-1:]
            max_lengths[text[start:]] = max(max_lengths[text[start:]], len(text))
    for suffix, characters in preceded_by.items():
        yield suffix, "".join(sorted(set(characters))), max_lengths[suffix], pieces[
            next(_suffix_pieces(suffix, pieces))
        ].id


def _edge_list_rows(pieces: dict[str, Piece]) -> Iterator[tuple]:
    """Yield each piece's id with the edges of all pieces that are suffixes of it."""
    by_rank = sorted(pieces.items(), key=lambda item: -item[1].rank)
    min_merge_rank = {
        text[piece.cut :]: piece.rank for text, piece in by_rank if piece.cut
    }

    def build_edge(text: str) -> tuple:
        piece = pieces[text]
        # Only track prefixes that a cross-boundary merge could consume before they merge within the piece.
        head = [
            (n, until)
            for n, until in enumerate(piece.head, 1)
            if min_merge_rank.get(text[:n], NEVER + 1) <= until
        ]
        return (
            len(text),
            [piece.id],
            piece.score,
            piece.rank,
            piece.cut,
            len(text) - piece.cut,
            head,
            piece.tail,
        )

    return (
        (piece.id, list(map(build_edge, _suffix_pieces(text, pieces))))
        for text, piece in pieces.items()
    )


def _suffix_pieces(text: str, pieces: dict[str, Piece]) -> Iterator[str]:
    return (text[start:] for start in range(len(text)) if text[start:] in pieces)


def _byte_fallback_edge(character: Column, model: PieceModel) -> Column:
    """Build the edge that encodes an out-of-vocabulary character as UTF-8 bytes."""
    byte_ids = F.expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_digits = F.rpad(F.hex(character), 8, "0")
    byte_values = (
        F.conv(F.substring(hex_digits, 2 * i + 1, 2), 16, 10).cast("int")
        for i in range(4)
    )
    ids = F.slice(
        F.array(*(byte_ids[value] for value in byte_values)),
        1,
        F.octet_length(character),
    )
    return F.struct(
        F.lit(1), ids, *map(F.lit, (0, NEVER, 0, 0)), F.array(), F.array()
    ).cast(from_arrow_type(_EDGE_TYPE))


def _viterbi(lattice: Column) -> Column:
    """Compute the best path's score and last edge at each position, then backtrack to recover the piece ids."""
    state_type = (
        f"struct<score: double, edge: {from_arrow_type(_EDGE_TYPE).simpleString()}>"
    )

    def forward_step(states: Column, edges: Column) -> Column:
        def relax(best: Column, edge: Column) -> Column:
            start = F.size(states) - edge["size"]
            prev_state = states[start]

            def has_merge_conflict(prefix: Column) -> Column:
                """Check whether a cross-boundary merge applies before either half is merged within its own piece."""
                return F.exists(
                    F.element_at(lattice, start + prefix["size"]),
                    lambda merge: (merge.right == prefix["size"])
                    & (merge.rank <= prefix.until)
                    & (merge.rank < F.get(prev_state.edge.tail, merge.left - 1)),
                )

            score = prev_state.score + edge.score
            is_rejected = (best.score >= score) | (
                (start > 0) & F.exists(edge.head, has_merge_conflict)
            )
            return F.when(is_rejected, best).otherwise(
                F.struct(score.alias("score"), edge.alias("edge"))
            )

        return F.array_append(
            states, F.aggregate(edges, F.lit(None).cast(state_type), relax)
        )

    def backtrack(states: Column) -> Column:
        def backward_step(acc: Column, _: Column) -> Column:
            edge = states[acc.at].edge
            updated = F.struct(
                (acc.at - edge["size"]).alias("at"),
                F.concat(edge.ids, acc.ids).alias("ids"),
            )
            return F.when(acc.at == 0, acc).otherwise(updated)

        initial_acc = F.struct(
            F.size(lattice).alias("at"), F.array().cast("array<int>").alias("ids")
        )
        return F.aggregate(states, initial_acc, backward_step).ids

    initial_states = F.array(F.struct(F.lit(0.0), F.lit(None))).cast(
        f"array<{state_type}>"
    )
    return F.aggregate(lattice, initial_states, forward_step, backtrack)


def _segment_long_word(word: str, model: PieceModel) -> list[int]:
    """Segment a word like ``_viterbi``, in linear time and holding the edges of only a few positions at once."""
    max_piece_length = max(map(len, model.pieces))
    unknown = Piece(-1)
    scores = {0: 0.0}
    last_pieces = [unknown] * (len(word) + 1)
    backpointers = [0] * (len(word) + 1)
    merges = defaultdict(list)
    for start in range(len(word)):
        tail, score = last_pieces[start].tail, scores.pop(start, None)
        boundary_merges = [
            (r, right)
            for r, left, right in merges.pop(start, ())
            if left <= len(tail) and r < tail[left - 1]
        ]
        for stop in range(start + 1, min(start + max_piece_length, len(word)) + 1):
            piece = model.pieces.get(
                word[start:stop], unknown if stop == start + 1 else None
            )
            if piece is None:
                continue
            if piece.cut:
                merges[start + piece.cut].append(
                    (piece.rank, piece.cut, stop - start - piece.cut)
                )
            if score is None or (
                stop in scores and scores[stop] >= score + piece.score
            ):
                continue
            if not any(
                right <= len(piece.head) and rank <= piece.head[right - 1]
                for rank, right in boundary_merges
            ):
                scores[stop], last_pieces[stop], backpointers[stop] = (
                    score + piece.score,
                    piece,
                    start,
                )

    ids, stop = [], len(word)
    while stop:
        in_vocabulary = last_pieces[stop] is not unknown
        ids += (
            [last_pieces[stop].id]
            if in_vocabulary
            else [model.byte_ids[byte] for byte in word[stop - 1].encode()[::-1]]
        )
        stop = backpointers[stop]
    return ids[::-1]
