"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into words at boundaries no piece can span, and each distinct word is segmented
once, in ``lattice``. Token ids for the most frequent words are broadcast, and the rest are joined to
their documents. This avoids join skew from hot keys and never shuffles one row per word occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    offsets_to_row_indices,
    run_start_mask,
    to_list_array,
)
from lotwatch.llm.counting import (
    StringIndex,
    most_frequent,
    partial_sums,
    merge_partial_sums,
)
from lotwatch.llm.lattice import segment_words
from lotwatch.llm.pieces import SPACE_MARK, PieceModel
from lotwatch.llm.tables import materialize, select_texts
from lotwatch.llm.text import (
    BLOCK_BYTES,
    Words,
    from_utf8,
    compress_texts,
    text_blocks,
    decompress_text_blocks,
    to_utf8,
)

MAX_BROADCAST_WORDS = 1 << 18
_MAX_BROADCAST_WORD_BYTES = 48


def encode(
    documents: DataFrame,
    model: PieceModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each input row, without BOS or EOS tokens.

    With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether they reproduce the text.
    Null or empty texts produce no ids. Out-of-vocabulary characters fall back to byte pieces. As in
    SentencePiece itself, U+2581 is treated as a space; all other text round-trips exactly.
    At most ``max_broadcast_words`` short words are broadcast; this limit does not affect the results.
    """
    sc = documents.sparkSession.sparkContext
    adjacency_bc = sc.broadcast(model.adjacency())
    prefix = model.prefix
    texts_df = select_texts(documents)
    decoder = _make_decoder(model)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            _pretokenize(block["text"], *adjacency_bc.value, prefix)
            for block in text_blocks(batches)
        )
        return partial_sums(
            pa.table({"word": words.distinct, "n": np.bincount(words.codes)})
            for words in blocks
        )

    counts_df = merge_partial_sums(
        texts_df.mapInArrow(count_words, "word string, n long")
    )
    lexicon_df = materialize(segment_words(counts_df, model))
    frequent_words = most_frequent(
        lexicon_df.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES),
        "n",
        max_broadcast_words,
    )
    frequent_words_bc = sc.broadcast(
        (
            frequent_words["word"].combine_chunks(),
            frequent_words["ids"].combine_chunks(),
        )
    )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = StringIndex(frequent_words_bc.value[0])
        for block in text_blocks(batches):
            words = _pretokenize(block["text"], *adjacency_bc.value, prefix)
            is_rare = (index.find(words.distinct) < 0)[words.codes]
            pairs = np.sort(
                offsets_to_row_indices(words.offsets)[is_rare] << 32
                | words.codes[is_rare]
            )
            pairs = pairs[run_start_mask(pairs)]
            yield pa.record_batch(
                {
                    "key": block["key"].take(pairs >> 32),
                    "word": words.distinct.take(pairs & 0xFFFFFFFF),
                }
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = StringIndex(frequent_words_bc.value[0])
        for block in decompress_text_blocks(batches):
            words = _pretokenize(block["text"], *adjacency_bc.value, prefix)
            rare_words = block["rare"].flatten()
            positions = index.find(words.distinct)
            ids = pc.coalesce(
                frequent_words_bc.value[1]
                .take(pa.array(positions, mask=positions < 0))
                .cast(pa.list_(pa.int32())),
                rare_words.field("ids")
                .take(pc.index_in(words.distinct, rare_words.field("word")))
                .cast(pa.list_(pa.int32())),
            )
            values, offsets = from_lists(ids.take(words.codes))
            encoded = block.select(["doc_id"]).append_column(
                "token_ids", to_list_array(values, offsets[words.offsets])
            )
            if verify:
                encoded = encoded.append_column(
                    "round_trip", pc.equal(decoder(encoded["token_ids"]), block["text"])
                )
            yield encoded

    # Key collisions are harmless: the affected rows just receive extra word lookup entries.
    keyed_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
    rare_words_df = (
        keyed_df.mapInArrow(extract_rare_words, "key long, word string")
        .join(lexicon_df, "word")
        # Few rows in a partition share a key after the join, so map-side aggregation would be wasted work.
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "ids")).alias("rare"))
    )
    joined_df = compress_texts(keyed_df).join(materialize(rare_words_df), "key", "left")
    return joined_df.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>" + verify * ", round_trip boolean",
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. Null or empty arrays decode to an empty string.

    Control tokens are skipped. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoder = _make_decoder(model)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_weight(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), BLOCK_BYTES
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(decoder(id_lists[row_slice]) for row_slice in slices),
            ]
        )

    return F.arrow_udf(decode_lists, "string")(token_ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(
        [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
    )
    prefix = model.prefix

    def decode_block(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = to_utf8(
            surfaces.take(
                np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
            )
        )
        texts = from_utf8(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(
                [
                    text.decode(errors="replace")
                    for text in texts.view(pa.binary()).to_pylist()
                ]
            )
        return pc.if_else(
            pc.starts_with(texts, prefix),
            pc.binary_replace_slice(texts, 0, len(prefix), ""),
            texts,
        )

    return decode_block


def _pretokenize(
    texts: pa.Array, code_point_to_id: np.ndarray, adjacency: np.ndarray, prefix: str
) -> Words:
    """Split texts between characters that are never adjacent in a piece, such as before a word's leading space."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = to_utf8(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
        )
    )
    char_ids = data.astype(np.int32)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii_indices] >= 0xC0
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.int32
    )
    char_ids[non_ascii_indices] = code_point_to_id[code_points][
        np.cumsum(is_lead_byte) - 1
    ]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~adjacency.take(char_ids[:-1] * len(adjacency) + char_ids[1:])
    is_boundary[non_ascii_indices[~is_lead_byte]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(from_utf8(data, boundaries), boundaries[:-1], offsets)
