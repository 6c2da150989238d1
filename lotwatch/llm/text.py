"""Vectorized text processing on flat byte and word arrays, avoiding per-byte and per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from lotwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    row_sums,
    concat_ranges,
)

BLOCK_BYTES = 1 << 20

# Translation tables that map word bytes to 1 and delimiters to 0.
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``max_bytes`` of ``text``. An oversized text gets its own block."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain the memory of the largest batch seen.
        pa.default_memory_pool().release_unused()


def compress_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with zstd-compressed bytes, which use a third less shuffle disk than Spark's compression."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for block in text_blocks(batches):
            compressed = [
                codec.compress(text, asbytes=True)
                for text in block["text"].cast(pa.binary()).to_pylist()
            ]
            compressed_block = block.drop_columns(["text"]).append_column(
                "packed", pa.array(compressed, pa.binary())
            )
            yield compressed_block.append_column(
                "text_bytes", pc.binary_length(block["text"]).cast(pa.int32())
            )

    schema = (
        StructType(list(df.drop("text").schema))
        .add("packed", BinaryType())
        .add("text_bytes", IntegerType())
    )
    return df.mapInArrow(compress_batches, schema)


def decompress_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decompress the output of ``compress_texts``, yielding size-limited blocks like ``text_blocks``."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for row_slice in slice_by_weight(batch["text_bytes"].to_numpy(), BLOCK_BYTES):
            block = batch[row_slice]
            compressed = zip(
                block["packed"].to_pylist(), block["text_bytes"].to_pylist()
            )
            texts = pa.array(
                [
                    codec.decompress(text, size, asbytes=True)
                    for text, size in compressed
                ],
                pa.binary(),
            )
            yield block.append_column("text", texts.view(pa.string()))
        pa.default_memory_pool().release_unused()


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null texts to a flat UTF-8 byte array and per-text offsets."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing one pseudo-random value per (position, byte) pair."""
    hashes = np.empty(len(strings), np.uint64)
    for row_slice in slice_by_weight(pc.binary_length(strings).to_numpy(), 1 << 16):
        data, offsets = to_utf8(strings[row_slice])
        lengths = np.diff(offsets)
        hashes[row_slice] = row_sums(
            mix64(concat_ranges(np.zeros_like(lengths), lengths) << 8 | data), offsets
        )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts, in order."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index into ``distinct``
    starts: np.ndarray  # each word's byte offset in the block
    offsets: np.ndarray  # per-text offsets into ``codes``

    @classmethod
    def of(cls, words: pa.Array, starts: np.ndarray, text_offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        return string_hashes(self.distinct)[self.codes]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return _split_words(pc.ascii_lower(texts), _NON_WHITESPACE_TABLE)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    cjk_or_symbol_pattern = (
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
    )
    return _split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), cjk_or_symbol_pattern, r" \1 "
        ),
        _ALPHANUMERIC_TABLE,
    )


def _split_words(texts: pa.Array, translation_table: bytes) -> Words:
    data, offsets = to_utf8(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return Words.of(
        from_utf8(data[is_word_byte], lengths_to_offsets(ends + 1 - starts)),
        starts,
        offsets,
    )


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``width`` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        window_hashes += word_hashes[offset : offset + num_windows] * multiplier
    return window_hashes
