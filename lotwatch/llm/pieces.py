"""Parse a SentencePiece model file into a vocabulary table."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
NEVER = 2**31 - 1

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary piece with the metadata needed for lattice search.

    A unigram model uses only ``score``. In a BPE model, the merge at ``rank`` forms the piece from its
    first ``cut`` characters and the remainder. ``head[n - 1]`` and ``tail[n - 1]`` are the ranks of the
    merges that consume its prefix and suffix of length ``n``, or -1 if that span is never a single symbol.
    """

    id: int
    score: float = 0.0
    rank: int = NEVER
    cut: int = 0
    head: tuple[int, ...] = ()
    tail: tuple[int, ...] = ()


@dataclass(frozen=True)
class PieceModel:
    pieces: dict[str, Piece]  # keyed by text, with space marks replaced by spaces
    byte_ids: list[int]
    surfaces: list[bytes]  # decoded bytes for each token id
    prefix: str  # prepended to every non-empty text

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        return cls.parse(read_tokenizer_file(spark, path, "piece_bpe_32k.model"))

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model. It must be lossless: byte fallback, no normalisation, no user-defined symbols."""
        model = _fields(content)
        trainer, normalizer = (
            _fields(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        vocab = {}
        byte_ids = {}
        surfaces = []
        piece_types = set()
        for piece_id, entry in enumerate(map(_fields, model[_PIECES])):
            text, piece_type = entry[_TEXT][0].decode().replace(
                SPACE_MARK, " "
            ), _last_or_default(entry[_KIND], _NORMAL)
            if piece_type == _NORMAL:
                vocab[text] = (
                    piece_id,
                    *struct.unpack("<f", _last_or_default(entry[_SCORE], bytes(4))),
                )
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            else:
                surfaces.append(" ⁇ ".encode() if piece_type == _UNKNOWN else b"")
            piece_types.add(piece_type)

        model_type = _last_or_default(trainer[_MODEL_TYPE], _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _last_or_default(
            trainer[_SPACE_AS_SUFFIX], 0
        ):
            raise ValueError(
                "Only BPE and unigram models with leading space marks are supported."
            )
        if (
            len(byte_ids) < 256
            or _last_or_default(normalizer[_CHARACTER_MAP], b"")
            or _last_or_default(normalizer[_SQUEEZE_SPACES], 1)
        ):
            raise ValueError(
                "Only models with byte fallback and without normalisation are supported."
            )
        if piece_types - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        } or not vocab.keys() >= set("".join(vocab)):
            raise ValueError(
                "Only models of ordinary pieces, whose characters are pieces too, are supported."
            )
        pieces = (
            _build_bpe_pieces(vocab)
            if model_type == _BPE
            else {text: Piece(*id_and_score) for text, id_and_score in vocab.items()}
        )
        return cls(
            pieces,
            [byte_ids[byte] for byte in range(256)],
            surfaces,
            " " * _last_or_default(normalizer[_DUMMY_PREFIX], 1),
        )

    def table(self) -> pa.Table:
        types = [
            pa.int32(),
            pa.float64(),
            pa.int32(),
            pa.int32(),
            pa.list_(pa.int32()),
            pa.list_(pa.int32()),
        ]
        columns = map(pa.array, zip(*self.pieces.values()), types)
        return pa.table(
            [pa.array(list(self.pieces)), *columns], ["piece", *Piece._fields]
        )

    def adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an index per code point and a matrix marking the character pairs adjacent in any piece.

        An ASCII character's index equals its code point.
        """
        pairs = np.array(
            [(ord(a), ord(b)) for text in self.pieces for a, b in zip(text, text[1:])],
            int,
        ).reshape(-1, 2)
        code_points = np.union1d(pairs, np.arange(128))
        char_indices = np.full(0x110000, len(code_points), np.int32)
        is_adjacent = np.zeros((len(code_points) + 1,) * 2, bool)
        char_indices[code_points] = np.arange(len(code_points))
        is_adjacent[tuple(char_indices[pairs.T])] = True
        return char_indices, is_adjacent


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a local path or Spark-supported URI, defaulting to ``default_name`` in the local ``TOKENIZER_DIR``."""
    if path is not None and "://" in str(path):
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
    ) as file:
        return file.read()


def _build_bpe_pieces(vocab: dict[str, tuple[int, float]]) -> dict[str, Piece]:
    """Replay each piece's merges (lowest rank first, leftmost on ties) to find its prefix and suffix merge ranks."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted({s for _, s in vocab.values()}, reverse=True)
        )
    }
    ranks = {text: rank_by_score[score] for text, (_, score) in vocab.items()}
    pieces = {}
    for text, (piece_id, _) in vocab.items():
        symbols, prefix_ranks, suffix_ranks, last_rank, split_pos = (
            list(text),
            [-1] * len(text),
            [-1] * len(text),
            -1,
            0,
        )
        while merges := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in ranks
        ]:
            rank, pos = min(merges)
            if rank < last_rank:
                raise ValueError(f"The piece {text!r} outranks one of its own parts.")
            last_rank, split_pos = rank, len(symbols[pos])
            if pos == 0:
                prefix_ranks[len(symbols[0]) - 1] = rank
            if pos == len(symbols) - 2:
                suffix_ranks[len(symbols[-1]) - 1] = rank
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            pieces[text] = Piece(
                piece_id,
                0.0,
                ranks[text],
                split_pos,
                (*prefix_ranks[:-1], NEVER),
                (*suffix_ranks[:-1], NEVER),
            )
    return pieces


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
