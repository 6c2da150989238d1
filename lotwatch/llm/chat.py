"""Tokenize conversations segment by segment into token ids and a loss mask.

Each text is encoded separately and the template's reserved ids are inserted in between, so no token
spans a segment boundary and no content can produce a reserved id. Special-token strings in the content
are also escaped, so the decoded text is equally unambiguous.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    to_list_array,
)
from lotwatch.llm.pieces import read_tokenizer_file
from lotwatch.llm.tables import materialize, sanitize_text
from lotwatch.operators.ordering import with_running_totals

MAX_PART_BYTES = 1 << 20

# Pre-tokenization pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder overflows on runs of about 100,000 characters, so long runs are split before encoding.
_LONG_RUN = re.compile(r"\s{4096}|(?<!\S)\S{4096,}")
_RUN_LENGTH = 4096
_BYTES_PER_BATCH = 2 << 20
_TURN_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that begin a conversation and delimit each role's turns.

    A turn with an unlisted role is rendered as ``other[0]``, role, ``other[1]``, text, ``other[2]``.
    The loss mask covers the text of ``learned_role`` turns, plus their closing marker if
    ``learn_closing`` is set.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self):
        markers = self.markers
        first_chars = {marker[:1] for marker in markers}
        remaining_chars = "".join(marker[1:] for marker in markers)
        if (
            len(set(markers)) < len(markers)
            or min(map(len, markers)) < 2
            or "\\" in "".join(markers)
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more, and hold no backslash."
            )
        if first_chars & set(remaining_chars):
            raise ValueError(
                "No control string may hold, after its start, a character that starts one."
            )

    @property
    def markers(self) -> list[str]:
        """The special-token strings, ordered by reserved id."""
        return [
            self.begin,
            *(marker for pair in self.roles.values() for marker in pair),
            *self.other,
        ]


class ChatCodec:
    """Byte-level BPE encoder and decoder for a chat template. Reserved ids start after the vocabulary's ids."""

    def __init__(self, ranks: dict[bytes, int], template: ChatTemplate):
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self.first_reserved + index
            for index, marker in enumerate(template.markers)
        }
        self._bpe = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )
        marker_patterns = [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in template.markers
        ]
        self._to_escape = re.compile(
            "|".join(rf"{initial}(?=\\*{rest})" for initial, rest in marker_patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{initial}\\(?=\\*{rest})" for initial, rest in marker_patterns)
        )

    def escape(self, text: str) -> str:
        r"""Escape special tokens only: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``, and so on."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def encode(self, text: str) -> list[int]:
        """Escape and tokenize ``text``. The result never contains a reserved id."""
        text = self.escape(text)
        runs = _LONG_RUN.finditer(text) if len(text) > _RUN_LENGTH else ()
        split_points = [
            0,
            *(
                offset
                for run in runs
                for offset in range(
                    run.start() + _RUN_LENGTH, run.end() + 1, _RUN_LENGTH
                )
            ),
        ]
        return [
            token_id
            for start, stop in zip(split_points, [*split_points[1:], None])
            for token_id in self._bpe.encode_ordinary(text[start:stop])
        ]

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode(ids.tolist())

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Return the token ids and loss mask flag for each segment of a turn."""
        template = self.template
        in_loss = role == self.template.learned_role
        if role in template.roles:
            opening, closing = (
                self.reserved[marker] for marker in template.roles[role]
            )
            header = [opening]
        else:
            opening, separator, closing = (
                self.reserved[marker] for marker in template.other
            )
            header = [opening, *self.encode(role), separator]
        return [
            (header, False),
            (self.encode(text), in_loss),
            ([closing], in_loss and template.learn_closing),
        ]

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode ``ids`` back into ``(role, text)`` turns."""
        template = self.template
        marker_positions = np.flatnonzero(ids >= self.first_reserved)
        role_by_id = {
            self.reserved[opening]: role
            for role, (opening, _) in template.roles.items()
        }
        turns = []
        for start, stop in zip(marker_positions, marker_positions[1:]):
            content = self.unescape(self.decode(ids[start + 1 : stop]))
            if ids[start] == self.reserved[template.other[0]]:
                role_by_id[self.reserved[template.other[1]]] = content
            elif ids[start] in role_by_id:
                turns.append((role_by_id[ids[start]], content))
        return turns

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped content selected by the loss mask."""
        boundaries = np.flatnonzero(
            np.diff(mask & (ids < self.first_reserved), prepend=False, append=False)
        )
        return "".join(
            self.unescape(self.decode(ids[start:stop]))
            for start, stop in boundaries.reshape(-1, 2)
        )


class ChatFormatter:
    def __init__(
        self,
        spark: SparkSession,
        vocab_path: str | None = None,
        template: ChatTemplate | None = None,
    ):
        """Load the tiktoken rank file at ``vocab_path`` (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``)."""
        lines = read_tokenizer_file(
            spark, vocab_path, "byte_bpe_50k.tiktoken"
        ).splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        broadcast_ranks, template = (
            spark.sparkContext.broadcast(ranks),
            template or ChatTemplate(),
        )
        self.new_codec = lambda: ChatCodec(broadcast_ranks.value, template)

    def format(
        self, turns: DataFrame, max_part_bytes: int = MAX_PART_BYTES
    ) -> DataFrame:
        """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids`` and ``loss_mask``.

        Each conversation becomes one row, with ``part`` 0 and ``whole`` true. A conversation larger
        than ``max_part_bytes`` is split at turn boundaries into rows with ascending ``part``, which
        concatenate to the same ids; it is never collected in a single task.

        Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A null
        role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
        """
        turns_df = turns.select(
            "conv_id",
            F.col("turn").isNull().alias("unnumbered"),
            F.col("turn").cast("long"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        ).withColumn(
            "size",
            F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES,
        )
        sort_columns = ["unnumbered", "turn", "role", "text"]

        sizes = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
            F.sum("size").alias("total")
        )
        oversized_df = materialize(sizes.filter(F.col("total") > max_part_bytes))
        turns_with_part = turns_df.withColumns(
            {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
        )
        if not oversized_df.isEmpty():
            join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
            split_df = with_running_totals(
                turns_df.join(oversized_df, join_condition, "semi"),
                ["conv_id"],
                sort_columns,
                ["size"],
            ).withColumns(
                {
                    "part": F.expr(f"(running_size - size) DIV {max_part_bytes}"),
                    "whole": F.lit(False),
                }
            )
            turns_with_part = turns_with_part.join(
                oversized_df, join_condition, "anti"
            ).unionByName(split_df.select(*turns_with_part.columns))

        parts = turns_with_part.groupBy("conv_id", "part", "whole").agg(
            F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns"),
            F.sum("size").alias("size"),
        )
        schema = _schema_with_keys(
            parts, "input_ids array<int>, loss_mask array<boolean>"
        )
        return parts.mapInArrow(
            partial(_encode_batches, new_codec=self.new_codec), schema
        )

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode the output of ``format`` into ``turns``, ``loss_text`` and the ``formatted`` text."""
        columns = "turns array<struct<role: string, text: string>>, loss_text string, formatted string"
        return formatted.mapInArrow(
            partial(_decode_batches, new_codec=self.new_codec),
            _schema_with_keys(formatted, columns),
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], new_codec: Callable[[], ChatCodec]
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or new_codec()
        for batch_slice in slice_by_weight(batch["size"].to_numpy(), _BYTES_PER_BATCH):
            block, segments, boundaries = batch[batch_slice], [], [0]
            for part, turns in zip(
                block["part"].to_pylist(), block["turns"].to_pylist()
            ):
                segments.append(
                    ([codec.reserved[codec.template.begin]] * (part == 0), False)
                )
                segments += (
                    segment
                    for turn in turns
                    for segment in codec.segments(turn["role"], turn["text"])
                )
                boundaries.append(len(segments))

            # Build the loss mask as a cumulative sum: +1 where a loss segment starts, -1 where it ends.
            offsets = lengths_to_offsets([len(ids) for ids, _ in segments])
            mask_deltas = np.diff(
                [in_loss for _, in_loss in segments], prepend=0, append=0
            )
            mask = np.cumsum(np.bincount(offsets, mask_deltas))[:-1] > 0
            ids = np.fromiter(
                (token_id for ids, _ in segments for token_id in ids),
                np.int32,
                offsets[-1],
            )
            encoded = {
                "input_ids": to_list_array(ids, offsets[boundaries]),
                "loss_mask": to_list_array(mask, offsets[boundaries]),
            }
            yield _batch_with_keys(block, encoded)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], new_codec: Callable[[], ChatCodec]
) -> Iterator[pa.RecordBatch]:
    codec, turn_type = None, pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        codec = codec or new_codec()
        for batch_slice in slice_by_weight(
            batch["input_ids"].value_lengths().to_numpy(), _BYTES_PER_BATCH // 4
        ):
            (ids, offsets), (mask, _) = from_lists(
                batch["input_ids"][batch_slice]
            ), from_lists(batch["loss_mask"][batch_slice])
            rows = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
            decoded = {
                "turns": pa.array(
                    [codec.turns(ids[row]) for row in rows], pa.list_(turn_type)
                ),
                "loss_text": pa.array(
                    [codec.learned_text(ids[row], mask[row]) for row in rows]
                ),
                "formatted": pa.array([codec.decode(ids[row]) for row in rows]),
            }
            yield _batch_with_keys(batch[batch_slice], decoded)


def _schema_with_keys(df: DataFrame, columns: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, part long, whole boolean, {columns}"


def _batch_with_keys(
    batch: pa.RecordBatch, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{key: batch[key] for key in ("conv_id", "part", "whole")}, **columns}
    )
