from __future__ import annotations

import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.lattice import segment_words
from lotwatch.llm.pieces import PieceModel, read_tokenizer_file
from lotwatch.llm.tokenization import decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df


@pytest.fixture(scope="module")
def model_file(spark) -> bytes:
    return read_tokenizer_file(spark, None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.parse(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


def unigram_model_file(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Serialize a synthetic SentencePiece unigram model in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
    ]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        encode_field(1, t.encode()) + b"\x15" + struct.pack("<f", s) + bytes([0x18, k])
        for t, s, k in pieces
    )
    settings = encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    ) + encode_field(3, b"\x18\x01\x20\x00")
    return b"".join(encode_field(1, entry) for entry in entries) + settings


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng, pieces = random.Random(1), list(model.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s>x</s><0x41>",
        "a" * 50_000,
        "ab " * 400_000,
        *(" " * n + "the" for n in range(40)),
    ]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(500)]
    texts += ["".join(rng.choices("ae t-=.\r", k=60)) for _ in range(200)]
    rows_by_id = collect_by_id(
        encode(create_documents_df(spark, texts), model, 50).withColumn(
            "back", decode("token_ids", model)
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].token_ids == library.encode(text or ""), text
        assert rows_by_id[doc_id].back == (text or "")


def test_sample_corpus_encoding_matches_sentencepiece(spark, city, library):
    rows_by_id = collect_by_id(queries.tokenized_documents(spark, city))
    for row in spark.read.parquet(f"{city}/documents.parquet").collect():
        assert (
            rows_by_id[row.doc_id].token_ids == library.encode(row.text)
            and rows_by_id[row.doc_id].round_trip
        )


def test_long_and_short_word_segmentation_match(spark, model):
    rng = random.Random(2)
    words = {
        " " * rng.randrange(20) + "".join(rng.choices("aethin😀", k=20))
        for _ in range(300)
    }
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    assert dict(segment_words(words_df, model).collect()) == dict(
        segment_words(words_df, model, 0).collect()
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(3)
    pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["▁", ""]) + "".join(rng.choices("abc", k=n))
            for n in [2, 3, 4] * 20
        ),
    }
    model_proto = unigram_model_file(
        {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    )
    model = PieceModel.parse(model_proto)
    library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("abc é", [9, 9, 9, 2, 1], k=40)) for _ in range(100)
    ] + ["abcab" * 60]
    rows_by_id = collect_by_id(encode(create_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        actual_ids = rows_by_id[doc_id].token_ids
        expected_ids = library.encode(text)
        assert library.decode(actual_ids) == text
        assert sum(map(library.get_score, actual_ids)) == pytest.approx(
            sum(map(library.get_score, expected_ids))
        )


def test_encode_preserves_rows_with_duplicate_or_null_doc_ids(spark, model, library):
    doc_ids = [1, 1, 1, None]
    texts = ["one", "one", "other", "a▁b"]
    rows = encode(
        create_documents_df(spark, texts, doc_ids), model, verify=True
    ).collect()
    assert all(row.round_trip == (row.doc_id == 1) for row in rows)
    assert sorted((r.token_ids, r.doc_id) for r in rows) == sorted(
        zip(library.encode(texts), doc_ids)
    )
    assert encode(create_documents_df(spark, []), model).count() == 0


def test_decode_handles_null_control_and_invalid_token_ids(spark, model):
    token_id_lists = [None, [], [1, 2], [None, -5, 10**6], [model.byte_ids[0xC3]]]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "ids array<int>"
    ).select(decode(F.col("ids"), model))
    assert [text for text, in decoded_df.collect()] == ["", "", "", "���", "�"]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.parse(unigram_model_file({"a": -1.0}, byte_fallback=False))
