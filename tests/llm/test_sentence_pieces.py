"""Tests for the transducer against the SentencePiece library."""

import random
from itertools import product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barmart.llm import queries
from barmart.llm.batches import WordCache
from barmart.llm.piece_model import read_piece_model
from barmart.llm.sentence_pieces import decode_ids, encode_and_verify, encode_texts
from barmart.llm.tokens import resolve_tokenizer_path
from barmart.llm.transducer import ID_TYPE, Transducer
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows

PieceType = ModelProto.SentencePiece

EDGE_CASE_TEXTS = [
    "",
    " ",
    " " * 41 + "indented\tand\r\nbroken   ",
    "<s> literal </s> <unk> <0x41> ▁mark",
    "ﬁne Ａ１ é ß 漢字かな 🦜🧬 \x00\x7f �",
    "a" * 3000,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def transducer(model):
    return Transducer(model)


def encoded(transducer, texts):
    packed = transducer.encode([text.encode() for text in texts])
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in packed]


def build_test_model(path, model_type, byte_fallback):
    """Write a synthetic model with Unicode normalisation and a user-defined symbol."""
    serialized_normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    proto = ModelProto.FromString(serialized_normalizer)
    for setting in (
        "add_dummy_prefix",
        "remove_extra_whitespaces",
        "escape_whitespaces",
    ):
        setattr(proto.normalizer_spec, setting, True)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    proto.pieces.add(piece="<s>", type=PieceType.CONTROL)
    proto.pieces.add(piece="<sep>", type=PieceType.USER_DEFINED)
    for value in range(256 if byte_fallback else 0):
        proto.pieces.add(piece=f"<0x{value:02X}>", type=PieceType.BYTE)
    rng = random.Random(1)
    multi_char_pieces = [
        "".join(p) for n in (1, 2, 3) for p in product("▁afi", *["afi"] * n)
    ]
    for piece in [*"▁afié", *rng.sample(multi_char_pieces, 90)]:
        proto.pieces.add(piece=piece, score=-rng.randint(1, 400) / 32)
    path.write_bytes(proto.SerializeToString())
    return path


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" \nthein.-é▁"), max_size=6))
def test_encoding_matches_library_for_arbitrary_text(transducer, library, texts):
    assert encoded(transducer, texts) == [library.encode(text) for text in texts]


def test_word_cache_eviction_does_not_change_encoding(transducer, library, monkeypatch):
    monkeypatch.setattr(WordCache, "MOST_WORDS", 2)
    for text in (random_text(1, 30), random_text(1, 60), "x" * 100 + " y", "x" * 100):
        assert encoded(transducer, [text]) == [library.encode(text)]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_unigram_and_bpe_with_normalisation_match_library(
    tmp_path, model_type, byte_fallback
):
    path = build_test_model(tmp_path / "made_up.model", model_type, byte_fallback)
    rng = random.Random(2)
    fragments = [*"aaffii  ﬁＡａ\t 漢z", "é", "<sep>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    expected = sentencepiece.SentencePieceProcessor(str(path)).encode(texts)
    assert encoded(Transducer(read_piece_model(path)), texts) == expected


def test_rejects_word_vocabulary(tmp_path):
    with pytest.raises(ValueError, match="word or character vocabulary"):
        read_piece_model(
            build_test_model(tmp_path / "words.model", TrainerSpec.WORD, False)
        )


def test_edge_case_encoding_and_decoding_match_library(spark, model, library):
    texts = [None, *EDGE_CASE_TEXTS, random_text(3, 200_000)]
    documents = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "ids", F.lit(0)
    )
    result = decode_ids(encode_texts(documents, model), model, text_column="decoded")
    rows = collect_and_check_passthrough(result)
    assert [row["text"] for row in rows] == texts
    assert (rows[0]["ids"], rows[0]["decoded"]) == (None, None)
    for row in rows[1:]:
        assert row["ids"] == library.encode(row["text"])
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == row["text"].replace("▁", " ")
        )


def test_round_trip_check_flags_texts_changed_by_normalisation(spark, model):
    documents = make_documents_df(spark, list(enumerate([None, *EDGE_CASE_TEXTS])))
    for row in collect_and_check_passthrough(encode_and_verify(documents, model)):
        assert row["round_trip"] == ("▁" not in (row["text"] or ""))


def test_decodes_special_and_invalid_ids(spark, model, library):
    word_id, space_id, first_byte_id = (
        library.piece_to_id(piece) for piece in ("▁the", "▁", "<0x00>")
    )
    truncated_utf8_ids = [first_byte_id + value for value in "漢".encode()[:2]]
    prefixes = [[1], [space_id], [0], [first_byte_id + 32], truncated_utf8_ids]
    valid_sequences = [[], *([*prefix, word_id, 2] for prefix in prefixes)]
    df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([*valid_sequences, [word_id, None, -5, 10**6]]),
    )
    expected = [library.decode(ids) for ids in [*valid_sequences, [word_id, 0, 0, 0]]]
    assert collect_sorted_rows(decode_ids(df, model), "n", "text") == list(
        enumerate(expected)
    )


def test_handles_empty_input(spark, model):
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), model), model).collect()
        == []
    )


def test_sample_corpus_matches_library_and_round_trips(spark, data_root, library):
    data_dir = data_root / "sf0.001"
    result = queries.sentence_piece_ids(spark, str(data_dir)).toArrow().to_pylist()
    expected = {
        d["doc_id"]: library.encode(d["text"])
        for d in read_table_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: row["ids"] for row in result} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in result
    )
