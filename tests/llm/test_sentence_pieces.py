import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from laurelink.llm import jobs
from laurelink.llm.sentence_pieces import PieceCodec, decode_texts, encode_texts
from laurelink.llm.tokenizing import resolve_tokenizer_path
from laurelink.session import create_literal_df
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edge_case_rows

MODEL_PATH = resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


def build_tiny_model(model_type):
    """Serialize a tiny model with synthetic scores and no byte pieces. Model type 1 is unigram and 3 is word."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    vocab = [
        "▁",
        "a",
        "s",
        "t",
        "h",
        "e",
        ".",
        "▁a",
        "▁the",
        "the",
        "th",
        "he",
        "as",
        "aa",
        "ss",
        "s.",
        "▁▁",
        "aas",
    ]
    pieces = b"".join(
        encode_piece(token, -rng.randint(16, 128) / 16) for token in vocab
    )
    return (
        encode_piece("<unk>", 0, 2)
        + pieces
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize(
    "content", [MODEL_PATH.read_bytes(), build_tiny_model(1)], ids=["bpe", "unigram"]
)
def test_encoding_matches_sentencepiece(content):
    codec = PieceCodec(content)
    library = SentencePieceProcessor(model_proto=content)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXTS, max_size=5))
    def assert_matches_library(texts):
        ids = codec.encode(texts)
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert codec.decode(ids) == [
            library.decode(row) or "" for row in ids.to_pylist()
        ]

    assert_matches_library()


def test_decoding_arbitrary_ids_matches_sentencepiece(library):
    rng = random.Random(0)
    token_ids = [0, 1, 2, 35, 100, 198, 172, 229, 153, 132, 259, 264, 28705, 28708]
    rows = [rng.choices(token_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    assert PieceCodec(MODEL_PATH.read_bytes()).decode(pa.array(rows)) == [
        library.decode(row) for row in rows
    ]


def test_shared_prefix_is_scored_once():
    codec = PieceCodec(MODEL_PATH.read_bytes())
    calls = []
    original_step_score = codec.model.step_score
    codec.model.step_score = lambda *args: calls.append(args) or original_step_score(
        *args
    )
    codec.segment([" internationalization"])
    baseline_calls = len(calls)
    codec.segment([f" internationalization{letter}" for letter in "abcdefghij"])
    assert len(calls) - baseline_calls < 2 * baseline_calls


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(build_tiny_model(3))


def test_edge_case_documents_round_trip(spark, library):
    rows = [*edge_case_rows(), (50, "the mark ▁ itself reads as a space")]
    encoded_df = encode_texts(documents(spark, rows), MODEL_PATH)
    assert_same_rows(
        collect_rows(encoded_df),
        [(n, library.encode(text or ""), n != 50) for n, text in rows],
    )
    decoded_df = decode_texts(encoded_df.selectExpr("*", "'x' AS text"), MODEL_PATH)
    assert_same_rows(
        collect_rows(decoded_df),
        [(n, (text or "").replace("▁", " ")) for n, text in rows],
    )
    assert (
        decode_texts(encode_texts(documents(spark, []), MODEL_PATH), MODEL_PATH).count()
        == 0
    )


def test_decodes_null_empty_and_out_of_range_ids(spark):
    ids_df = create_literal_df(
        spark,
        [(1, None), (2, []), (3, [None, -1, 99_999])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(
        collect_rows(decode_texts(ids_df, MODEL_PATH)),
        [(1, ""), (2, ""), (3, " ⁇ " * 3)],
    )


def test_job_matches_sentencepiece(spark, data_dir, library):
    rows = (
        read_table(spark, data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, ids := library.encode(text), True, len(ids)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(jobs.encode_sentence_pieces(spark, data_dir("sf0.01"))), expected
    )
