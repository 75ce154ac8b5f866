import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from poiscape.llm.pieces import (
    BYTE,
    CONTROL,
    NORMAL,
    PIECE_MODEL,
    UNKNOWN,
    USER_DEFINED,
    PieceCodec,
    PieceModel,
    _iter_protobuf_fields,
    decode_pieces,
    encode_pieces,
    piece_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, make_df, collect_tuples

FRAGMENTS = [*"ab ▁\r\n\t😀é\x00", "  ", " " * 15, "the"]
FRAGMENTS += ["<s>", "<unk>", "<0x41>", " ⁇ ", "\U000e0001"]
FRAGMENTS += [*"Ａ①ﬁÉ²™ｶﾞ\u00a0\u0301\u0323\u200d\ufe0f\u1100\u1161\u11a8"]
RULES = ["nmt_nfkc", "nfkc_cf"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


def field(field_number, value):
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def build_unigram_model(tidy_spaces, extra_pieces=(), rule=None):
    """Serialise a model with a hard-coded vocabulary and an optional built-in character map."""
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "ab": -4.9,
        "▁a": -3.01,
        "ba": -7.5,
        "▁the": -1.3,
    }
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), *extra_pieces]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    pieces += [(text, -9.0, NORMAL) for text in "<>x0123456789ABCDEF"]
    piece_fields = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    normaliser = field(4, int(tidy_spaces))
    if rule:
        model_fields = dict(
            _iter_protobuf_fields(
                SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
            )
        )
        normaliser += field(2, dict(_iter_protobuf_fields(model_fields[3]))[2])
    return b"".join(piece_fields) + field(2, field(35, 1)) + field(3, normaliser)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "unigram that tidies spaces", *RULES]
)
def both(request, model_file):
    model_bytes = Path(model_file).read_bytes()
    if request.param != "bpe":
        rule = request.param if request.param in RULES else None
        model_bytes = build_unigram_model(
            tidy_spaces=request.param != "unigram", rule=rule
        )
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    ids = codec.encode(texts)
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_encoding_of_repeated_spaces_matches_sentencepiece(both):
    codec, reference = both
    texts = [
        f"{a}{' ' * n}{b}"
        for n in range(70)
        for a in ("", "a")
        for b in ("", "the", "\r")
    ]
    assert codec.encode(texts).to_pylist() == reference.encode(texts)


def test_encode_raises_on_mismatch_with_sentencepiece(model_file, monkeypatch):
    monkeypatch.setattr(PieceModel, "_normalisers", lambda _: iter(()))
    with pytest.raises(ValueError, match="departs"):
        PieceCodec(Path(model_file).read_bytes()).encode(["the"])


def test_rejects_malformed_and_unsupported_models():
    user_defined_model = build_unigram_model(True, [("<sep>", 0.0, USER_DEFINED)])
    for model_bytes in (b"", build_unigram_model(True)[:100], user_defined_model):
        with pytest.raises(ValueError):
            PieceModel.parse(model_bytes)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows_round_trip(spark, model_file, rows):
    encoded_df = encode_pieces(make_documents_df(spark, rows), model_file)
    assert all(row.round_trip for row in encoded_df.collect())
    assert_same_rows(
        decode_pieces(encoded_df, model_file), [(i, text or "") for i, text in rows]
    )


def test_flags_lossy_encoding_and_skips_special_and_invalid_ids(spark, model_file):
    assert (
        not encode_pieces(make_documents_df(spark, [(1, "a▁b")]), model_file)
        .first()
        .round_trip
    )
    token_id = SentencePieceProcessor(model_file=model_file).piece_to_id("▁the")
    rows = [(1, None), (2, [1, token_id, None, -4, 10**6, token_id, 2])]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<int>", rows), model_file
    )
    assert sorted(collect_tuples(decoded_df)) == [(1, ""), (2, "the the")]


def test_query_matches_sentencepiece(spark, sample_dir, model_file):
    doc_ids, texts, *_ = zip(*read_sample_rows(sample_dir))
    ids = SentencePieceProcessor(model_file=model_file).encode(list(texts))
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in zip(doc_ids, ids)
    ]
    assert_same_rows(piece_ids(spark, sample_dir), expected)
