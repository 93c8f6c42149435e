"""Parity tests comparing the transducer with the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from smeltery.llm.piece_model import compile_model
from smeltery.llm.piece_transducer import Transducer
from smeltery.llm.pieces import decode_pieces, encode_pieces
from smeltery.llm.queries import SENTENCEPIECE_MODEL
from smeltery.llm.segments import get_tokenizer_path
from tests.llm.support import edge_case_texts, documents
from tests.support import create_df, rows

UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5


def field(number, value):
    """Encode a small integer, a float or bytes as a protobuf field."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    length_varint = [
        len(value) & 0x7F | 0x80,
        len(value) >> 7 & 0x7F | 0x80,
        len(value) >> 14,
    ]
    return bytes([number << 3 | 2, *length_varint]) + value


def build_small_model(model_type, scores, normalizer_spec=b"", kinds=None):
    """Serialize a minimal SentencePiece model without byte fallback."""
    kinds = dict.fromkeys(scores, NORMAL) | (kinds or {})
    unk_piece = field(1, field(1, b"<unk>") + field(3, 2))
    pieces = (
        field(
            1,
            field(1, text.encode()) + field(2, scores.get(text, 0.0)) + field(3, kind),
        )
        for text, kind in kinds.items()
    )
    return b"".join(
        [unk_piece, *pieces, field(2, field(3, model_type)), field(3, normalizer_spec)]
    )


def assert_matches_sentencepiece(model, texts):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = Transducer(compile_model(model))
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert transducer.decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_pretrained_model_matches_on_edge_cases_and_long_segments():
    rng = random.Random(12)
    long_segments = [
        "".join(rng.choices(chars, k=3000)) for chars in ("a", " ", "ante", "-=", "é𠜎")
    ]
    model = Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    assert_matches_sentencepiece(model, edge_case_texts(rng, 4000) + long_segments)


@pytest.mark.parametrize("seed", range(6))
def test_bpe_handles_random_merge_order_and_tied_scores(seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    scores = {
        text: -float(rng.randrange(9)) for text in [*"ab▁", *rng.sample(ngrams, 70)]
    }
    texts = [
        "".join(rng.choices("aaabbb ?", k=rng.choice([3, 20, 400]))) for _ in range(200)
    ]
    assert_matches_sentencepiece(build_small_model(BPE, scores, field(4, 0)), texts)


@pytest.mark.parametrize("dummy_prefix", [0, 1])
def test_unigram_model_applies_normalization_rules(dummy_prefix):
    rng = random.Random(13)
    pieces = [*"abcfié▁", "ab", "bc", "abc", "▁a", "▁ab", "fi", "cf", "▁é"]
    scores = {text: -rng.uniform(1, 9) for text in pieces}
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    normalizer_spec = rules + field(3, dummy_prefix) + field(4, 1) + field(5, 1)
    fragments = [*"abc  \n?!ﬁａ　\x01", "abc", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    assert_matches_sentencepiece(
        build_small_model(UNIGRAM, scores, normalizer_spec), texts
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("squeeze_spaces", [0, 1])
def test_user_defined_pieces_are_not_normalized_or_split(model_type, squeeze_spaces):
    rng = random.Random(14)
    pieces = [*"abfi<>▁", "ab", "▁a", "fi", "<a", "a>", "b<", ">a"]
    scores = {text: -rng.uniform(1, 9) for text in pieces}
    kinds = dict.fromkeys(
        ["<a>", "<a>b", "<ﬁ>", "\n", "▁<b>", "b b", "中"], USER_DEFINED
    )
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    normalizer_spec = rules + field(3, 1) + field(4, squeeze_spaces) + field(5, 1)
    fragments = [*"ab <>\n?ﬁａ中", "<a>", "<ﬁ>", "<ａ>", " <b>", "b b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 9, 300])))
        for _ in range(600)
    ]
    assert_matches_sentencepiece(
        build_small_model(model_type, scores, normalizer_spec, kinds), texts
    )


def test_unigram_model_never_emits_unused_pieces():
    scores = {"▁": -2.0, "a": -3.0, "b": -4.0, "ab": -1.0}
    model = build_small_model(UNIGRAM, scores, kinds={"ab": UNUSED})
    assert_matches_sentencepiece(model, ["ab", "b abab"])


def test_rejects_bpe_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        compile_model(build_small_model(BPE, {"a": 0.0}, kinds={"aa": UNUSED}))


def test_decode_round_trips_and_handles_special_and_invalid_ids(spark):
    path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    encoded_df = encode_pieces(documents(spark, [" é\n𠜎 x", None]), path)
    assert rows(decode_pieces(encoded_df, path), "doc_id", "decoded") == [
        (0, " é\n𠜎 x"),
        (1, ""),
    ]
    reference = sentencepiece.SentencePieceProcessor(path)
    word_id = reference.piece_to_id("▁the")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    cases = [
        None,
        [1, word_id, 2],
        [lead_byte_id, lead_byte_id, word_id],
        [None, -1],
        [10**6],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "n int, ids array<int>", *enumerate(cases)), path
    )
    texts = [text for _, text in rows(decoded_df, "n", "decoded")]
    assert texts == ["", "the", "\ufffd\ufffd the", " ⁇  ⁇ ", " ⁇ "]
