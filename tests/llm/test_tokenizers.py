"""Test encoding, decoding and token counting against SentencePiece, using synthetic texts."""

from __future__ import annotations

import random
import struct
from functools import cache

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from duologue.llm import queries
from duologue.llm.pieces import (
    PieceCodec,
    StreamingViterbi,
    decode_pieces,
    encode_pieces,
)
from duologue.llm.token_counts import TokenCounter, count_tokens
from duologue.llm.vocabulary import (
    DEFAULT_MODEL,
    BoundedCache,
    Vocabulary,
    read_tokenizer_file,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

# A handwritten unigram vocabulary with integer scores, so that many paths tie. The letter z has
# no single-character piece.
UNIGRAM_SCORES = {
    "▁": -1,
    "a": -1,
    "b": -2,
    "c": -3,
    "aa": -2,
    "aaa": -3,
    "ab": -3,
    "ba": -2,
    "bc": -4,
    "abc": -5,
    "▁a": -2,
    "▁ab": -5,
    "cab": -7,
    "az": -4,
    "zb": -9,
}
# Sums of these scores tie in exact arithmetic, but not in single precision.
FRACTIONAL_SCORES = {
    "▁": -1.1,
    "a": -1.1,
    "b": -2.2,
    "ab": -3.3,
    "aa": -1.7,
    "aaa": -2.9,
}
FRACTIONAL_SCORES |= {"ba": -3.1}
TEXTS = st.lists(
    st.sampled_from([*"aaabbcz   \n\r.-=é😀中\0▁", "the", "ing", "<s>"])
).map("".join)


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores: dict[str, float], piece_type: int = 1) -> bytes:
    pieces = [
        ("<unk>", 0, 2),
        *((piece, score, piece_type) for piece, score in scores.items()),
    ]
    messages = (
        _encode_protobuf_field(1, p.encode()) + struct.pack("<BfBB", 21, s, 24, t)
        for p, s, t in pieces
    )
    return b"".join(
        _encode_protobuf_field(1, message) for message in messages
    ) + _encode_protobuf_field(3, _encode_protobuf_field(1, b"identity"))


@cache
def _load_tokenizers(
    kind: str,
) -> tuple[SentencePieceProcessor, PieceCodec, TokenCounter]:
    model = {
        "bpe": read_tokenizer_file(None, DEFAULT_MODEL),
        "unigram": build_unigram_model(UNIGRAM_SCORES),
        "fractions": build_unigram_model(FRACTIONAL_SCORES),
        "across words": build_unigram_model(UNIGRAM_SCORES | {"a▁b": -3, "b▁": -3}),
    }[kind]
    reference = SentencePieceProcessor(model_proto=model)
    vocabulary = Vocabulary(model)
    return reference, PieceCodec(vocabulary), TokenCounter(vocabulary)


@pytest.mark.parametrize("kind", ["bpe", "unigram", "across words", "fractions"])
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(TEXTS | st.text())
@example("a" * 301)
@example(" " * 70 + "-" * 133)
@example("zzazzbzz 😀😀")
def test_encode_count_and_decode_match_sentencepiece(kind, text):
    reference, codec, counter = _load_tokenizers(kind)
    ids = codec.encode([text]).values.to_numpy()
    assert ids.tolist() == reference.encode(text)
    assert counter.count([text]).tolist() == [len(ids)]
    assert codec.decode(ids) == reference.decode(ids.tolist())


@pytest.mark.parametrize("kind", ["bpe", "unigram", "across words", "fractions"])
@settings(deadline=None, database=None, derandomize=True, max_examples=100)
@given(st.lists(TEXTS))
@example([])
@example(["", "a ", "", "z", "z", "ab" * 40, ""])
def test_batched_texts_are_tokenized_independently(kind, texts):
    reference, codec, counter = _load_tokenizers(kind)
    expected = [reference.encode(text) for text in texts]
    assert codec.encode(texts).to_pylist() == expected
    assert counter.count(texts).tolist() == list(map(len, expected))


def test_near_tie_rounding_matches_sentencepiece_at_any_length():
    reference, codec, counter = _load_tokenizers("fractions")
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaaabbb  z", k=size))
        for size in [20, 60] * 300 + [90_000]
    ]
    expected = [reference.encode(text) for text in texts]
    assert codec.encode(texts).to_pylist() == expected
    assert counter.count(texts).tolist() == list(map(len, expected))


def test_only_words_up_to_near_tie_are_merged_into_one_run():
    runs = Vocabulary(build_unigram_model(FRACTIONAL_SCORES)).runs(
        ["aa ba ab ba aa", "ba aa"]
    )
    assert list(runs.distinct()) == ["▁aa▁ba▁ab", "▁ba", "▁aa"]


def test_streaming_viterbi_emits_incrementally_with_bounded_window():
    vocabulary = Vocabulary(read_tokenizer_file(None, DEFAULT_MODEL))
    text = "internationalization" * 200
    viterbi, ids = StreamingViterbi(vocabulary), []
    for position, character in enumerate(vocabulary.processor.normalize(text), 1):
        ids += viterbi.feed(character)
        assert len(viterbi.window) < vocabulary.longest
        assert position - viterbi.settled.position <= 3 * vocabulary.longest
    assert ids + viterbi.finish() == vocabulary.processor.encode(text)


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr("duologue.llm.pieces._STEPS_REMEMBERED", 7)
    monkeypatch.setattr("duologue.llm.pieces._RUNS_AT_ONCE", 2)
    monkeypatch.setattr("duologue.llm.pieces._SLOT_BITS", 6)
    monkeypatch.setattr("duologue.llm.vocabulary._PAIRS_REMEMBERED", 5)
    codec = PieceCodec(Vocabulary(read_tokenizer_file(None, DEFAULT_MODEL)))
    text = "Unbelievably, the interlocutors misunderstood each other's intentions."
    assert codec.encode([text]).to_pylist() == [_load_tokenizers("bpe")[0].encode(text)]
    length_cache = BoundedCache(len, entries=4)
    assert [length_cache[word] for word in text.split() * 2] == list(
        map(len, text.split() * 2)
    )
    assert len(length_cache) <= 4


def test_non_converging_viterbi_paths_take_linear_time():
    reference, codec, _ = _load_tokenizers("unigram")
    assert codec.encode(["a" * 90_001]).to_pylist() == [reference.encode("a" * 90_001)]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        Vocabulary(build_unigram_model(UNIGRAM_SCORES, piece_type=4))


def test_queries_match_sentencepiece_on_corpus(spark):
    encode = _load_tokenizers("bpe")[0].encode
    folder = table_folder("sf0.001")
    expected = sorted(
        (row["doc_id"], encode(row["text"])) for row in read_table_rows(scale="sf0.001")
    )
    encoded = queries.encode_documents(spark, folder)
    assert collect_sorted_tuples(encoded, "*") == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, folder), "*") == [
        (doc_id, len(ids)) for doc_id, ids in expected
    ]


def test_encodes_counts_and_decodes_edge_case_rows(spark):
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    encode = _load_tokenizers("bpe")[0].encode
    decoded = decode_pieces(
        encode_pieces(docs, keep=docs.columns), keep=["doc_id", "a.b"]
    )
    expected_texts = [
        {"doc_id": doc_id, "a.b": "mine", "text": text or ""}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_dicts(decoded), expected_texts)
    expected_counts = [
        {"doc_id": doc_id, "n_tokens": len(encode(text or ""))}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_dicts(count_tokens(docs, keep=["doc_id", "n_tokens"])), expected_counts
    )
    assert expected_counts[-1]["n_tokens"] > len(LONG_TEXT.split())


def test_round_trip_check_flags_text_changed_by_normalization(spark):
    encoded = encode_pieces(make_df(spark, [(1, "a▁b"), (2, " a  b ")]), verify=True)
    assert collect_sorted_tuples(encoded, "doc_id", "round_trip") == [
        (1, False),
        (2, True),
    ]


def test_decodes_null_control_out_of_range_and_partial_utf8_ids(spark):
    reference = _load_tokenizers("bpe")[0]
    word_id = reference.piece_to_id("▁word")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    id_lists = [None, [1, word_id, 2], [word_id, None, -5, 10**6], [lead_byte_id]]
    df = make_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, piece_ids array<int>"
    )
    expected = ["", "word", "word" + " ⁇ " * 3, "\ufffd"]
    assert collect_sorted_tuples(decode_pieces(df), "*") == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert decode_pieces(encode_pieces(docs)).count() == count_tokens(docs).count() == 0
