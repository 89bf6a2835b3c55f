"""Test per-word encoding against the libraries' whole-text encoding. The texts are synthetic."""

from __future__ import annotations

import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duologue.llm import encoders
from duologue.llm.vocabulary import DEFAULT_MODEL, read_tokenizer_file
from tests.llm.support import read_table_rows
from tests.llm.test_tokenizers import UNIGRAM_SCORES, build_unigram_model

TEXT_FRAGMENTS = [
    *"aAsΣİé1.,;:!?'()-\0▁😀中",
    *"   \n\n\r\t\x0b\x1c\x85\xa0  　᠎​́",
    *("the", "'s", "'re", "<|endoftext|>", "<s>", ";\r"),
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text()


@cache
def _load_encoder_and_reference(name: str):
    """Return an encoder and a reference function that encodes a whole text with the library."""
    if name in ("unigram", DEFAULT_MODEL):
        is_bpe = name == DEFAULT_MODEL
        model = (
            read_tokenizer_file(None, name)
            if is_bpe
            else build_unigram_model(UNIGRAM_SCORES)
        )
        reference = SentencePieceProcessor(model_proto=model)
        return encoders.load_piece_encoder(model), lambda text: reference.encode(
            text[1:]
        )
    definition = json.loads(read_tokenizer_file(None, name.removeprefix("prefixed ")))
    if name.startswith("prefixed "):
        definition["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(definition))
    encoder = encoders.load_json_encoder(json.dumps(definition).encode())
    return encoder, lambda text: reference.encode(text, add_special_tokens=False).ids


TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json", DEFAULT_MODEL]


@pytest.mark.parametrize(
    "name", [*TOKENIZER_NAMES, "prefixed byte_bpe_50k.json", "unigram"]
)
@settings(deadline=None, database=None, derandomize=True, max_examples=250)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_reference(name, texts):
    encoder, reference_encode = _load_encoder_and_reference(name)
    prefixed_texts = [text and f" {text}" for text in texts]
    encoded = encoder.encode(pa.array(["left out", *prefixed_texts])[1:])
    assert encoded.to_pylist() == list(map(reference_encode, prefixed_texts))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_token_ids_match_reference_for_unicode_words(name):
    encoder, reference_encode = _load_encoder_and_reference(name)
    rng = random.Random(0)
    letters = [chr(code) for code in range(0x600) if chr(code).isalpha()]
    text = "".join(
        f" {letter}{''.join(rng.choices(letters, k=2))}" for letter in letters * 3
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_caches_words_within_memory_limit(name, monkeypatch, watch):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 200_000)
    encoder, reference_encode = _load_encoder_and_reference(name)
    texts = [" " + row["text"] for row in read_table_rows()]
    calls = watch(encoder, "_encode_runs")
    for start in range(0, 300, 30):
        batch = texts[start : start + 30]
        assert encoder.encode(pa.array(batch)).to_pylist() == list(
            map(reference_encode, batch)
        )
        assert encoder._runs.nbytes + encoder._ids.nbytes <= 200_000
    assert sum(len(run) for runs in calls for run in runs) < 0.6 * sum(
        map(len, texts[:300])
    )
