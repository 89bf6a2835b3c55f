"""Batch text encoding with pretrained tokenizers, caching the token ids of repeated words.

Texts are split into *runs*, roughly words, at boundaries that are guaranteed not to affect
tokenization. Each task caches the token ids of its most frequent runs and sends only cache misses
to the tokenizer library. If a tokenizer has no known safe boundaries, texts are encoded unsplit.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duologue.llm.vocabulary import (
    SPACE,
    is_plain_byte_fallback_bpe,
    disable_dummy_prefix,
)

# Every slice scans the entire run cache, so slices should not be much smaller than this.
SLICE_BYTES = 5 << 20

_IDS_TYPE = pa.large_list(pa.int32())
_REMEMBERED_BYTES = 32 << 20
_RUNS_AT_ONCE = 4096
# Upper bound of the Latin, Greek and Cyrillic letters, no two of which compose in normalization.
_SIMPLE_LETTERS_END = 0x530

# Configurations of normalizers and pre-tokenizers that never cross a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LEVEL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
)


class Encoder:
    """Caching tokenizer for batches of texts. ``spellings`` maps each token id to its bytes."""

    def __init__(
        self,
        encode_runs: Callable[[list[str]], Sequence[Sequence[int]]],
        can_split: np.ndarray,
        spellings: Iterable[bytes],
    ):
        self.spellings = pa.array(spellings, pa.large_binary())
        self._encode_runs = encode_runs
        self._may_cut = can_split.ravel()
        self._runs = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS_TYPE)
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        runs = between(data, run_offsets, pa.large_string()).dictionary_encode()
        ids = self._look_up(runs.dictionary).take(runs.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(run_offsets.searchsorted(text_offsets)), ids.values
        )

    def _look_up(self, runs: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct runs, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._runs, runs).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(runs), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._runs) + np.arange(len(misses))
        self._learn(runs.take(misses))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        if self._runs.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_rare_runs()
        return ids

    def _learn(self, runs: pa.Array) -> None:
        batches = (
            runs.slice(i, _RUNS_AT_ONCE) for i in range(0, len(runs), _RUNS_AT_ONCE)
        )
        ids = [
            pa.array(self._encode_runs(batch.to_pylist()), _IDS_TYPE)
            for batch in batches
        ]
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._runs = pa.concat_arrays([self._runs, runs])
        self._uses = np.pad(self._uses, (0, len(runs)))

    def _forget_rare_runs(self) -> None:
        sizes = (
            np.diff(flatten_bytes(self._runs)[1]) + 4 * np.diff(self._ids.offsets) + 16
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = by_frequency[
            sizes[by_frequency].cumsum() <= _REMEMBERED_BYTES * 2 // 3
        ]
        self._runs, self._ids = self._runs.take(retained), self._ids.take(retained)
        # Decay the usage counts so the cache can adapt to a different language or source.
        self._uses = self._uses[retained] * 0.9


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def between(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a zero-copy large string or binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def load_json_encoder(definition: bytes, specials_as_text: bool = False) -> Encoder:
    """The encoder of a ``tokenizers`` file, which a Python worker keeps from task to task.

    No special token is added, and nothing is padded or truncated. A special token's string inside
    a text gives its id, unless ``specials_as_text`` is set.
    """
    # Disable parallelism because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    can_split = _build_word_boundary_table() & _is_word_separable(
        json.loads(definition)
    )
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = specials_as_text
    added_tokens = {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    char_to_byte = _byte_level_alphabet()

    def id_to_bytes(token_id: int) -> bytes:
        token = tokenizer.id_to_token(token_id) or ""
        return added_tokens.get(token_id) or b"".join(
            char_to_byte.get(c) or c.encode() for c in token
        )

    token_ids = range(max(tokenizer.get_vocab().values()) + 1)
    encode_runs = (
        _with_word_fast_path(tokenizer)
        if can_split.any()
        else partial(_encode, tokenizer)
    )
    return Encoder(
        encode_runs,
        can_split & ~_build_token_bigram_table(added_tokens.values()),
        map(id_to_bytes, token_ids),
    )


@lru_cache(maxsize=1)
def load_piece_encoder(model: bytes) -> Encoder:
    """Build an encoder from a SentencePiece model. Texts must include their leading space."""
    processor = SentencePieceProcessor(model_proto=model, num_threads=1)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(i)
            else piece.replace(SPACE, " ").encode()
        )
        for i, piece in enumerate(pieces)
    ]
    can_split = _build_word_boundary_table() & ~_build_token_bigram_table(token_bytes)
    if not is_plain_byte_fallback_bpe(model):
        without_space = slice(processor.normalize("a").startswith(SPACE), None)

        def encode_unsplit(texts: list[str]) -> list[list[int]]:
            return processor.encode([text[without_space] for text in texts])

        return Encoder(encode_unsplit, np.zeros_like(can_split), token_bytes)
    no_prefix_processor = SentencePieceProcessor(
        model_proto=disable_dummy_prefix(model), num_threads=1
    )
    return Encoder(no_prefix_processor.encode, can_split, token_bytes)


def _encode(tokenizer: Tokenizer, runs: list[str]) -> list[list[int]]:
    return [
        run.ids for run in tokenizer.encode_batch_fast(runs, add_special_tokens=False)
    ]


def _with_word_fast_path(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], list[list[int]]]:
    """Return an encode function that passes simple words directly to the tokenizer's model.

    A simple word is an optional space followed by letters. Normalization and pre-tokenization
    dominate the library's runtime, but for such words they reduce to a per-character mapping,
    which is precomputed once using the library.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END)))
    letters = [letter for letter in letters if len(pre_tokenize(f" a{letter}a")) == 1]
    char_map = {ord(letter): pre_tokenize(letter)[0] for letter in letters}
    char_map[ord(" ")] = pre_tokenize(" a")[0].removesuffix("a")
    is_word = re.compile(f" ?[{''.join(letters)}]+").fullmatch
    tokenize = tokenizer.model.tokenize
    if any(
        is_word(f"{token.content}a")
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return partial(_encode, tokenizer)

    def encode_runs(runs: list[str]) -> list[list[int]]:
        fallback_ids = iter(
            _encode(tokenizer, [run for run in runs if not is_word(run)])
        )
        return [
            (
                [token.id for token in tokenize(run.translate(char_map))]
                if is_word(run)
                else next(fallback_ids)
            )
            for run in runs
        ]

    return encode_runs


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs where a word ends before whitespace or punctuation."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    spaces = [SPACE, *filter(str.isspace, map(chr, range(0x10000)))]
    is_boundary[[space.encode()[-1] for space in spaces]] = False
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return is_boundary


def _build_token_bigram_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that occur within any token."""
    in_token = np.zeros((256, 256), bool)
    for bigram in {pair for token in tokens for pair in pairwise(token)}:
        in_token[bigram] = True
    return in_token


def _is_word_separable(definition: dict) -> bool:
    steps = []
    for name, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(name):
            steps += step.get(sequence_key, [step])

    def matches_any(step: dict, specs: Iterable[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_split = next(
        (step for step in steps if step["type"] in ("ByteLevel", "Split")), {}
    )
    context_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        matches_any(first_split, _WORD_SPLITTERS)
        and all(matches_any(step, _WORD_LEVEL_STEPS) for step in steps)
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in context_flags
        )
    )


def _byte_level_alphabet() -> dict[str, bytes]:
    """Map byte-level BPE characters to bytes: visible Latin-1 as is, U+0100 onward for the rest."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    code_points = [*visible, *range(256, 256 + len(remapped))]
    return {
        chr(code): bytes([byte]) for code, byte in zip(code_points, visible + remapped)
    }
