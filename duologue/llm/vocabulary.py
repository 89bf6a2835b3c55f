"""The vocabulary of a SentencePiece model and the segmentation rules of its tokenizer.

Both model types use the same lattice search, whose edges are the pieces that match the text.

* A unigram model picks the path with the highest total score, breaking ties by the longest last
  piece. As in the SentencePiece library, the running sum is rounded to single precision, so the
  outcome of a near tie can depend on all the preceding text.
* A BPE model's scores are merge priorities, so its tokenizer does not maximize their sum. It
  returns the unique path on which every adjacent pair of pieces, tokenized in isolation, yields the
  same two pieces (Berglund and van der Merwe, NCMA 2023). All other transitions score negative
  infinity.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from ctypes import c_float
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from duologue.common.graphs import UnionFind

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
IMPOSSIBLE_SCORE = -math.inf
NUM_CODE_POINTS = 0x110000

# From the SentencePiece model format: protobuf field numbers, model types, and the score penalty
# for an unknown character relative to the rarest piece.
_TRAINER_SPEC, _MODEL_TYPE, _BYTE_FALLBACK = 2, 3, 35
_NORMALIZER_SPEC, _CHARACTER_MAP, _LEADING_SPACE, _TRIM_SPACES = 3, 2, 3, 4
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
# SentencePiece resets its running score to zero once the magnitude exceeds this value.
SCORE_RANGE = 100_000.0

_PAIRS_REMEMBERED = 400_000
MAX_CACHE_KEY_LENGTH = 48

_FIXED_WIDTH, _CHARACTER_BYTES = "utf-32-le", 4


def read_tokenizer_file(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class BoundedCache(dict):
    """A size-limited cache for short string keys that computes values on first access.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[str], object], entries: int):
        super().__init__()
        self._compute, self._entries = compute, entries

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._entries:
                for _ in range(self._entries // 2):
                    self.popitem()
            self[key] = value
        return value


class TextRuns(NamedTuple):
    """A batch of texts split into runs, dictionary-encoded to store each distinct run once.

    Run ``n`` has the code points ``codes[starts[n] : starts[n + 1]]``, and text ``t`` consists of
    the runs ``sequence[bounds[t] : bounds[t + 1]]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(
        cls, codes: np.ndarray, splits: np.ndarray, text_offsets: np.ndarray
    ) -> TextRuns:
        """Split ``codes`` into runs at ``splits``, which must include all ``text_offsets``."""
        buffers = [None, pa.py_buffer(splits * _CHARACTER_BYTES), pa.py_buffer(codes)]
        runs = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        _, offsets, data = runs.dictionary.buffers()
        starts = (
            np.frombuffer(offsets, np.int64, len(runs.dictionary) + 1)
            // _CHARACTER_BYTES
        )
        run_codes = np.frombuffer(data, np.int32, starts[-1])
        return cls(
            run_codes,
            starts,
            runs.indices.to_numpy(),
            splits.searchsorted(text_offsets),
        )

    def distinct(self) -> Iterator[str]:
        """Return the distinct runs, ordered by dictionary index."""
        joined = decode_code_points(self.codes)
        return (joined[start:end] for start, end in pairwise(self.starts.tolist()))


def decode_code_points(codes: np.ndarray) -> str:
    """Decode an array of 32-bit code points into a string."""
    return codes.tobytes().decode(_FIXED_WIDTH)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``. Empty segments sum to 0."""
    return np.diff(np.append(0, values.cumsum())[bounds])


class Vocabulary:
    """A unigram or BPE model. SentencePiece is used only to list pieces and normalize text."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.merges = _model_type(model) == _BPE
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        token_ids = range(processor.vocab_size())
        self.ids = {
            processor.id_to_piece(n): n
            for n in token_ids
            if not any(check(n) for check in special_checks)
        }
        self.scores = {piece: processor.get_score(n) for piece, n in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.longest = max(map(len, self.ids))
        self.byte_ids = sorted(
            filter(processor.is_byte, token_ids), key=processor.id_to_piece
        )
        self._unknown_score = c_float(
            min(self.scores.values()) - _UNKNOWN_PENALTY
        ).value
        self.is_unknown = np.ones(NUM_CODE_POINTS, bool)
        self.is_unknown[list(map(ord, self.characters))] = False
        self._families, self._space_only_leads = self._find_families()
        self._history = lru_cache(2 * len(self.ids))(self._merge_history)
        self._may_follow = defaultdict(dict)
        self._pairs_known = 0
        self._wins = BoundedCache(self._best_and_margin, entries=200_000)

    def runs(self, texts: Sequence[str]) -> TextRuns:
        """Normalize texts and split them into independently searchable runs, roughly words."""
        normalized = list(map(self.processor.normalize, texts))
        codes = np.frombuffer("".join(normalized).encode(_FIXED_WIDTH), np.int32)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_split = np.empty(len(codes) + 1, bool)
        is_split[1:-1] = ~self._may_join(codes)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        runs = TextRuns.between(codes, splits, text_offsets)
        if not self.merges and (is_unsafe_split := self._before_near_ties(runs)).any():
            return TextRuns.between(codes, splits[~is_unsafe_split], text_offsets)
        return runs

    def extend(
        self, score: float, prev_piece: str, piece: str, offset: float = 0.0
    ) -> float:
        """Score a path ending in ``prev_piece`` after appending a piece or unknown character.

        ``offset`` is the total score at which SentencePiece last reset its running sum, as of the
        end of the path.
        """
        if self.merges:
            cached = self._may_follow[prev_piece].get(piece)
            is_valid = self._learn_pair(prev_piece, piece) if cached is None else cached
            return score if is_valid else IMPOSSIBLE_SCORE
        return (
            offset
            + c_float(
                score - offset + self.scores.get(piece, self._unknown_score)
            ).value
        )

    def ids_of(self, prev_piece: str, piece: str) -> list[int]:
        """Return the token ids for a piece.

        Unknown characters use byte fallback if available. Otherwise, consecutive unknown characters
        share a single unknown id.
        """
        if piece in self.ids:
            return [self.ids[piece]]
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in piece.encode()]
        return (
            []
            if prev_piece and prev_piece not in self.ids
            else [self.processor.unk_id()]
        )

    def near_ties(self, runs: TextRuns) -> np.ndarray:
        """Flag each run in the sequence where rounding its text's score could change the path."""
        if self.merges:
            return np.zeros(len(runs.sequence), bool)
        run_stats = np.array([self._wins[run] for run in runs.distinct()]).reshape(
            -1, 2
        )
        (scores, margins), sizes = (
            run_stats[runs.sequence].T,
            np.diff(runs.starts)[runs.sequence],
        )
        cumulative = np.append(0, np.abs(scores).cumsum())
        prefix_scores = (
            cumulative[:-1] - cumulative[runs.bounds[:-1].repeat(np.diff(runs.bounds))]
        )
        max_magnitude = (
            np.minimum(prefix_scores, SCORE_RANGE) - sizes * self._unknown_score
        )
        return margins <= sizes * max_magnitude * np.finfo(np.float32).eps

    def _before_near_ties(self, runs: TextRuns) -> np.ndarray:
        """Flag each split point that lies inside a text and before one of its ``near_ties``."""
        starts, ends = np.repeat(
            [runs.bounds[:-1], runs.bounds[1:]], np.diff(runs.bounds), axis=1
        )
        ties = np.append(0, self.near_ties(runs).cumsum())
        return np.append(
            (np.arange(len(starts)) > starts) & (ties[ends] > ties[:-1]), False
        )

    def _best_and_margin(self, run: str) -> tuple[float, float]:
        """Return the best path's exact score and its smallest per-step margin over a runner-up."""
        paths = [(0.0, math.inf)]
        for end in range(1, len(run) + 1):
            candidates = [(IMPOSSIBLE_SCORE, 0.0)]
            for start in range(max(end - self.longest, 0), end):
                fallback = self._unknown_score if start == end - 1 else IMPOSSIBLE_SCORE
                score, margin = paths[start]
                candidates.append(
                    (score + self.scores.get(run[start:end], fallback), margin)
                )
            (second_best, _), (best, margin) = sorted(candidates)[-2:]
            paths.append((best, min(margin, best - second_best)))
        return paths[-1]

    def _learn_pair(self, left: str, right: str) -> bool:
        self._pairs_known = (self._pairs_known + 1) % _PAIRS_REMEMBERED
        if not self._pairs_known:
            self._may_follow.clear()
        return self._may_follow[left].setdefault(right, self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left_history = self._history(left)
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        i = j = 0
        while True:
            (left_score, _, suffix), (right_score, prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self.scores.get(suffix + prefix, IMPOSSIBLE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > IMPOSSIBLE_SCORE:
                i += 1
            else:
                return True

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step building ``piece``.

        Merges apply in order of highest score, with ties going to the leftmost. An empty list means
        the piece is unreachable by merging.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(a + b, IMPOSSIBLE_SCORE) for a, b in pairwise(symbols)
            ]
            if (best := max(scores)) == IMPOSSIBLE_SCORE:
                return []
            steps.append((best, symbols[0], symbols[-1]))
            pos = scores.index(best)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (IMPOSSIBLE_SCORE, piece, piece)]

    def _find_families(self) -> tuple[np.ndarray, bool]:
        """Group code points into connected components by their adjacency within pieces.

        Return each code point's component, or -1 if it has no neighbours, and whether spaces occur
        only at the start of pieces. In that case, spaces do not connect components.
        """
        bigrams = dict.fromkeys(pair for piece in self.ids for pair in pairwise(piece))
        leading_spaces_only = all(a == SPACE for a, b in bigrams if b == SPACE)
        union_find = UnionFind()
        components = np.full(NUM_CODE_POINTS, -1, np.int32)
        for a, b in bigrams:
            if not (leading_spaces_only and a == SPACE):
                union_find.link(ord(a), ord(b))
        for code in union_find:
            components[code] = union_find.find(code)
        return components, leading_spaces_only

    def _may_join(self, codes: np.ndarray) -> np.ndarray:
        """Flag each pair of adjacent characters that could belong to the same token."""
        components = self._families[codes]
        can_join = (components[:-1] == components[1:]) & (components[1:] >= 0)
        if self._space_only_leads:
            can_join |= codes[:-1] == ord(SPACE)
        if not self.byte_ids:
            unknown = self.is_unknown[codes]
            can_join |= unknown[:-1] & unknown[1:]
        return can_join


def is_plain_byte_fallback_bpe(model: bytes) -> bool:
    """Check whether a serialized model is BPE with byte fallback and no text normalization."""
    specs = dict(_fields(model))
    trainer, normalizer = (
        dict(_fields(specs.get(number, b"")))
        for number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    normalizes = normalizer.get(_CHARACTER_MAP) or normalizer.get(_TRIM_SPACES, True)
    return (
        trainer.get(_MODEL_TYPE) == _BPE
        and bool(trainer.get(_BYTE_FALLBACK))
        and not normalizes
    )


def disable_dummy_prefix(model: bytes) -> bytes:
    """Return a serialized model that does not prepend a space to its input.

    Appending the field is enough, because the last value of a protobuf field takes precedence.
    """
    return model + bytes([_NORMALIZER_SPEC << 3 | 2, 2, _LEADING_SPACE << 3, False])


def _model_type(model: bytes) -> int:
    """Return a serialized model's type, rejecting models the lattice search does not support."""
    model_type = _UNIGRAM
    for field_number, message in _fields(model):
        fields = dict(_fields(message))
        if field_number == _TRAINER_SPEC:
            model_type = fields.get(_MODEL_TYPE, model_type)
        # Field 1 is a piece, whose type (field 3) is 4 if user-defined and 5 if unused.
        elif field_number == 1 and fields.get(3) in (4, 5):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models are supported")
    return model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * n for n, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += size
            yield field_number, message[offset - size : offset]
