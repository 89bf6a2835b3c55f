"""SentencePiece encoding and decoding, using a streaming Viterbi search to encode.

Token ids match the model's own tokenizer. Rows are processed independently, with no shuffle.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from duologue.llm.columns import map_column, text_or_empty
from duologue.llm.vocabulary import (
    NUM_CODE_POINTS,
    DEFAULT_MODEL,
    IMPOSSIBLE_SCORE,
    MAX_CACHE_KEY_LENGTH,
    SCORE_RANGE,
    SPACE,
    TextRuns,
    Vocabulary,
    read_tokenizer_file,
    decode_code_points,
    segment_sums,
)

_END_OF_RUN = NUM_CODE_POINTS
_SYMBOLS = NUM_CODE_POINTS + 1

_SLOT_BITS = 20
_RUNS_AT_ONCE = 8000
# Guarantees a free hash table slot even if every transition in the next batch is a cache miss.
_STEPS_REMEMBERED = (1 << _SLOT_BITS) - _RUNS_AT_ONCE * (MAX_CACHE_KEY_LENGTH + 1) - 1
# 2^64 divided by the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_pieces(
    docs: DataFrame,
    model_path: str | os.PathLike | None = None,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text and return the ``keep`` columns with ``piece_ids`` and ``n_pieces``.

    With ``verify``, a ``round_trip`` column reports whether the ids decode to the original text.
    It is false when normalization changes the text, e.g. every model treats U+2581 as a space.
    Null or empty text yields no ids. All rows are preserved, including duplicates and null ids.
    """
    model = read_tokenizer_file(model_path, DEFAULT_MODEL)

    def encode_batch(column: pa.Array) -> list[pa.Array]:
        codec = load_codec(model)
        texts = column.to_pylist()
        ids = codec.encode(texts)
        results = [ids, ids.value_lengths().cast(pa.int64())]
        if verify:
            decoded = (codec.decode(row.values.to_numpy()) for row in ids)
            results.append(
                pa.array([actual == text for actual, text in zip(decoded, texts)])
            )
        return results

    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_column(docs, text_or_empty(), encode_batch, schema, keep)


def decode_pieces(
    df: DataFrame,
    model_path: str | os.PathLike | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ``piece_ids`` and return the ``keep`` columns with the decoded ``text``.

    A null array is treated as empty. Control ids produce no text, null and out-of-vocabulary ids
    map to the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    model = read_tokenizer_file(model_path, DEFAULT_MODEL)

    def decode_batch(column: pa.Array) -> list[pa.Array]:
        codec = load_codec(model)
        texts = (codec.decode(row.values.fill_null(-1).to_numpy()) for row in column)
        return [pa.array(texts, pa.string())]

    return map_column(
        df, coalesce("piece_ids", F.array()), decode_batch, "text string", keep
    )


@dataclass(slots=True, eq=False)
class _LatticeNode:
    """A character boundary, with the last piece and backpointer of the best path ending there."""

    position: int
    score: float
    piece: str
    parent: _LatticeNode | None
    zero: float = 0.0


class StreamingViterbi:
    """A Viterbi search that consumes normalized characters one at a time.

    The window holds the start nodes of partially matched pieces, so it is shorter than the longest
    piece. Every complete path passes through one of these nodes or the head node. The prefix up to
    their lowest common ancestor is therefore final, and is emitted and then discarded.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.settled = self._head = _LatticeNode(0, 0.0, "", None)
        self.window: list[tuple[_LatticeNode, str]] = []
        self._next_look = 0

    def feed(self, characters: Iterable[str]) -> Iterator[int]:
        """Consume characters and yield each id once later input can no longer change it."""
        for character in characters:
            self._advance(character)
            if (position := self._head.position) < self._next_look:
                continue
            if (ancestor := self._meeting_point()) is not self.settled:
                yield from self._commit(ancestor)
            # Tied paths over a repeated character may never merge, so backtrack less as they grow.
            self._next_look = (
                position + (position - ancestor.position) // self._vocabulary.longest
            )

    def finish(self) -> list[int]:
        """Flush the remaining ids at the end of the input."""
        return self._commit(self._head)

    def _advance(self, character: str) -> None:
        vocabulary = self._vocabulary
        candidates, self.window = [*self.window, (self._head, "")], []
        head = _LatticeNode(
            self._head.position + 1, IMPOSSIBLE_SCORE, "", None, self._head.zero
        )
        self._head = head
        for start, prefix in candidates:
            piece = sys.intern(prefix + character)
            # Ties go to the first candidate, which has the longest final piece.
            if piece in vocabulary.ids or not prefix:
                score = vocabulary.extend(start.score, start.piece, piece, start.zero)
                if score > head.score:
                    head.score, head.piece, head.parent = score, piece, start
            if piece in vocabulary.prefixes:
                self.window.append((start, piece))
        if abs(head.score - head.zero) > SCORE_RANGE:
            head.zero = head.score

    def _meeting_point(self) -> _LatticeNode:
        """Return the lowest common ancestor of all surviving paths."""
        ancestor = self._head
        for node, _ in self.window:
            while node is not ancestor:
                if node.position > ancestor.position:
                    node = node.parent
                else:
                    ancestor = ancestor.parent
        return ancestor

    def _commit(self, end: _LatticeNode) -> list[int]:
        """Return the ids on the path to ``end`` and make ``end`` the new root of the lattice."""
        reversed_ids, node = [], end
        while node.parent:
            reversed_ids += reversed(
                self._vocabulary.ids_of(node.parent.piece, node.piece)
            )
            node = node.parent
        self.settled, end.parent = end, None
        return reversed_ids[::-1]


class _TransitionCache:
    """A fixed-size hash table that memoizes Viterbi state transitions.

    The search state is fully determined by the uncommitted characters, so ``StreamingViterbi``
    computes each transition once and lookups are vectorized across many runs.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._keys = np.empty(1 << _SLOT_BITS, np.int64)
        # Per transition: the next state, and the start and end in ``_ids`` of the ids it emits.
        self._steps = np.empty((1 << _SLOT_BITS, 3), np.int32)
        self._forget()

    def encode(self, codes: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        """Return the ids of each run in ``codes``, delimited by the offsets in ``starts``."""
        if self._size > _STEPS_REMEMBERED:
            self._forget()
        # Bypass the cache for long runs, which would fill the table, and for runs with unknown
        # characters or near ties, whose results depend on the committed prefix.
        unknown_counts = segment_sums(self._vocabulary.is_unknown[codes], starts)
        bypass_cache = (np.diff(starts) > MAX_CACHE_KEY_LENGTH) | (unknown_counts > 0)
        indices = np.arange(len(starts))
        bypass_cache |= self._vocabulary.near_ties(
            TextRuns(codes, starts, indices[:-1], indices)
        )
        symbols = np.insert(codes, starts[1:], _END_OF_RUN)
        bounds = starts + np.arange(len(starts))
        spans = self._walk(symbols, bounds[:-1][~bypass_cache])
        num_cached_ids = len(self._ids)
        for run in np.flatnonzero(bypass_cache):
            spans[bounds[run]] = self._search(
                decode_code_points(codes[starts[run] : starts[run + 1]]), True
            )[1:]
        counts = spans[:, 1] - spans[:, 0]
        offsets = np.append(0, counts.cumsum())
        positions = np.arange(offsets[-1]) + (spans[:, 0] - offsets[:-1]).repeat(counts)
        ids = np.frombuffer(self._ids, np.int32)[positions]
        del self._ids[num_cached_ids:]
        return pa.ListArray.from_arrays(offsets[bounds], ids)

    def _forget(self) -> None:
        self._keys.fill(-1)
        self._size, self._ids = 0, array("i")
        self._unsettled, self._states = [""], {"": 0}

    def _walk(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the span of ``_ids`` emitted per symbol, for runs starting at ``positions``."""
        spans = np.zeros((len(symbols), 2), np.int32)
        states = np.zeros(len(positions), np.int32)
        while len(positions):
            transitions = self._look_up(
                states.astype(np.int64) * _SYMBOLS + symbols[positions]
            )
            spans[positions] = transitions[:, 1:]
            is_active = symbols[positions] != _END_OF_RUN
            positions = positions[is_active] + 1
            states = transitions[is_active, 0]
        return spans

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        while (missing := self._keys[slots] != keys).any():
            # When new keys collide on a slot, insert the first and probe again for the rest.
            free_slots, first_indices = np.unique(slots[missing], return_index=True)
            self._keys[free_slots] = new_keys = keys[missing][first_indices]
            self._steps[free_slots] = [
                self._learn(*divmod(key, _SYMBOLS)) for key in new_keys.tolist()
            ]
            self._size += len(new_keys)
            slots[missing] = self._slots(keys[missing])
        return self._steps[slots]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(
            np.int64
        )
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots

    def _learn(self, state: int, symbol: int) -> tuple[int, int, int]:
        is_final = symbol == _END_OF_RUN
        return self._search(
            self._unsettled[state] + ("" if is_final else chr(symbol)), is_final
        )

    def _search(self, characters: str, is_final: bool) -> tuple[int, int, int]:
        """Run Viterbi on ``characters`` and return the next state and the span of emitted ids."""
        search = StreamingViterbi(self._vocabulary)
        start = len(self._ids)
        self._ids.extend(search.feed(characters))
        if is_final:
            self._ids.extend(search.finish())
        uncommitted = characters[search.settled.position :]
        if uncommitted not in self._states:
            self._states[uncommitted] = len(self._unsettled)
            self._unsettled.append(uncommitted)
        return self._states[uncommitted], start, len(self._ids)


class PieceCodec:
    """Encodes batches of texts to token ids and decodes ids back to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._steps = _TransitionCache(vocabulary)
        processor = vocabulary.processor
        self._spellings = np.full(processor.vocab_size(), b"", object)
        self._spellings[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for piece, piece_id in vocabulary.ids.items():
            self._spellings[piece_id] = piece.encode()
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            self._spellings[piece_id] = bytes([byte])
        self._added_prefix = SPACE if processor.normalize("a").startswith(SPACE) else ""
        self._trimmed = (
            SPACE if processor.normalize(" a") == processor.normalize("a") else ""
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Repeated runs, such as words, are encoded once."""
        runs = self._vocabulary.runs(texts)
        batches = []
        for offset in range(0, len(runs.starts), _RUNS_AT_ONCE):
            starts = runs.starts[offset : offset + _RUNS_AT_ONCE + 1]
            codes = runs.codes[starts[0] : starts[-1]]
            batches.append(self._steps.encode(codes, starts - starts[0]))
        ordered = pa.concat_arrays(batches).take(runs.sequence)
        return pa.ListArray.from_arrays(
            ordered.offsets.take(runs.bounds), ordered.values
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        piece_bytes = self._spellings[
            np.where(in_vocab, ids, self._vocabulary.processor.unk_id())
        ]
        text = b"".join(piece_bytes.tolist()).decode(errors="replace")
        return (
            text.removeprefix(self._added_prefix)
            .lstrip(self._trimmed)
            .replace(SPACE, " ")
        )


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> PieceCodec:
    """The codec of a serialized model, which a Python worker keeps from task to task."""
    return PieceCodec(Vocabulary(model))
