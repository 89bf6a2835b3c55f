"""Token counting with a Viterbi search that stores neither token ids nor backpointers."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duologue.llm.columns import map_column, text_or_empty
from duologue.llm.vocabulary import (
    DEFAULT_MODEL,
    IMPOSSIBLE_SCORE,
    SCORE_RANGE,
    BoundedCache,
    Vocabulary,
    read_tokenizer_file,
    segment_sums,
)


def count_tokens(
    docs: DataFrame,
    model_path: str | os.PathLike | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens``, each text's SentencePiece token count.

    Null and empty texts have zero tokens. Every input row is returned, including duplicates and
    rows without an id. No shuffle is required.
    """
    model = read_tokenizer_file(model_path, DEFAULT_MODEL)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(load_counter(model).count(texts.to_pylist()))]

    return map_column(docs, text_or_empty(), count_batch, "n_tokens bigint", keep)


class TokenCounter:
    """Counts the tokens in a batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._runs = BoundedCache(self._count_run, entries=1_000_000)
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's token count. Repeated runs, such as words, are searched only once."""
        runs = self._vocabulary.runs(texts)
        counts = np.fromiter(map(self._runs.__getitem__, runs.distinct()), np.int64)
        return segment_sums(counts[runs.sequence], runs.bounds)

    def _count_run(self, run: str) -> int:
        """Count the tokens in one run.

        A ring buffer sized for the longest piece holds the best path's score, token count, last
        piece and score offset at each position.
        """
        vocabulary = self._vocabulary
        pieces = vocabulary.ids
        extend = vocabulary.extend
        size = vocabulary.longest + 1
        ring = [(0.0, 0, "", 0.0)] * size
        current_end = finalized_end = -1
        for end, piece in self._matches(run):
            if end == finalized_end:
                continue
            if end > current_end:
                current_end, best_score, offset = (
                    end,
                    IMPOSSIBLE_SCORE,
                    ring[current_end % size][3],
                )
            prev_score, count, prev_piece, prev_offset = ring[(end - len(piece)) % size]
            # Break ties in favour of the first match, which has the longest last piece.
            if (
                score := extend(prev_score, prev_piece, piece, prev_offset)
            ) > best_score:
                count += (
                    1 if piece in pieces else len(vocabulary.ids_of(prev_piece, piece))
                )
                new_offset = offset if abs(score - offset) <= SCORE_RANGE else score
                best_score, ring[end % size] = score, (score, count, piece, new_offset)
                # BPE allows only one valid transition into each position.
                if vocabulary.merges:
                    finalized_end = end
        return ring[current_end % size][1]

    def _matches(self, run: str) -> Iterator[tuple[int, str]]:
        """Return all matching pieces and unknown characters by end position, longest first."""
        matches = self._automaton.iter(run)
        characters = self._vocabulary.characters
        if characters.issuperset(run):
            return matches
        unknown = (match for match in enumerate(run) if match[1] not in characters)
        return heapq.merge(matches, unknown, key=itemgetter(0))


@lru_cache(maxsize=1)
def load_counter(model: bytes) -> TokenCounter:
    """The counter of a serialized model, which a Python worker keeps from task to task."""
    return TokenCounter(Vocabulary(model))
