"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Only documents longer than a sequence are split. Pieces of equal length are interchangeable, so the
whole corpus is packed at once from a histogram of piece lengths, which has at most ``capacity``
entries regardless of corpus size. The plan records how often each combination of lengths is used,
and a piece's rank among pieces of the same length determines its sequence and offset.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from duologue.common.ordering import add_row_numbers
from duologue.common.workspace import materialize_as_table
from duologue.functions.cells import exactly
from duologue.llm.columns import map_column, pack, unpack, text_or_empty
from duologue.llm.encoders import SLICE_BYTES, between, load_json_encoder
from duologue.llm.vocabulary import read_tokenizer_file

SEQUENCE_CAPACITY = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A sequence layout used ``sequences`` times; ``copies`` maps piece length to piece count."""

    copies: Mapping[int, int]
    sequences: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``tokens`` and ``pieces``.

    See ``tokenize_into_pieces`` for edge cases. Texts are tokenized once, and pieces are ranked
    without their token payloads.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity, eos_id)
    keyed_pieces = materialize_as_table(
        pieces.withColumns(
            {"key": monotonically_increasing_id(), "checksum": crc32("tokens")}
        )
    )
    assignments = assign_sequences(
        keyed_pieces.drop("tokens"), capacity, ["doc_id", "piece", "checksum"]
    )
    return assemble_sequences(
        assignments.join(keyed_pieces.select("key", "tokens").hint("merge"), "key")
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns the ``keep`` columns, the ``piece`` index, its ``start`` and ``length`` in the document,
    and ``tokens``, the ids encoded as little-endian uint32. A null or empty text yields one piece
    containing only ``eos_id``. All rows are processed, including duplicates and rows with null ids.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = load_json_encoder(tokenizer_json).encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id
        )
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        piece_offsets = np.append(0, counts.cumsum())
        starts = np.arange(piece_offsets[-1]) * capacity + (
            offsets - piece_offsets * capacity
        )[:-1].repeat(counts)
        pieces = between(
            ids,
            np.append(starts, len(ids)) * _TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )
        return [pa.ListArray.from_arrays(piece_offsets, pieces.cast(pa.binary()))]

    rows = docs.select(pack(keep), "text")
    rows = map_column(
        rows,
        text_or_empty(),
        tokenize_batch,
        "pieces array<binary>",
        ["row"],
        SLICE_BYTES,
    )
    rows = rows.selectExpr("row", "posexplode(pieces) AS (piece, tokens)").selectExpr(
        "*",
        f"piece * {capacity}L AS start",
        f"length(tokens) DIV {_TOKEN_ID_DTYPE.itemsize} AS length",
    )
    return unpack(rows, "piece", "start", "length", "tokens")


def assign_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequences have no gaps. Rows of equal length fill slots in ``order``, and tied rows get
    distinct slots. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    sort_key = struct(*map(exactly, order)).alias("order")
    rows = materialize_as_table(
        pieces.select(pack(pieces.columns), length.alias("length"), sort_key)
    )
    counts = dict(rows.filter("length > 0").groupBy("length").count().collect())
    slot_array = np.array(
        list(_slots(plan_sequences(counts, capacity))), np.int64
    ).reshape(-1, 6)
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_array.T), _SLOT_COLUMNS)
    )
    # Safe to broadcast: the plan's size scales with the capacity, not the corpus.
    slots = broadcast(slots.withColumnRenamed("length", "slot_length"))
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments = (
        add_row_numbers(rows, ["length"], ["order"], "rank")
        .join(slots, join_condition, "left")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withColumn(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return unpack(assignments, "sequence_id", "offset")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``tokens`` in offset order, returning one row per sequence."""
    piece_sql = "struct(offset, length, doc_id, piece, start) AS piece"
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(expr(f"sort_array(collect_list(struct({piece_sql}, tokens))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.tokens, X'', (joined, tokens) -> joined || tokens) AS tokens",
            "parts.piece AS pieces",
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover all pieces, given their ``counts`` by length.

    Greedily filling each sequence can exhaust the short pieces needed to fill gaps next to long
    ones. A second plan therefore seeds each sequence with the longest remaining piece (Fleszar and
    Hindi, 2002), and is used if it needs fewer sequences.
    """
    plans = (
        list(pack_fullest_first(counts, capacity, seeded)) for seeded in (False, True)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def pack_fullest_first(
    counts: Mapping[int, int], capacity: int, seeded: bool
) -> Iterator[PackingPattern]:
    """Greedily yield minimum-slack patterns until all pieces are packed.

    If ``seeded``, each pattern includes the longest remaining piece. A pattern stays optimal while
    its pieces are available, so it is repeated until they run out.
    """
    inventory = _PieceInventory(counts, capacity)
    while inventory.lengths:
        seed_piece = Counter(inventory.lengths[-1:] if seeded else [])
        inventory.remove(seed_piece)
        fill_pieces = inventory.fullest(capacity - sum(seed_piece))
        inventory.remove(fill_pieces)
        copies = seed_piece + fill_pieces
        repeats = min(
            inventory.left[length] // count for length, count in copies.items()
        )
        if repeats:
            inventory.remove(
                {length: count * repeats for length, count in copies.items()}
            )
        yield PackingPattern(copies, 1 + repeats)


class _PieceInventory:
    """Remaining piece counts, with a subset-sum bitset for each prefix of the sorted lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.left = dict(counts)
        self.lengths = sorted(counts)
        self._capacity = capacity
        self._sums = [1] + [0] * len(counts)
        self._update(0)

    def fullest(self, max_total: int) -> Counter[int]:
        """Return the lengths with the largest sum up to ``max_total``; ties favor longer pieces."""
        total = (self._sums[-1] & (2 << max_total) - 1).bit_length() - 1
        selected, index = Counter(), len(self.lengths)
        while total:
            index = bisect_right(self.lengths, total, hi=index) - 1
            length = self.lengths[index]
            copies = min(self.left[length], total // length)
            while not self._sums[index] >> total - copies * length & 1:
                copies -= 1
            if copies:
                selected[length] = copies
                total -= copies * length
        return selected

    def remove(self, pieces: Mapping[int, int]) -> None:
        """Remove the given number of pieces of each length."""
        for length, count in pieces.items():
            self.left[length] -= count
            index = bisect_left(self.lengths, length)
            self._update(index)
            if not self.left[length]:
                del self.lengths[index], self._sums[index + 1]

    def _update(self, start_index: int) -> None:
        """Recompute the bitsets from ``start_index``, stopping at the first unchanged one."""
        capacity_mask = (2 << self._capacity) - 1
        for index in range(start_index, len(self.lengths)):
            length = self.lengths[index]
            sums = self._sums[index]
            step = 1
            usable_copies = min(self.left[length], self._capacity // length)
            while usable_copies:
                sums |= sums << step * length
                usable_copies -= step
                step = min(2 * step, usable_copies)
            sums &= capacity_mask
            if sums == self._sums[index + 1]:
                return
            self._sums[index + 1] = sums


def _slots(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map a length's rank range to one pattern's sequences."""
    next_rank, first_sequence = Counter(), 0
    for copies, n_sequences in plan:
        offset = 0
        for length, count in copies.items():
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += count * length
        first_sequence += n_sequences
