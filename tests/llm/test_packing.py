"""Test chunking and packing against the tokenizer and brute force, using synthetic texts."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duologue.llm import packing, queries
from duologue.llm.vocabulary import read_tokenizer_file
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_df,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer_file(None, packing.DEFAULT_TOKENIZER))


def _reference_chunks(rows, capacity: int):
    for doc_id, text in rows:
        ids = [*_load_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            metadata = {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk),
            }
            yield metadata | {"tokens": struct.pack(f"<{len(chunk)}I", *chunk)}


def _validated_sequence_lengths(assignments: list[dict], capacity: int) -> list[int]:
    """Assert that no sequence has gaps or exceeds capacity, and return the sequence lengths."""
    lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@pytest.mark.parametrize("seeded", [False, True])
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(st.integers(1, 23), max_size=11))
def test_each_sequence_uses_best_fitting_subset_of_remaining_chunks(seeded, lengths):
    remaining = sorted(lengths, reverse=True)
    for length_counts, num_sequences in packing.pack_fullest_first(
        Counter(lengths), 23, seeded
    ):
        for _ in range(num_sequences):
            subsets = (
                c for n in range(len(remaining)) for c in combinations(remaining, n + 1)
            )
            feasible = (
                c
                for c in subsets
                if sum(c) <= 23 and (c[0] == remaining[0] or not seeded)
            )
            best = max(feasible, key=lambda subset: (sum(subset), subset))
            assert Counter(best) == length_counts
            remaining = sorted(
                (Counter(remaining) - length_counts).elements(), reverse=True
            )
    assert not remaining


def test_selects_plan_with_fewer_sequences():
    assert packing.plan_sequences({6: 3, 3: 3}, 9) == [({6: 1, 3: 1}, 3)]
    assert (
        sum(n for _, n in packing.pack_fullest_first({7: 3, 4: 3}, 12, seeded=False))
        == 4
    )
    assert packing.plan_sequences({7: 3, 4: 3}, 12) == [({7: 1, 4: 1}, 3)]


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**9 // (length + 7) for length in range(1, 513)}
    plan = packing.plan_sequences(counts, 512)
    min_sequences = math.ceil(sum(length * n for length, n in counts.items()) / 512)
    assert (
        len(plan) < 2000 and sum(pattern.sequences for pattern in plan) == min_sequences
    )


def test_corpus_chunks_match_tokenizer_and_pack_near_optimally(spark):
    assignments = collect_dicts(queries.packed_chunks(spark, table_folder()))
    expected = list(
        _reference_chunks(
            [(row["doc_id"], row["text"]) for row in read_table_rows()], 2048
        )
    )
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("tokens"))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in assignments], expected
    )
    lengths = _validated_sequence_lengths(assignments, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_packs_each_chunk_of_edge_case_rows_exactly_once(spark, as_if_large):
    sequences = collect_dicts(
        packing.pack_documents(
            with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)), capacity=50
        )
    )
    actual = []
    for row in sequences:
        assert (
            sum(chunk["length"] for chunk in row["pieces"])
            == len(row["tokens"]) // 4
            <= 50
        )
        for chunk in row["pieces"]:
            byte_offset = 4 * chunk.pop("offset")
            actual.append(
                chunk
                | {
                    "tokens": row["tokens"][
                        byte_offset : byte_offset + 4 * chunk["length"]
                    ]
                }
            )
    assert_same_rows(actual, list(_reference_chunks(EDGE_CASE_ROWS, 50)))


def test_splits_text_only_when_it_exceeds_capacity(spark):
    docs = with_conflicting_columns(make_df(spark, [(n, "a " * n) for n in (3, 4, 7)]))
    chunks = packing.tokenize_into_pieces(
        docs, capacity=4, keep=["doc_id", *CONFLICTING_COLUMNS]
    )
    assert collect_sorted_tuples(chunks, "doc_id", "length") == [
        (3, 4),
        (4, 1),
        (4, 4),
        (7, 4),
        (7, 4),
    ]
    assert chunks.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "piece",
        "start",
        "length",
        "tokens",
    ]


def test_assignments_are_independent_of_partitioning_with_skewed_lengths(
    spark, as_if_large
):
    rows = [(n, 0, 3 if n % 2 else n % 10 + 1) for n in range(3000)]
    invalid_rows = [(-1, 0, None), (-2, 0, 0), (-3, 0, 11)]
    chunks = with_conflicting_columns(
        make_df(
            spark, rows + invalid_rows, "doc_id bigint, piece bigint, length bigint"
        )
    )
    assignments = collect_dicts(packing.assign_sequences(chunks, capacity=10))
    assert_same_rows(
        collect_dicts(packing.assign_sequences(chunks.repartition(7), capacity=10)),
        assignments,
    )
    assert {row["doc_id"] for row in assignments if row["sequence_id"] is None} == {
        -1,
        -2,
        -3,
    }
    assert (
        sum(
            _validated_sequence_lengths(
                [row for row in assignments if row["doc_id"] >= 0], 10
            )
        )
        == 12_000
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(make_df(spark, [])).count() == 0
