"""Test token alignment against a whole-text reference implementation. Edge cases are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duologue.llm import alignment, pair_counts, queries
from duologue.llm.chat_trees import DEFAULT_RANKS, load_encoding
from duologue.llm.perfect_hash import PerfectHash
from duologue.llm.vocabulary import read_tokenizer_file
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

TRICKY_ROWS = [
    *EDGE_CASE_ROWS,
    (10, "a low block ▁ comes back as a space"),
    (11, "<|endoftext|> <s> <unk> <0x41>"),
    (12, "x" + "ab" * 700 + " " + "=" * 999),
    *((20 + n, generate_text(n)) for n in range(20)),
]


@cache
def _load_reference_tokenizers():
    files = alignment.TokenizerPair.read()
    tokenizer_a = Tokenizer.from_buffer(files.a)
    tokenizer_a.encode_special_tokens = True
    encoding_a = load_encoding(read_tokenizer_file(None, DEFAULT_RANKS))
    return tokenizer_a, encoding_a, SentencePieceProcessor(model_proto=files.b)


def _reference_token_groups(text: str | None) -> list[dict]:
    a, encoding_a, b = _load_reference_tokenizers()
    ids = {
        "a": a.encode(f" {text}", add_special_tokens=False).ids,
        "b": b.encode(text or ""),
    }
    pieces = ((n, b.id_to_piece(n).replace("▁", " ")) for n in ids["b"])
    token_bytes = {
        "a": encoding_a.decode_tokens_bytes(ids["a"]),
        "b": [bytes.fromhex(p[3:5]) if b.is_byte(n) else p.encode() for n, p in pieces],
    }
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes.values()
    ):
        return []
    ends = {
        side: list(accumulate(map(len, tokens))) for side, tokens in token_bytes.items()
    }
    shared_ends = set(ends["a"]) & set(ends["b"])
    groups = [{"a": [], "b": []} for _ in shared_ends]
    for side in "ab":
        group_index = 0
        for token, end in zip(ids[side], ends[side]):
            groups[group_index][side].append(token)
            group_index += end in shared_ends
    return groups


def _count_links(groups: list[dict]) -> Counter:
    return Counter((a, b) for group in groups for a in group["a"] for b in group["b"])


def _counts(rows) -> Counter:
    return Counter(
        pair for _, text in rows for pair in _count_links(_reference_token_groups(text))
    )


def _expected_alignment(rows, counts: Counter):
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for doc_id, text in rows:
        links = _count_links(groups := _reference_token_groups(text))
        yield {
            "doc_id": doc_id,
            **{f"n_{side}": sum(len(group[side]) for group in groups) for side in "ab"},
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                n
                for pair, n in links.items()
                if 0 < counts[pair] == max_counts[pair[0]]
            ),
            "count_sum": sum(n * counts[pair] for pair, n in links.items()),
            "groups": groups,
        }


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect(size):
    numbers = np.random.default_rng(size).permutation(size)
    keys = numbers // 200 << 32 | numbers % 200
    perfect_hash = PerfectHash(PerfectHash.build(np.tile(keys, 2)).levels)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * size + 256
    assert all(0 <= slot < max(size, 1) for slot in perfect_hash.slots(-1 - keys))


def test_corpus_alignment_matches_reference(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(scale="sf0.001")]
    expected = list(_expected_alignment(rows, _counts(rows)))
    for row in expected:
        sides = (
            [",".join(map(str, group[side])) for side in "ab"]
            for group in row.pop("groups")
        )
        text = ";".join(map("|".join, sides))
        row["groups_sha256"] = text and hashlib.sha256(text.encode()).hexdigest()
    assert_same_rows(
        collect_dicts(queries.aligned_documents(spark, table_folder("sf0.001"))),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 10_000, -1])
def test_aligns_edge_cases_across_shards_and_levels(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.duologue.broadcastBytes": broadcast_bytes})
    for name, value in {
        "_PAIRS_PER_SHARD": 700,
        "_ROWS_PER_GROUP": 250,
        "_FAN_IN": 3,
    }.items():
        monkeypatch.setattr(pair_counts, name, value)
    tokenizers = alignment.TokenizerPair.read()
    ref_counts = _counts(TRICKY_ROWS)
    counts = alignment.count_pairs(
        with_conflicting_columns(make_df(spark, TRICKY_ROWS)), tokenizers
    )
    assert counts.n_shards > 2
    assert collect_sorted_tuples(counts.rows(), "*") == sorted(
        (*pair, n) for pair, n in ref_counts.items()
    )

    rows = [*TRICKY_ROWS, (99, "Unheard-of zygotes quarrel")]
    docs = with_conflicting_columns(make_df(spark, rows))
    aligned = alignment.align_documents(
        docs, tokenizers, counts, keep=["doc_id", *CONFLICTING_COLUMNS]
    )
    expected = [
        row | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in _expected_alignment(rows, ref_counts)
    ]
    assert_same_rows(collect_dicts(aligned), expected)


def test_shuffles_only_pairs_too_rare_to_broadcast(spark, configure, monkeypatch):
    rows = TRICKY_ROWS[-20:]
    looked_up = []
    original_look_up = pair_counts.PairCounts.look_up
    docs = make_df(spark, rows)
    tokenizers = alignment.TokenizerPair.read()
    ref_counts = _counts(rows)
    n_frequent = sum(count > 1 for count in ref_counts.values())
    configure(
        {"spark.duologue.broadcastBytes": n_frequent * pair_counts._BYTES_PER_PAIR}
    )

    def spy_look_up(counts, pairs):
        looked_up.extend(
            divmod(row.pair, 1 << pair_counts.ID_BITS) for row in pairs.collect()
        )
        return original_look_up(counts, pairs)

    monkeypatch.setattr(pair_counts.PairCounts, "look_up", spy_look_up)
    aligned = alignment.align_documents(
        docs, tokenizers, alignment.count_pairs(docs, tokenizers)
    )
    assert_same_rows(
        collect_dicts(aligned), list(_expected_alignment(rows, ref_counts))
    )
    assert n_frequent and sorted(looked_up) == sorted(
        pair for pair, n in ref_counts.items() if n == 1
    )


def test_large_group_yields_weighted_distinct_links():
    tokens = alignment.GroupedTokens(
        np.tile(np.array([5, 6], np.int32), 500_000), np.array([0, 1_000_000])
    )
    links = alignment.AlignedBatch(tokens, tokens, np.array([0, 0, 1])).links()
    assert len(links.pairs) == 4 and links.weights.sum() == 10**12
    assert links.bounds.tolist() == [0, 0, 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "▁")]])
def test_handles_tables_without_tokens(spark, rows):
    docs = make_df(spark, rows)
    tokenizers = alignment.TokenizerPair.read()
    counts = alignment.count_pairs(docs, tokenizers)
    aligned = alignment.align_documents(docs, tokenizers, counts, as_text=True)
    assert collect_sorted_tuples(aligned, "*") == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
    assert collect_sorted_tuples(
        alignment.align_documents(docs, tokenizers), "groups"
    ) == [([],)] * len(rows)
