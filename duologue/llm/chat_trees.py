"""Merge conversations into prefix trees for training, so shared prefixes are computed once.

A tree stores its turns in depth-first order, with each shared turn stored once. It occupies one
row, or several ``parts`` if it has too many turns. Each row holds the ``tree_id``, a zero-based
``part`` index, and the ``token_ids`` starting at offset ``first_token``. All intervals are token
offsets into the whole tree, so they do not depend on how it is split.

* ``position_ids`` count from the root, as if each conversation were a separate sequence.
* ``loss_mask`` is true for exactly the tokens of the texts that contribute to the loss.
* ``nodes`` has one entry per turn: its token range from ``start`` to ``end`` (exclusive), a loss
  ``weight`` equal to the number of conversations that contain it, and ``attends``, the token
  intervals of its ancestors. A token may attend to those intervals and causally to its own turn.
* ``conversations`` maps each ``conv_id`` to its last ``node`` in this row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, greatest, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duologue.common.joins import fits_broadcast, join_skewed_groups, apply_bloom_filter
from duologue.common.ordering import (
    add_running_aggregates,
    add_row_numbers,
    sort_into_blocks,
)
from duologue.common.tasks import (
    Record,
    flat_map_rows,
    map_partitions,
    record_batches,
    get_partition_count,
)
from duologue.common.workspace import materialize_as_table
from duologue.functions.aggregates import ordered_list
from duologue.llm.chat_template import parse_turns, render_turn, unescape
from duologue.llm.columns import prepare_tasks
from duologue.llm.vocabulary import read_tokenizer_file

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A huge run of one character class overflows the tokenizer's stack, so longer runs are split.
MAX_RUN_LENGTH = 100_000
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

_PARTS_PER_BLOCK = 4096

TREE_SCHEMA = """
    tree_id bigint, part bigint, parts bigint, first_token bigint,
    token_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>,
    nodes array<struct<
        start: bigint, end: bigint, weight: int, attends: array<struct<start: bigint, end: bigint>>
    >>,
    conversations array<struct<conv_id: bigint, node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id bigint, part bigint, parts bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""


def build_trees(
    turns: DataFrame,
    ranks_path: str | os.PathLike | None = None,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    max_turns: int = 1024,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format, tokenize and merge rows of ``conv_id``, ``turn``, ``role``, ``text`` into trees.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become
    repeated turns. A null role or text is treated as empty, all rows with a null id form one
    conversation, and other columns are ignored. A tree takes the id of its first conversation.

    Conversations with the same first turn are ordered depth-first by their turn hashes and packed
    into trees of at most ``max_conversations`` and ``max_tokens``, each of which repeats the shared
    turns. Nothing is truncated: a conversation that exceeds ``max_tokens`` or ``max_turns`` gets
    its own tree, with ``max_turns`` turns per part. The result does not depend on partitioning.
    """
    ranks = read_tokenizer_file(ranks_path, DEFAULT_RANKS)
    turn_expr = "(isnull(turn) AS last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    turns_df = turns.selectExpr("conv_id", f"{turn_expr} AS turn")
    long_counts_df = turns_df.groupBy("conv_id").count().where(col("count") > max_turns)
    turns_df = join_skewed_groups(
        turns_df, long_counts_df, ["conv_id"], "count", "turn", sparse=True
    )
    short_df = turns_df.where("count IS NULL").drop("count")
    ordered_df = _order_depth_first(
        short_df, _plan_batches(short_df, max_tokens, max_conversations)
    )
    conversations_df = ordered_df.unionByName(
        _split_long_conversations(turns_df.where("count > 0"), max_turns, ranks), True
    )

    def merge_into_trees(conversations: Iterator[Record]) -> Iterator[Record]:
        tree = None
        for conversation in conversations:
            if not (tree and tree.add(conversation, max_tokens)):
                if tree:
                    yield tree.as_record()
                tree = _PrefixTree(conversation, load_encoding(ranks), loss_roles)
        if tree:
            yield tree.as_record()

    return map_partitions(conversations_df, merge_into_trees, TREE_SCHEMA)


def read_conversations(
    trees: DataFrame, ranks_path: str | os.PathLike | None = None
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn may attend to.

    Returns ``conv_id``, ``part`` and ``parts``, along with each part's ``formatted`` text, parsed
    ``turns`` and unescaped ``loss_text``.
    """
    ranks = read_tokenizer_file(ranks_path, DEFAULT_RANKS)
    arrow_schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        conversations = chain.from_iterable(
            _read_tree(tree, load_encoding(ranks)) for tree in tree_rows
        )
        return record_batches(conversations, arrow_schema)

    prepare_tasks(trees.sparkSession)
    return trees.drop("position_ids").mapInArrow(decode_batches, CONVERSATION_SCHEMA)


@lru_cache(maxsize=1)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, which a Python worker keeps from task to task."""
    pairs = map(bytes.split, ranks.splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


def _read_tree(tree: pa.StructScalar, encoding: tiktoken.Encoding) -> Iterator[Record]:
    tokens, loss_mask = (
        np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
    )
    offset = tree["first_token"].as_py()
    part_info = {n: tree[n].as_py() for n in ("part", "parts")}
    for conversation in tree["conversations"].as_py():
        node = tree["nodes"][conversation["node"]].as_py()
        spans = [
            np.arange(max(s["start"], offset), s["end"])
            for s in (*node["attends"], node)
        ]
        indices = np.concatenate(spans) - offset
        formatted = encoding.decode(tokens[indices].tolist())
        yield conversation | part_info | {
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": unescape(
                encoding.decode(tokens[indices[loss_mask[indices]]].tolist())
            ),
        }


def _plan_batches(
    turns_df: DataFrame, max_tokens: int, max_conversations: int
) -> DataFrame:
    """Assign a ``batch`` and depth-first ``rank`` to conversations that may share a first turn.

    A conversation's cost is the byte size of the turns not shared with the previous one. Every
    token is at least one byte, so a batch that costs ``max_tokens`` is roughly one tree. Among
    duplicate conversations in a batch, only the first has ``ids``, which lists all of them.
    """
    digest_expr = "unhex(sha2(length(turn.role) || ' ' || turn.role || turn.text, 256))"
    turn_fields = f"{digest_expr} AS said, octet_length(turn.text) AS bytes"
    turn_summaries = expr(
        f"sort_array(collect_list((turn.last, turn.turn, {turn_fields}))) AS turns"
    )
    paths_df = materialize_as_table(
        turns_df.groupBy("conv_id")
        .agg(turn_summaries)
        .selectExpr(
            "conv_id", "turns.turn AS numbers", "turns.said AS path", "turns.bytes"
        )
        .withColumn("opening", expr("xxhash64(path[0])"))
    )
    candidates_df = apply_bloom_filter(
        paths_df, paths_df.groupBy("opening").count().where("count > 1"), ["opening"]
    )
    window_args = ["opening"], "_block", ["_serial"]
    blocks_df = sort_into_blocks(candidates_df, ["path", "conv_id"])
    first_mismatch = "array_position(zip_with(path, coalesce(last, array()), (a, b) -> a <=> b), false)"
    suffix_bytes = f"slice(bytes, int(nullif({first_mismatch}, 0)), size(bytes))"
    cost_expr = f"aggregate({suffix_bytes}, 0L, (sum, size) -> sum + size) * {max_conversations}"
    costs_df = materialize_as_table(
        add_running_aggregates(
            blocks_df, *window_args, maxima={"last": col("path")}
        ).selectExpr(
            "* EXCEPT (last, bytes)", "size(path) AS n", f"{cost_expr} AS cost"
        )
    )
    running_sums = {"rank": lit(1), "spent": greatest("cost", lit(max_tokens))}
    batch_expr = (
        f"(opening, spent DIV {max_tokens * max_conversations} AS page) AS batch"
    )
    return (
        add_running_aggregates(costs_df, *window_args, running_sums)
        .groupBy(expr(batch_expr), "path", "numbers", "n")
        .agg(expr("min(rank) AS rank"), ordered_list("conv_id", "rank").alias("ids"))
        .selectExpr("batch", "rank", "n", "ids", "posexplode(ids) AS (copy, conv_id)")
        .selectExpr("conv_id", "batch", "rank", "n", "IF(copy = 0, ids, NULL) AS ids")
    )


def _order_depth_first(turns_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Assemble whole conversations, keeping each ``batch`` contiguous and sorted by rank.

    If the plan can be broadcast, texts are shuffled once and duplicates are not shuffled at all.
    Otherwise, the conversations in the plan are also shuffled for the join. Batches with the same
    first turn are assigned to partitions round-robin.
    """
    plan_df = materialize_as_table(plan_df)
    n_partitions = get_partition_count(turns_df.sparkSession)
    if fits_broadcast(plan_df):
        broadcast_df = broadcast(plan_df.withColumnRenamed("conv_id", "planned_id"))
        turns_df = turns_df.join(broadcast_df, expr("conv_id <=> planned_id"), "left")
    else:
        turns_df = join_skewed_groups(
            turns_df, plan_df, ["conv_id"], "n", "turn", sparse=True
        )
    partition_expr = f"int(pmod(coalesce((batch.opening >> 1) + batch.page, xxhash64(conv_id)), {n_partitions}))"
    return (
        turns_df.where("batch IS NULL OR ids IS NOT NULL")
        .withColumn("home", expr(partition_expr))
        .repartitionById(n_partitions, "home")
        .groupBy("home", "batch", "rank", "conv_id")
        .agg(_ordered_turns(), expr("coalesce(any_value(ids), array(conv_id)) AS ids"))
        .sortWithinPartitions("batch", "rank")
        .withColumn("conv_id", explode("ids"))
        .selectExpr(
            "batch",
            "conv_id",
            "turns",
            "0L AS part",
            "1L AS parts",
            "0L AS first_token",
        )
    )


def _split_long_conversations(
    turns_df: DataFrame, max_turns: int, ranks: bytes
) -> DataFrame:
    """Split long conversations into one row per part, without collecting any in a single task."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("key", struct("conv_id"))
    part_exprs = (
        f"place DIV {max_turns} AS part",
        f"(count - 1) DIV {max_turns} + 1 AS parts",
    )
    split_df = add_row_numbers(keyed_df, ["key"], ["turn"], "place").selectExpr(
        "*", *part_exprs
    )
    return (
        split_df.groupBy("key", "part", "parts")
        .agg(_ordered_turns())
        .join(_part_token_offsets(split_df, ranks), ["key", "part"])
        .selectExpr(
            "key.conv_id", "turns", "part", "parts", "earlier_tokens AS first_token"
        )
    )


def _ordered_turns() -> Column:
    turns_expr = "transform(sort_array(collect_list(turn)), t -> (t.role AS role, t.text AS text))"
    return expr(turns_expr).alias("turns")


def _part_token_offsets(split_df: DataFrame, ranks: bytes) -> DataFrame:
    """Count the tokens in all preceding parts, per ``key`` and ``part`` of a long conversation."""

    def count_tokens(row: Record) -> Iterator[Record]:
        n_tokens = sum(map(len, _tokenize_turn(row["turn"], load_encoding(ranks))))
        yield {"key": row["key"], "part": row["part"], "tokens": n_tokens}

    schema = f"key {split_df.schema['key'].dataType.simpleString()}, part bigint, tokens bigint"
    counts_df = materialize_as_table(
        flat_map_rows(split_df.select("key", "part", "turn"), count_tokens, schema)
        .groupBy("key", "part")
        .agg(
            expr("sum(tokens) AS tokens"), expr(f"part DIV {_PARTS_PER_BLOCK} AS block")
        )
    )
    offsets_df = add_running_aggregates(
        counts_df, ["key"], "block", ["part"], {"earlier_tokens": col("tokens")}
    )
    return offsets_df.select("key", "part", "earlier_tokens")


def _tokenize_turn(turn: Record, encoding: tiktoken.Encoding) -> list[list[int]]:
    """Return the token ids of a turn's template prefix, its text and its template suffix."""
    return [_encode(text, encoding) for text in render_turn(turn["role"], turn["text"])]


def _encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    if len(text) <= MAX_RUN_LENGTH:
        return encoding.encode_ordinary(text)
    runs = (match[0] for match in _SPLIT_REGEX.finditer(text))
    chunks = (
        run[i : i + MAX_RUN_LENGTH]
        for run in runs
        for i in range(0, len(run), MAX_RUN_LENGTH)
    )
    return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))


class _PrefixTree:
    """Prefix tree built in depth-first order, so only its most recent branch can be shared."""

    def __init__(
        self, first: Record, encoding: tiktoken.Encoding, loss_roles: Sequence[str]
    ):
        self._first = first
        self._encoding = encoding
        self._loss_roles = loss_roles
        self._tokens = []
        self._positions = []
        self._mask = []
        self._nodes, self._members = [], []
        self._branch: list[tuple[Record, int]] = []
        self._grow(first, [_tokenize_turn(turn, encoding) for turn in first["turns"]])

    def add(self, conversation: Record, max_tokens: int) -> bool:
        """Add a same-batch conversation if it shares a prefix and fits; return True if added."""
        if (
            conversation["batch"] is None
            or conversation["batch"] != self._first["batch"]
        ):
            return False
        turns = conversation["turns"]
        n_shared = len(
            list(
                takewhile(lambda pair: pair[0][0] == pair[1], zip(self._branch, turns))
            )
        )
        new_turn_tokens = [
            _tokenize_turn(turn, self._encoding) for turn in turns[n_shared:]
        ]
        n_new_tokens = sum(len(ids) for turn in new_turn_tokens for ids in turn)
        if not n_shared or (
            n_new_tokens and len(self._tokens) + n_new_tokens > max_tokens
        ):
            return False
        del self._branch[n_shared:]
        self._grow(conversation, new_turn_tokens)
        return True

    def as_record(self) -> Record:
        """Return the tree, or this part of it, as an output row."""
        return {
            name: self._first[name] for name in ("part", "parts", "first_token")
        } | {
            "tree_id": self._first["conv_id"],
            "token_ids": np.array(self._tokens, np.int32),
            "position_ids": np.array(self._positions, np.int64),
            "loss_mask": np.array(self._mask),
            "nodes": self._nodes,
            "conversations": self._members,
        }

    def _grow(
        self, conversation: Record, new_turn_tokens: list[list[list[int]]]
    ) -> None:
        for turn, ids in zip(
            conversation["turns"][len(self._branch) :], new_turn_tokens
        ):
            self._append(turn, *ids)
        for _, node_index in self._branch:
            self._nodes[node_index]["weight"] += 1
        self._members.append(
            {"conv_id": conversation["conv_id"], "node": self._branch[-1][1]}
        )

    def _append(
        self, turn: Record, prefix: list[int], body: list[int], suffix: list[int]
    ) -> None:
        offset = self._first["first_token"]
        attends = [{"start": 0, "end": offset}] if offset else []
        if self._branch:
            parent = self._nodes[self._branch[-1][1]]
            attends, span_start = list(parent["attends"]), parent["start"]
            if attends and attends[-1]["end"] == span_start:
                span_start = attends.pop()["start"]
            attends.append({"start": span_start, "end": parent["end"]})
        first_position = sum(span["end"] - span["start"] for span in attends)
        start = offset + len(self._tokens)
        size = len(prefix) + len(body) + len(suffix)
        self._tokens += prefix + body + suffix
        self._positions += range(first_position, first_position + size)
        is_loss_role = turn["role"] in self._loss_roles
        self._mask += (
            [False] * len(prefix) + [is_loss_role] * len(body) + [False] * len(suffix)
        )
        self._branch.append((turn, len(self._nodes)))
        self._nodes.append(
            {"start": start, "end": start + size, "weight": 0, "attends": attends}
        )
