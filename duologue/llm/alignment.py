"""Align the tokens of two tokenizers for cross-vocabulary distillation.

Tokenizer A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Both encode the text
with a prefix space and treat special token strings as plain text. Tokens are split into *groups*
at the byte offsets where both tokenizers end a token, and each A token is *linked* to every B token
in its group. A text has no tokens if it is null or empty, or if either tokenizer changes its bytes.

Tokens are several times the size of their text, so they are never stored or shuffled. The first
pass counts the linked id pairs, and the second realigns the texts and looks up the counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, zeroifnull

from duologue.common.tasks import slice_batches
from duologue.common.workspace import materialize_as_table
from duologue.llm import encoders
from duologue.llm.columns import map_column, pack, prepare_tasks, unpack
from duologue.llm.pair_counts import (
    ID_BITS,
    FrequentPairs,
    PairCounts,
    aggregate_pair_counts,
)
from duologue.llm.vocabulary import DEFAULT_MODEL, read_tokenizer_file, segment_sums

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_GROUPS_TYPE = "array<struct<a: array<int>, b: array<int>>>"
_RARE_PAIRS_SCHEMA = "rare array<struct<pair: bigint, links: bigint>>"
# Separator after an id: within a side, after the A side, after the B side, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")

_TOKENS_PER_CHUNK = 100_000
_MAX_BUFFERED_PAIRS = 1_000_000
_LARGE_GROUP_THRESHOLD = 64


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of the two tokenizer files."""

    a: bytes
    b: bytes

    @classmethod
    def read(
        cls,
        a_path: str | os.PathLike | None = None,
        b_path: str | os.PathLike | None = None,
    ) -> TokenizerPair:
        """Read both tokenizer files, defaulting to those in ``TOKENIZER_DIR``."""
        files = (a_path, DEFAULT_TOKENIZER), (b_path, DEFAULT_MODEL)
        return cls(*(read_tokenizer_file(*file) for file in files))

    def align(self, texts: pa.Array) -> Iterator[AlignedBatch]:
        """Align texts that already have a prefix space, yielding chunks of complete texts."""
        tokenizers = encoders.load_json_encoder(
            self.a, True
        ), encoders.load_piece_encoder(self.b)
        texts, encoded = texts.cast(pa.large_binary()), [
            tokenizer.encode(texts) for tokenizer in tokenizers
        ]
        chunk_ids = encoded[0].offsets.to_numpy()[:-1] // _TOKENS_PER_CHUNK
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
        ):
            ids = [id_lists[start:end] for id_lists in encoded]
            yield AlignedBatch.of(
                texts[start:end], ids, [tokenizer.spellings for tokenizer in tokenizers]
            )


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts | None = None,
    keep: Sequence[str] = ("doc_id",),
    as_text: bool = False,
    condense: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens.

    Return the ``keep`` columns plus ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.
    Each group holds the id lists ``a`` and ``b``; ``as_text`` serializes the groups as
    ``a1,a2|b1;a3|b2,b3``. ``condense`` replaces the groups, for example with a digest, so that
    downstream stages do not have to carry them.

    If ``counts`` is given, ``count_sum`` is the sum of the counts of all links, and ``n_best`` is
    the number of links with the highest count for their A id, including ties. A pair missing from
    ``counts`` has count 0 and is never best. A text without tokens gets zeros and no groups. Every
    input row produces an output row, including duplicates and rows without an id.
    """
    packed_df = docs.select(pack(keep), "text")

    def run_alignment(
        extra_columns_fn: Callable[[AlignedBatch], Sequence[pa.Array]],
        *extra_fields: str,
    ) -> DataFrame:
        def align_batch(texts: pa.Array) -> list[pa.Array]:
            chunk_results = [
                (
                    *chunk.sizes(),
                    chunk.as_text() if as_text else chunk.as_lists(),
                    *extra_columns_fn(chunk),
                )
                for chunk in tokenizers.align(texts)
            ]
            return [pa.concat_arrays(column) for column in zip(*chunk_results)]

        groups_field = f"groups {'string' if as_text else _GROUPS_TYPE}"
        schema = ", ".join(
            [*(f"{name} bigint" for name in _SIZE_COLUMNS), groups_field, *extra_fields]
        )
        aligned_df = map_column(
            packed_df,
            _text_with_prefix_space(),
            align_batch,
            schema,
            ["row"],
            encoders.SLICE_BYTES,
        )
        return (
            aligned_df.withColumn("groups", condense(col("groups")))
            if condense
            else aligned_df
        )

    if counts is None:
        return unpack(run_alignment(lambda _: ()), *_SIZE_COLUMNS, "groups")
    frequent_pairs = counts.frequent()
    broadcast_pairs = docs.sparkSession.sparkContext.broadcast(frequent_pairs)
    score_fields = [
        "n_best bigint",
        "count_sum bigint",
        *([] if frequent_pairs.is_whole else [_RARE_PAIRS_SCHEMA]),
    ]
    scored_df = run_alignment(
        lambda chunk: chunk.links().score(broadcast_pairs.value), *score_fields
    )
    if not frequent_pairs.is_whole:
        scored_df = _add_rare_pair_scores(scored_df, counts)
    return unpack(scored_df, *_SIZE_COLUMNS, "n_best", "count_sum", "groups")


def count_pairs(docs: DataFrame, tokenizers: TokenizerPair) -> PairCounts:
    """Compute the document frequency of each linked id pair. Duplicate rows count separately."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, encoders.SLICE_BYTES):
            buffer += [
                chunk.links().tally() for chunk in tokenizers.align(batch.column(0))
            ]
            if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
                buffer = [_merge_partial_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_PAIRS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_partial_counts(buffer).to_batches()

    prepare_tasks(docs.sparkSession)
    return aggregate_pair_counts(
        docs.select(_text_with_prefix_space()).mapInArrow(
            count_partition, "pair bigint, count bigint"
        )
    )


class GroupedTokens(NamedTuple):
    """One tokenizer's token ids, where group ``g`` is ``ids[cuts[g]:cuts[g + 1]]``."""

    ids: np.ndarray
    cuts: np.ndarray

    def merge_repeats(
        self, group_indices: np.ndarray
    ) -> tuple[GroupedTokens, np.ndarray]:
        """Deduplicate ids within the given groups. Return the tokens and their multiplicities."""
        weights = np.ones(len(self.ids), np.int64)
        if not len(group_indices):
            return self, weights
        for start, end in zip(self.cuts[group_indices], self.cuts[group_indices + 1]):
            _, first_indices, counts = np.unique(
                self.ids[start:end], True, return_counts=True
            )
            weights[start:end] = 0
            weights[start + first_indices] = counts
        keep_mask = weights > 0
        return (
            GroupedTokens(
                self.ids[keep_mask], np.append(0, keep_mask.cumsum())[self.cuts]
            ),
            weights[keep_mask],
        )


class TokenLinks(NamedTuple):
    """Linked id ``pairs``, with their link counts in ``weights`` and text offsets in ``bounds``."""

    pairs: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def tally(self) -> pa.Table:
        """Return each distinct ``pair`` with the ``count`` of texts that contain it."""
        encoded = pa.array(self.pairs).dictionary_encode()
        text_pair_keys = np.sort(self._texts() << ID_BITS | encoded.indices.to_numpy())
        distinct_keys = text_pair_keys[np.diff(text_pair_keys, prepend=-1) > 0]
        return pa.table(
            {
                "pair": encoded.dictionary,
                "count": np.bincount(distinct_keys % (1 << ID_BITS)),
            }
        )

    def score(self, frequent_pairs: FrequentPairs) -> list[pa.Array]:
        """Return each text's number of best links and the sum of its links' counts.

        If the lookup table is incomplete, missing pairs are excluded from the scores and returned
        in an additional array (see ``listed``).
        """
        encoded = pa.array(self.pairs).dictionary_encode()
        lookup_results = frequent_pairs.look_up(encoded.dictionary.to_numpy())
        counts, is_best = (
            values[encoded.indices.to_numpy()] for values in lookup_results
        )
        weighted_scores = (values * self.weights for values in (is_best, counts))
        scores = [
            pa.array(segment_sums(values, self.bounds)) for values in weighted_scores
        ]
        if frequent_pairs.is_whole:
            return scores
        rare_idx = np.flatnonzero(counts == 0)
        rare_links = TokenLinks(
            self.pairs[rare_idx],
            self.weights[rare_idx],
            rare_idx.searchsorted(self.bounds),
        )
        return [*scores, rare_links.listed()]

    def listed(self) -> pa.ListArray:
        """Return each text's distinct pairs with the number of links per pair."""
        links = pa.table(
            {"text": self._texts(), "pair": self.pairs, "links": self.weights}
        )
        totals = links.group_by(["text", "pair"], use_threads=False).aggregate(
            [("links", "sum")]
        )
        totals = totals.sort_by("text")
        fields = [totals[name].to_numpy() for name in ("pair", "links_sum")]
        offsets = np.searchsorted(
            totals["text"].to_numpy(), np.arange(len(self.bounds))
        )
        structs = pa.StructArray.from_arrays(fields, ["pair", "links"])
        return pa.ListArray.from_arrays(offsets, structs)

    def _texts(self) -> np.ndarray:
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))


class AlignedBatch(NamedTuple):
    """A batch of aligned texts, where text ``t`` spans groups ``bounds[t]:bounds[t + 1]``."""

    a: GroupedTokens
    b: GroupedTokens
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, ids: Sequence[pa.Array], vocabs: Sequence[pa.Array]
    ) -> AlignedBatch:
        """Align the texts' A and B token ids into groups. ``vocabs`` maps each id to its bytes."""
        flat_ids, token_offsets, is_lossless = (
            [id_lists.flatten() for id_lists in ids],
            [],
            np.ones(len(texts), bool),
        )
        for id_lists, tokens, vocab in zip(ids, flat_ids, vocabs):
            data, byte_offsets = encoders.flatten_bytes(vocab.take(tokens))
            list_offsets = id_lists.offsets.to_numpy()
            decoded = encoders.between(
                data, byte_offsets[list_offsets - list_offsets[0]], pa.large_binary()
            )
            is_lossless &= np.asarray(pc.equal(decoded, texts))
            token_offsets.append(byte_offsets)
        if not is_lossless.all():
            masked_ids = [
                pc.if_else(is_lossless, id_lists, pa.scalar([], id_lists.type))
                for id_lists in ids
            ]
            return cls.of(pc.if_else(is_lossless, texts, b""), masked_ids, vocabs)
        boundary_counts = np.zeros(token_offsets[0][-1] + 1, np.int8)
        for byte_offsets in token_offsets:
            boundary_counts[byte_offsets] += 1
        a, b = (
            GroupedTokens(
                tokens.to_numpy(), np.flatnonzero(boundary_counts[byte_offsets] == 2)
            )
            for tokens, byte_offsets in zip(flat_ids, token_offsets)
        )
        return cls(
            a,
            b,
            token_offsets[0][a.cuts].searchsorted(encoders.flatten_bytes(texts)[1]),
        )

    def sizes(self) -> list[pa.Array]:
        """Count the A tokens, B tokens, groups and links in each text."""
        link_counts = segment_sums(
            np.diff(self.a.cuts) * np.diff(self.b.cuts), self.bounds
        )
        offsets = self.a.cuts[self.bounds], self.b.cuts[self.bounds], self.bounds
        return [pa.array(values) for values in (*map(np.diff, offsets), link_counts)]

    def links(self) -> TokenLinks:
        """Build the links as the cross product of the A and B tokens within each group.

        In a run of repeated characters, the two tokenizers may never share a token boundary. Links
        in such large groups are deduplicated: each id pair appears once, with a weight.
        """
        large_groups = np.flatnonzero(
            np.diff(self.a.cuts) * np.diff(self.b.cuts) > _LARGE_GROUP_THRESHOLD
        )
        (a, a_weights), (b, b_weights) = self.a.merge_repeats(
            large_groups
        ), self.b.merge_repeats(large_groups)
        a_sizes = np.diff(a.cuts)
        fanout = np.diff(b.cuts).repeat(a_sizes)
        link_offsets = np.append(0, fanout.cumsum())
        a_idx = np.arange(len(a.ids)).repeat(fanout)
        b_idx = (
            np.arange(link_offsets[-1])
            + (b.cuts[:-1].repeat(a_sizes) - link_offsets[:-1])[a_idx]
        )
        pairs = a.ids[a_idx].astype(np.int64) << ID_BITS | b.ids[b_idx]
        return TokenLinks(
            pairs,
            a_weights[a_idx] * b_weights[b_idx],
            link_offsets[a.cuts[self.bounds]],
        )

    def as_lists(self) -> pa.ListArray:
        """Return each text's groups as structs of the id lists ``a`` and ``b``."""
        id_lists = [
            pa.ListArray.from_arrays(side.cuts, side.ids) for side in (self.a, self.b)
        ]
        return pa.ListArray.from_arrays(
            self.bounds, pa.StructArray.from_arrays(id_lists, ["a", "b"])
        )

    def as_text(self) -> pa.StringArray:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a = self.a
        b = self.b
        n_separators = len(_SEPARATORS)
        group_offsets = a.cuts + b.cuts
        sizes = np.stack([np.diff(a.cuts), np.diff(b.cuts)], axis=1)
        is_a = np.tile([True, False], len(sizes)).repeat(sizes.ravel())
        string_idx = np.empty(group_offsets[-1], np.int32)
        string_idx[is_a], string_idx[~is_a] = a.ids * n_separators, b.ids * n_separators
        string_idx[a.cuts[1:] + b.cuts[:-1] - 1] += _SEPARATORS.index("|")
        string_idx[group_offsets[1:] - 1] += _SEPARATORS.index(";")
        string_idx[group_offsets[self.bounds[self.bounds > 0]] - 1] += 1
        id_bits = int(string_idx.max(initial=0) // n_separators).bit_length()
        data, byte_offsets = encoders.flatten_bytes(
            _build_id_strings(id_bits).take(string_idx)
        )
        serialized = encoders.between(
            data, byte_offsets[group_offsets[self.bounds]], pa.large_string()
        )
        return serialized.cast(pa.string())


def _text_with_prefix_space() -> Column:
    return expr("if(text != '', ' ' || text, '')")


def _merge_partial_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("pair", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(["pair", "count"])


def _add_rare_pair_scores(scored_df: DataFrame, counts: PairCounts) -> DataFrame:
    """Look up each row's ``rare`` pairs in the sharded counts and add them to its scores."""
    scored_df = materialize_as_table(
        scored_df.withColumn("key", monotonically_increasing_id())
    )
    rare_scores_df = (
        counts.look_up(scored_df.selectExpr("key", "inline(rare)"))
        .groupBy("key")
        .agg(
            expr("sum(if(is_best, links, 0)) AS more_n_best"),
            expr("sum(count * links) AS more_count_sum"),
        )
    )
    totals = {
        name: col(name) + zeroifnull(f"more_{name}") for name in ("n_best", "count_sum")
    }
    return scored_df.join(rare_scores_df, "key", "left").withColumns(totals)


@lru_cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every decimal id below ``2**bits``, suffixed with each separator."""
    strings = (
        f"{token_id}{separator}"
        for token_id in range(1 << bits)
        for separator in _SEPARATORS
    )
    return pa.array(strings, pa.large_string())
