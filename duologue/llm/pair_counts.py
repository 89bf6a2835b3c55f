"""Token pair counts, stored as dense vectors indexed by a minimal perfect hash.

A ``pair`` is a single integer with the first token id in its upper 32 bits. Pairs are sharded by
first id, so each task builds or holds only a bounded part of the table, and the maximum count per
first id can be computed within a shard. A few pairs account for most occurrences in any corpus, so
the most frequent ones are replicated to every task and only the rest need a shard lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from duologue.common.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import prepare_tasks
from duologue.llm.perfect_hash import PerfectHash

ID_BITS = 32

# An 8-byte key, an 8-byte count, and a small overhead for the hash.
_BYTES_PER_PAIR = 17
_PAIRS_PER_SHARD = 250_000
_ROWS_PER_GROUP = 1_000_000
_FAN_IN = 8
_CLASSES_PER_DOUBLING = 8

_HASHED_SHARD_SCHEMA = "shard bigint, levels array<binary>, pairs array<bigint>"


class Shard:
    """An in-memory lookup index over one row of the shard table."""

    def __init__(self, row: pa.Table):
        self._hash = PerfectHash(row["levels"][0].as_py())
        self._pairs = row["pairs"][0].values.to_numpy()
        self._counts = row["counts"][0].values.to_numpy()
        max_counts = np.zeros((self._pairs.max() >> ID_BITS) + 1, np.int64)
        np.maximum.at(max_counts, self._pairs >> ID_BITS, self._counts)
        self._is_best = self._counts == max_counts[self._pairs >> ID_BITS]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and whether it is the maximum for the pair's first id.

        Unknown pairs return 0 and false.
        """
        slots = self._hash.slots(pairs)
        is_known = self._pairs[slots] == pairs
        return self._counts[slots] * is_known, self._is_best[slots] & is_known


class FrequentPairs:
    """An in-memory cache of all pairs that meet a count threshold.

    ``is_whole`` is true if the cache covers the entire table. If any pair for a first id is cached,
    so is that id's most frequent pair, which makes ``is_best`` exact.
    """

    def __init__(self, rows: pa.Table, n_shards: int, is_whole: bool):
        self._n_shards, self.is_whole = n_shards, is_whole
        shard_ids = rows["shard"].to_pylist()
        self._shards = {
            shard_id: Shard(rows.slice(index, 1))
            for index, shard_id in enumerate(shard_ids)
        }

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up pairs in the cached shards. See ``Shard.look_up`` for the return values."""
        counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        shard_ids = (pairs >> ID_BITS) % self._n_shards
        for shard_id, shard in self._shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            counts[indices], is_best[indices] = shard.look_up(pairs[indices])
        return counts, is_best


@dataclass(frozen=True)
class PairCounts:
    """A materialized table with one row per ``shard``: hash ``levels``, ``pairs`` and ``counts``."""

    shards: DataFrame
    n_shards: int
    n_pairs: int

    def rows(self) -> DataFrame:
        """Return one row per pair, with ``a_id``, ``b_id`` and ``count``."""
        return self.shards.selectExpr("inline(arrays_zip(pairs, counts))").selectExpr(
            f"int(pairs >> {ID_BITS}) AS a_id",
            f"int(pairs % {1 << ID_BITS}) AS b_id",
            "counts AS count",
        )

    def frequent(self) -> FrequentPairs:
        """Collect the most frequent pairs into memory, up to the broadcast size limit."""
        broadcast_limit = self.shards.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        max_pairs = int(broadcast_limit) // _BYTES_PER_PAIR
        if self.n_pairs <= max_pairs:
            return FrequentPairs(self.shards.toArrow(), self.n_shards, is_whole=True)
        pairs = self.shards.selectExpr(
            "inline(arrays_zip(pairs, counts)) AS (pair, count)"
        )
        # Safe to collect: counts have 63 bits, so there are at most about 500 log-scale buckets.
        buckets = pairs.groupBy(floor(log2("count") * _CLASSES_PER_DOUBLING))
        min_count, n_pairs = None, 0
        for _, bucket_min, bucket_size in sorted(
            buckets.agg(F.min("count"), count("*")).collect()
        )[::-1]:
            if n_pairs + bucket_size > max_pairs:
                break
            min_count = bucket_min
            n_pairs = n_pairs + bucket_size
        top_pairs = pairs.filter(col("count") >= lit(min_count))
        n_shards = _shard_count(n_pairs)
        shards = _hash_shards(
            top_pairs, n_shards, f"{_HASHED_SHARD_SCHEMA}, counts array<bigint>"
        )
        return FrequentPairs(shards.toArrow(), n_shards, is_whole=False)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add ``count`` and ``is_best`` to materialized rows by cogrouping them with their shards."""
        columns = rows.columns

        def look_up_group(group: pa.Table, shard: pa.Table) -> pa.Table:
            pairs = group["pair"].to_numpy()
            defaults = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
            results = Shard(shard).look_up(pairs) if len(shard) else defaults
            return pa.table(
                [*group.select(columns).columns, *results],
                [*columns, "count", "is_best"],
            )

        schema = f"{rows.schema.toNullable().toDDL()}, count bigint, is_best boolean"
        return _cogroup_with_shards(
            rows, self.shards, self.n_shards, look_up_group, schema
        )


def aggregate_pair_counts(tallies: DataFrame) -> PairCounts:
    """Sum ``count`` by ``pair``.

    Builds a perfect hash over the distinct pairs. Tasks then scatter their rows into dense vectors,
    which are summed by tree aggregation. A pair takes one slot per vector, however frequent it is.
    """
    prepare_tasks(tallies.sparkSession)
    tallies = materialize_as_table(tallies)
    pairs = materialize_as_table(tallies.select("pair").distinct())
    n_pairs = pairs.count()
    n_shards = _shard_count(n_pairs)
    hashes = materialize_as_table(_hash_shards(pairs, n_shards, _HASHED_SHARD_SCHEMA))
    vector_schema = "shard bigint, way bigint, counts array<bigint>"
    vectors = _cogroup_with_shards(
        tallies, hashes, n_shards, _scatter_counts, vector_schema
    )
    merge_sql = "(sums, more) -> zip_with(sums, more, (x, y) -> coalesce(x, 0) + y)"
    vector_sum = expr(
        f"aggregate(collect_list(counts), array_repeat(0L, 0), {merge_sql}) AS counts"
    )
    n_groups = math.ceil(tallies.count() / _ROWS_PER_GROUP)
    while n_groups > 1:
        vectors = vectors.groupBy("shard", expr(f"way DIV {_FAN_IN} AS way")).agg(
            vector_sum
        )
        n_groups = math.ceil(n_groups / _FAN_IN)
    shards = hashes.hint("merge").join(vectors.drop("way"), "shard")
    return PairCounts(materialize_as_table(shards), n_shards, n_pairs)


def _shard_count(n_pairs: int) -> int:
    return max(math.ceil(n_pairs / _PAIRS_PER_SHARD), 1)


def _hash_shards(pairs: DataFrame, n_shards: int, schema: str) -> DataFrame:
    sharded_pairs = pairs.withColumn("shard", _shard_id(n_shards))
    return sharded_pairs.groupBy("shard").applyInArrow(_build_hash, schema)


def _shard_id(n_shards: int) -> Column:
    return expr(f"(pair >> {ID_BITS}) % {n_shards}")


def _cogroup_with_shards(
    rows: DataFrame,
    shards: DataFrame,
    n_shards: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup rows with a replica of their shard and apply ``function`` to each group.

    Rows are salted with a ``way`` column to bound the group size.
    """
    rows = rows.withColumn("shard", _shard_id(n_shards))
    salt_counts = rows.groupBy("shard").agg(
        expr(f"ceil(count(*) / {_ROWS_PER_GROUP}) AS ways")
    )
    # Safe to broadcast: the number of shards in use is bounded by the vocabulary size.
    salt_counts = broadcast(materialize_as_table(salt_counts))
    salt = pmod(xxhash64(*rows.columns), col("ways"))
    salted_rows = rows.join(salt_counts, "shard").withColumn("way", salt).drop("ways")
    replicas = shards.join(salt_counts, "shard").withColumn(
        "way", expr("explode(sequence(0, ways - 1))")
    )
    groups = salted_rows.groupBy("shard", "way").cogroup(
        replicas.groupBy("shard", "way")
    )
    return groups.applyInArrow(function, schema)


def _build_hash(rows: pa.Table) -> pa.Table:
    """Build one shard's perfect hash and order its pairs, and counts if present, by slot."""
    pairs = rows["pair"].to_numpy()
    perfect_hash = PerfectHash.build(pairs)
    by_slot = rows.drop_columns("shard").take(np.argsort(perfect_hash.slots(pairs)))
    vectors = {f"{name}s": [by_slot[name].to_numpy()] for name in by_slot.column_names}
    return pa.table(
        {"shard": rows["shard"][:1], "levels": [perfect_hash.levels], **vectors}
    )


def _scatter_counts(tallies: pa.Table, shard: pa.Table) -> pa.Table:
    pairs = tallies["pair"].to_numpy()
    shard_pairs = shard["pairs"][0].values.to_numpy()
    slots = PerfectHash(shard["levels"][0].as_py()).slots(pairs)
    if (shard_pairs[slots] != pairs).any():
        raise RuntimeError(
            "A counted pair is not among those that the hash was built from"
        )
    counts = np.zeros(len(shard_pairs), np.int64)
    np.add.at(counts, slots, tallies["count"].to_numpy())
    return pa.table({"shard": shard["shard"], "way": shard["way"], "counts": [counts]})
