"""Joins that avoid shuffling large rows and handle skewed keys.

Spark estimates a join side from its compressed size on disk, so by default it may broadcast media,
or shuffle all of it to find a few files. These helpers measure the narrow side to pick a strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from duologue.common.tasks import spread, repartition_by_size
from duologue.common.workspace import materialize_as_table

BROADCAST_SETTING = "spark.duologue.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

FILTER_SETTING = "spark.duologue.filterWords"
DEFAULT_FILTER_WORDS = 1 << 20

# A skewed group holds more than 1/N of all rows, so there are fewer than N skewed groups.
_MAX_SKEWED_GROUPS = 10_000
_MIN_SKEWED_GROUP_SIZE = 64
_TILE_ROWS = 128


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame fits the broadcast limit. Runs one small job."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size or 0) <= limit


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame fits, and a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def join_by_block(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    block_col: str,
    size: int,
    min_tasks: int = 0,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup``, both materialized. ``size`` measures ``df`` in narrow rows.

    A lookup too large to broadcast is replicated to each block of its keys, so the task count
    scales with ``df`` and a skewed key still spans many tasks. ``df`` is not reshuffled if it
    already has ``min_tasks`` partitions by ``keys`` and ``block_col`` and needs no more.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys))
    join_keys = [*keys, block_col]
    replicated = df.select(join_keys).distinct().join(lookup.hint("merge"), list(keys))
    df, replicated = (
        repartition_by_size(side, size, *join_keys, min_tasks=min_tasks)
        for side in (df, replicated)
    )
    return df.join(replicated.hint("merge"), join_keys)


def flag_bloom_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all rows with keys in ``lookup`` and for a few false positives.

    Uses a Bloom filter with three bits per key in one 64-bit word, so ``df`` is not shuffled. The
    word count is configurable and bounds the broadcast size regardless of the size of ``lookup``.
    At eight keys per word, the false positive rate is 4%. Null keys match each other, and key
    types must be the same on both sides.
    """
    num_words = int(df.sparkSession.conf.get(FILTER_SETTING, str(DEFAULT_FILTER_WORDS)))
    key_hash = f"xxhash64({', '.join(keys)})"
    # A nullable index would make Spark evaluate the keys again for a null check at the scan.
    word_index = expr(f"coalesce(pmod({key_hash}, {num_words}), 0L)")
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (46, 52, 58)
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return (
        df.join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(flag_col, expr(f"(({mask}) & ~coalesce(_bits, 0L)) = 0"))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter out nearly all rows with no match in ``lookup`` at scan time."""
    return (
        flag_bloom_matches(df, lookup, keys, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_by: Column | str,
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``df`` to ``groups``, which has one row per group. Null keys match each other.

    ``size`` names the row count column of ``groups``. Skewed groups are salted with a hash of
    ``salt_by``. Use ``sparse`` when rows are large and few have a match: ``df`` is read twice and
    only likely matches are shuffled. If ``groups`` has few rows and fits the broadcast limit, it
    is broadcast instead.
    """
    groups = materialize_as_table(groups)
    num_groups, total_rows = groups.agg(count("*"), zeroifnull(F.sum(size))).first()
    if num_groups <= _MAX_SKEWED_GROUPS and fits_broadcast(groups):
        return _null_safe_left_join(df, broadcast(groups), keys)
    rows_per_salt = max(total_rows // _MAX_SKEWED_GROUPS + 1, _MIN_SKEWED_GROUP_SIZE)
    num_salts = greatest(ceil(col(size) / rows_per_salt), lit(1))
    if not sparse:
        return _salted_join(df, groups, keys, num_salts, salt_by)
    flagged = flag_bloom_matches(df, groups, keys, "_likely")
    joined = _salted_join(flagged.filter("_likely"), groups, keys, num_salts, salt_by)
    return joined.unionByName(flagged.filter("NOT _likely"), True).drop("_likely")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join materialized DataFrames whose keys may be skewed on both sides.

    The cross product of a skewed key is split into tiles of about 100 by 100 rows, distributed
    across tasks. A row is replicated once per tile it belongs to; other keys are not replicated.
    """
    keys = list(keys)
    left_counts, right_counts = (
        side.groupBy(keys).agg(ceil(count("*") / _TILE_ROWS).alias(name))
        for side, name in ((left, "_rows"), (right, "_columns"))
    )
    skewed = with_join_hint(
        materialize_as_table(
            left_counts.join(right_counts, keys).filter("_rows * _columns > 1")
        )
    )

    def assign_tiles(side: DataFrame, axis: str, other_axis: str) -> DataFrame:
        salt = zeroifnull(pmod(xxhash64(*side.columns), col(f"{axis}s")))
        all_salts = expr(f"explode(sequence(0, coalesce({other_axis}s, 1) - 1))")
        tiled = (
            side.join(skewed, keys, "left")
            .withColumn(axis, salt)
            .withColumn(other_axis, all_salts)
        )
        return spread(tiled.drop("_rows", "_columns"), *keys, "_row", "_column")

    sides = assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    ).hint("merge")
    return DataFrame.join(*sides, [*keys, "_row", "_column"]).drop("_row", "_column")


def _salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    salt_by: Column | str,
) -> DataFrame:
    skewed = groups.select(*keys, num_salts.alias("_ways")).filter("_ways > 1")
    salt = coalesce(pmod(xxhash64(salt_by), col("_ways")), lit(0))
    salted = (
        _null_safe_left_join(df, broadcast(skewed), keys)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_left_join(
        salted, replicated.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    predicates = (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    condition = reduce(lambda acc, predicate: acc & predicate, predicates)
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
