"""Streaming jobs that process shards and audio files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from duologue.common.joins import tiled_join
from duologue.common.ordering import top_n_per_group
from duologue.common.workspace import materialize_as_table, scratch_scope
from duologue.functions import layout
from duologue.functions.keys import is_valid_key
from duologue.operators.shards import extract_shards
from duologue.operators.takes import find_take_files
from duologue.sinks.keyed_table import KeyedTable
from duologue.sources import stores
from duologue.streaming.outputs import append_rows, for_each_batch

MATCH_KEYS = ["first_path", "second_path"]

_MICROS_PER_SECOND = 1_000_000


def ingest_arriving_shards(
    shards_df: DataFrame,
    target: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract each arriving shard under ``target``, and log it as ``ingested`` or ``rejected``.

    In a non-empty directory, only missing or changed members are written, so replaying a batch is
    idempotent. An unreachable file fails the query instead of being permanently rejected, so it
    is retried on restart.
    """
    status = expr("IF(problem IS NULL, 'ingested', 'rejected')")
    if not stores.is_packed(shards_df):
        read_error = raise_error(
            expr("concat('Cannot read ', shard_path, ': ', problem)")
        )
        status = when(col("can_retry"), read_error).otherwise(status)
    stems = array_distinct(
        transform("member_names", lambda name: layout.file_stem(name))
    )
    recording_count = size(F.filter(stems, lambda stem: is_valid_key(stem)))
    log_df = extract_shards(shards_df, target, complete=True).select(
        "shard_path",
        status.alias("status"),
        expr("bigint(size(member_names)) AS members"),
        "member_bytes",
        recording_count.cast("bigint").alias("recordings"),
        "problem",
    )
    return append_rows(log_df, output, checkpoint, interval)


def match_arriving_takes(
    files: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_wait_seconds: int = 24 * 3600,
) -> StreamingQuery:
    """Pair an interaction's takes that have different stems and arrive within ``max_wait_seconds``.

    Pairs are upserted into ``output``, a table keyed by ``MATCH_KEYS``. A file may be discovered
    long after it was written, so every take is stored, deduplicated by path, in a nested ``takes``
    table. Each batch joins only its new takes against the stored ones, and replays are idempotent.
    """
    max_wait_us = max_wait_seconds * _MICROS_PER_SECOND
    takes_df = find_take_files(files, "wav").selectExpr(
        "path",
        "interaction_key",
        "file_id AS stem",
        "unix_micros(modified_at) AS landed",
    )

    @scratch_scope()
    def upsert_matches(batch_df: DataFrame) -> None:
        takes_table = KeyedTable(batch_df.sparkSession, f"{output}/takes", ["path"])
        new_df = takes_table.upsert(
            top_n_per_group(batch_df, ["path"], [desc("landed")])
        )
        KeyedTable(batch_df.sparkSession, output, MATCH_KEYS).upsert(
            _matches(new_df, takes_table.read(), max_wait_us)
        )

    return for_each_batch(takes_df, upsert_matches, checkpoint, interval)


def _matches(new_df: DataFrame, stored_df: DataFrame, limit: int) -> DataFrame:
    """Match new takes against the stored takes, which include the new ones.

    Each take is first joined to the other distinct stems in its own and adjacent time buckets, and
    only then to their files, so duplicates of a stem are never compared with each other.
    """
    bucket_expr = f"floor(landed / {limit})"
    new_paths_df = new_df.selectExpr("path", "true AS is_new")
    candidates_df = stored_df.join(
        new_df.select("interaction_key").distinct(), "interaction_key"
    )
    candidates_df = materialize_as_table(
        candidates_df.join(new_paths_df, "path", "left").selectExpr(
            "interaction_key",
            f"{bucket_expr} AS period",
            "stem",
            "is_new IS NOT NULL AS is_new",
            "(stem, path, landed) AS other",
        )
    )
    probe_df = new_df.selectExpr(
        "interaction_key",
        f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS period",
        "(stem, path, landed) AS own",
    )
    stems_df = candidates_df.drop("other").distinct()
    stem_matches_df = tiled_join(probe_df, stems_df, ["interaction_key", "period"])
    # Two new takes match in both directions, so deduplicate by keeping the lower stem's match.
    stem_matches_df = materialize_as_table(
        stem_matches_df.filter("own.stem < stem OR own.stem > stem AND NOT is_new")
    )
    wait_expr = "abs(own.landed - other.landed)"
    return (
        tiled_join(stem_matches_df, candidates_df, stems_df.columns)
        .filter(f"{wait_expr} <= {limit}")
        .selectExpr(
            "interaction_key",
            "least(own, other).path AS first_path",
            "greatest(own, other).path AS second_path",
            "timestamp_micros(greatest(own.landed, other.landed)) AS ready_at",
            f"{wait_expr} DIV {_MICROS_PER_SECOND} AS wait_seconds",
        )
    )
