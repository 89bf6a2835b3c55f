"""Build speech intervals from voice activity detection (VAD) lines.

A *speech interval* (counted in the ``stretches`` column) is formed by merging a recording's
overlapping or adjacent speech spans. A *dyad* is an interaction in which exactly two recordings
have speech intervals; the lower id is channel 0.

No step collects an entire recording. Spans are split into fixed-length time *blocks* and merged
within each block into ``pieces``. Durations can be summed directly from these. Building complete
intervals only requires merging the pieces on block boundaries with their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, percentile_approx, struct

from duologue.common.joins import fits_broadcast
from duologue.common.tasks import repartition_by_size
from duologue.common.workspace import materialize
from duologue.functions.aggregates import discrete_percentile
from duologue.functions.keys import (
    extract_interaction_key,
    is_valid_key,
    extract_person_key,
    extract_vendor_id,
)
from duologue.functions.spans import is_usable, may_be_speech, span_columns
from duologue.operators.series import deduplicate_rows

TIME_BLOCK_MS = 120_000


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Add ``start_ms`` and ``end_ms``, and keep the lines with a valid id and a usable span."""
    return lines.withColumns(span_columns()).filter(
        is_usable() & is_valid_key("file_id")
    )


def filter_speech_lines(vad: DataFrame) -> DataFrame:
    """Return the valid VAD lines, excluding those marked as non-speech."""
    return filter_valid_lines(vad.filter(may_be_speech()))


def split_spans_by_block(
    spans: DataFrame, block_ms: int, margin_ms: int = 0
) -> DataFrame:
    """Return one row per span and overlapping ``block``, clipped to the block plus its margins."""
    first_block = f"floor((start_ms - {margin_ms}) / {block_ms})"
    last_block = f"floor((end_ms - 1 + {margin_ms}) / {block_ms})"
    return spans.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    ).withColumns(
        {
            "start_ms": expr(f"greatest(start_ms, block * {block_ms} - {margin_ms})"),
            "end_ms": expr(f"least(end_ms, (block + 1) * {block_ms} + {margin_ms})"),
        }
    )


def merge_spans_by_block(spans: DataFrame) -> DataFrame:
    """Deduplicate and merge spans into ``pieces``, with one row per ``file_id`` and ``block``."""
    clipped = split_spans_by_block(
        spans.select("file_id", "start_ms", "end_ms"), TIME_BLOCK_MS
    )
    keys = ["file_id", "block"]
    return _merge(repartition_by_size(clipped, clipped.count(), *keys), keys)


def speech_blocks(vad: DataFrame) -> DataFrame:
    """Apply ``merge_spans_by_block`` to all speech lines."""
    return merge_spans_by_block(filter_speech_lines(vad))


def speech_blocks_for_keys(vad: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the ``speech_blocks`` whose ``file_id`` or ``interaction_key`` is in ``keys_df``.

    A small key set is broadcast to filter the scan. A large one is joined after the spans are
    merged, when there are fewer rows.
    """
    distinct_keys = materialize(keys_df.selectExpr(f"{key} AS wanted").distinct())
    join_key = {
        "file_id": col("file_id"),
        "interaction_key": extract_interaction_key("file_id"),
    }[key]
    join_condition = join_key == col("wanted")
    if fits_broadcast(distinct_keys):
        return speech_blocks(
            vad.join(broadcast(distinct_keys), join_condition, "left_semi")
        )
    return speech_blocks(vad).join(
        distinct_keys.hint("merge"), join_condition, "left_semi"
    )


def pieces(blocks: DataFrame) -> DataFrame:
    """Explode ``pieces`` into rows with ``start_ms`` and ``end_ms``."""
    return blocks.selectExpr("*", "inline_outer(pieces)").drop("pieces")


def build_speech_intervals(
    blocks: DataFrame, before_explode: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one row per complete speech interval, preserving recording-level columns.

    ``before_explode`` is applied while the intervals are still stored as arrays by starting
    ``block``, when they are cheap to shuffle or persist. Any columns it adds are preserved too.
    """
    recording_columns = [
        name for name in blocks.columns if name not in ("block", "pieces")
    ]

    def is_on_boundary(piece: Column) -> Column:
        block_start = col("block") * TIME_BLOCK_MS
        return (piece["start_ms"] == block_start) | (
            piece["end_ms"] == block_start + TIME_BLOCK_MS
        )

    interior = blocks.withColumn(
        "pieces", F.filter("pieces", lambda piece: ~is_on_boundary(piece))
    )
    boundary_pieces = pieces(blocks).filter(
        is_on_boundary(struct("start_ms", "end_ms"))
    )
    merged = pieces(_merge(boundary_pieces, recording_columns)).selectExpr(
        *recording_columns,
        f"start_ms DIV {TIME_BLOCK_MS} AS block",
        "array(struct(start_ms, end_ms)) AS pieces",
    )
    # Valid times fit in 32 bits, and two int arrays take a quarter of the space of the structs.
    interval_arrays = interior.unionByName(merged).selectExpr(
        *recording_columns,
        "block",
        "CAST(pieces.start_ms AS array<int>) AS start_ms",
        "CAST(pieces.end_ms AS array<int>) AS end_ms",
    )
    return (
        before_explode(interval_arrays)
        .selectExpr(
            "* EXCEPT (block, start_ms, end_ms)", "inline(arrays_zip(start_ms, end_ms))"
        )
        .withColumns(
            {name: col(name).cast("bigint") for name in ("start_ms", "end_ms")}
        )
    )


def find_dyads(blocks: DataFrame) -> DataFrame:
    """Return one row per dyad; ``side_0`` and ``side_1`` hold a ``file_id`` and ``speech_ms``."""
    duration_sql = (
        "aggregate(pieces, 0L, (sum, piece) -> sum + piece.end_ms - piece.start_ms)"
    )
    side = struct("file_id", "speech_ms")
    return (
        blocks.groupBy("file_id")
        .agg(expr(f"sum({duration_sql}) AS speech_ms"))
        .groupBy(extract_interaction_key("file_id").alias("interaction_key"))
        .agg(
            expr("count(*) AS sides"),
            F.min(side).alias("side_0"),
            F.max(side).alias("side_1"),
        )
        .filter("sides = 2")
        .drop("sides")
    )


def dyad_members(blocks: DataFrame) -> DataFrame:
    """Return each recording in a dyad with its ``channel``, partner and both speech durations."""
    channel_structs = ", ".join(
        f"""({channel} AS channel, side_{channel}.file_id AS file_id, side_{1 - channel}.file_id AS partner_id,
             side_{channel}.speech_ms AS speech_ms, side_{1 - channel}.speech_ms AS partner_speech_ms)"""
        for channel in (0, 1)
    )
    return find_dyads(blocks).selectExpr(
        "interaction_key", f"inline(array({channel_structs}))"
    )


def speaker_profiles(vad: DataFrame) -> DataFrame:
    """Compute each speaker's total speech time and exact quantiles of speech interval length."""
    intervals = build_speech_intervals(
        speech_blocks(vad).withColumn("person_key", extract_person_key("file_id"))
    )
    return (
        intervals.withColumn("length_ms", expr("end_ms - start_ms"))
        .groupBy("person_key")
        .agg(
            expr("count(DISTINCT file_id) AS recordings"),
            expr("count(*) AS stretches"),
            expr("sum(length_ms) AS speech_ms"),
            discrete_percentile("length_ms", 0.5).alias("median_ms"),
            discrete_percentile("length_ms", 0.9).alias("p90_ms"),
            expr("max(length_ms) AS longest_ms"),
        )
    )


def segment_quantiles(
    vad: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate span length percentiles per vendor, within a rank error of n / accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = filter_speech_lines(vad).selectExpr(
        "file_id", "pos", "end_ms - start_ms AS length_ms"
    )
    return (
        deduplicate_rows(lengths, "pos")
        .groupBy(extract_vendor_id("file_id").alias("vendor_id"))
        .agg(
            expr("count(*) AS segments"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("length_ms", fractions, accuracy).alias("length_ms"),
        )
        .selectExpr(
            "vendor_id", "segments", "inline(arrays_zip(percentile, length_ms))"
        )
        .select("vendor_id", "percentile", "segments", "length_ms")
    )


def _merge(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent spans into ``pieces``.

    Starts and ends are sorted independently. A gap occurs exactly where a start is greater than
    the previous end, because every earlier span has ended by then.
    """
    distinct_spans = "collect_set(struct(start_ms, end_ms))"
    return (
        spans.groupBy(*keys)
        .agg(
            expr(f"sort_array({distinct_spans}.start_ms) AS starts"),
            expr(f"sort_array({distinct_spans}.end_ms) AS ends"),
        )
        .selectExpr(
            *keys,
            "filter(starts, (t, n) -> n = 0 OR t > ends[n - 1]) AS start_ms",
            "filter(ends, (t, n) -> n = size(ends) - 1 OR starts[n + 1] > t) AS end_ms",
        )
        .selectExpr(*keys, "arrays_zip(start_ms, end_ms) AS pieces")
    )
