"""Dialogue turns from transcripts, and transcript timing checks against voice activity (VAD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, btrim, col, expr, lit, struct

from duologue.common.ordering import add_running_aggregates, sort_into_blocks
from duologue.common.workspace import materialize
from duologue.functions.aggregates import ordered_list
from duologue.functions.keys import extract_interaction_key
from duologue.operators import speech

# Bucket size for the range join, so that each span is compared only with nearby spans.
TIME_BUCKET_MS = 30_000


def dialogue_turns(transcripts: DataFrame) -> DataFrame:
    """Sort each interaction's lines by time and merge consecutive same-speaker lines into turns."""
    sort_columns = ["start_ms", "file_id", "pos"]
    text = btrim("text", lit(" \t\r\n")).alias("text")
    lines = (
        speech.filter_valid_lines(transcripts)
        .select(*sort_columns, "end_ms", text)
        .filter("text != ''")
        .distinct()
        .withColumn("interaction_key", extract_interaction_key("file_id"))
    )
    window_args = (["interaction_key"], "_block", ["_serial"])
    lines = sort_into_blocks(lines, ["interaction_key", *sort_columns])
    lines = add_running_aggregates(
        lines, *window_args, maxima={"previous": struct("_serial", "file_id")}
    )
    is_speaker_change = expr("int((previous.file_id != file_id) IS TRUE)")
    lines = materialize(
        lines.withColumn("is_change", is_speaker_change).drop("previous")
    )
    lines = add_running_aggregates(
        lines, *window_args, sums={"earlier_changes": col("is_change")}
    )
    turn_pos = expr("int(earlier_changes + is_change) AS turn_pos")
    return lines.groupBy("interaction_key", turn_pos, "file_id").agg(
        expr("min(start_ms) AS start_ms"),
        expr("max(end_ms) AS end_ms"),
        expr("int(count(*)) AS lines"),
        array_join(ordered_list("text", "_serial"), " ").alias("text"),
    )


def audit_timing(
    transcripts: DataFrame, vad: DataFrame, max_shift_ms: int = 2000, step_ms: int = 100
) -> DataFrame:
    """Find the time shift that maximizes each transcript's overlap with its voice activity.

    Ties are broken by the smallest absolute shift, then in favour of the negative shift.
    """
    max_steps = max_shift_ms // step_ms
    shifts = sorted(
        (n * step_ms for n in range(-max_steps, max_steps + 1)),
        key=lambda ms: (abs(ms), ms),
    )

    transcript_blocks = materialize(
        speech.merge_spans_by_block(speech.filter_valid_lines(transcripts))
    )
    vad_blocks = speech.speech_blocks_for_keys(vad, transcript_blocks, "file_id")
    overlap_exprs = (
        f"greatest(0, least(line.end_ms + {ms}, voice.end_ms)"
        f" - greatest(line.start_ms + {ms}, voice.start_ms))"
        for ms in shifts
    )
    overlap_sums = ", ".join(
        f"sum(IF(is_near, {overlap}, 0))" for overlap in overlap_exprs
    )
    # The join repeats a line for each nearby VAD segment, so count its duration only on the first.
    line_ms = "IF(nth_voice > 0, 0, line.end_ms - line.start_ms)"
    overlaps = (
        _join_nearby_segments(transcript_blocks, vad_blocks, max_shift_ms)
        .groupBy("file_id")
        .agg(
            expr(f"sum({line_ms}) AS transcript_ms"),
            expr("count(voice) > 0 AS has_speech"),
            expr(f"array({overlap_sums}) AS shared"),
        )
    )
    best_position = "int(array_position(shared, array_max(shared)))"
    return overlaps.filter("has_speech").selectExpr(
        "file_id",
        "transcript_ms",
        "shared[0] AS overlap_ms",
        f"element_at(array({', '.join(map(str, shifts))}), {best_position}) AS best_shift_ms",
        "array_max(shared) AS best_overlap_ms",
    )


def _join_nearby_segments(
    transcript_blocks: DataFrame, vad_blocks: DataFrame, margin_ms: int
) -> DataFrame:
    """Full outer join each transcript ``line`` to each VAD ``voice`` in or near its time bucket."""
    lines = speech.split_spans_by_block(
        speech.pieces(transcript_blocks), TIME_BUCKET_MS
    )
    vad_segments = speech.split_spans_by_block(
        speech.pieces(vad_blocks), TIME_BUCKET_MS, margin_ms
    )
    distance = "greatest(line.start_ms - voice.end_ms, voice.start_ms - line.end_ms)"
    spans = "collect_list(struct(start_ms, end_ms))"
    return (
        lines.withColumn("is_line", lit(True))
        .union(vad_segments.withColumn("is_line", lit(False)))
        .groupBy("file_id", "block")
        .agg(
            expr(f"{spans} FILTER (WHERE is_line) AS lines"),
            expr(f"{spans} FILTER (WHERE NOT is_line) AS voices"),
        )
        .selectExpr("file_id", "voices", "explode_outer(lines) AS line")
        .selectExpr("file_id", "line", "posexplode_outer(voices) AS (nth_voice, voice)")
        .withColumn("is_near", expr(f"{distance} < {margin_ms}"))
    )
