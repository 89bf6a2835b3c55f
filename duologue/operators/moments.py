"""Enrich annotated moments with overlapping transcript lines and affect features."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, inline, isnotnull

from duologue.codecs import DecodeError
from duologue.codecs.documents import decode_json_lines
from duologue.common.joins import apply_bloom_filter
from duologue.common.tasks import Record, flat_map_rows
from duologue.common.workspace import materialize, materialize_as_table
from duologue.functions import layout
from duologue.functions.keys import extract_interaction_key
from duologue.functions.registry import FRAMES_PER_SECOND
from duologue.functions.spans import is_usable, span_columns
from duologue.operators import documents, tensors
from duologue.operators.manifest import RECORDING_KEYS, served_objects
from duologue.sources import stores, transport

MOMENT_KEYS = ["file_id", "kind", "item_pos"]

# Bin size for range joins, so a moment is compared only with rows in the same time bins.
_TIME_BIN_MS = 10_000
_AFFECT_COLUMNS = ("valence", "arousal")


def annotated_moments(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Return one row per timed annotation of each entry.

    ``own_lines`` and ``partner_lines`` hold the overlapping transcript lines. ``valence`` and
    ``arousal`` average the finite values in its validly tracked frames, or are null if none exist.
    """
    entries = materialize(entries.select(RECORDING_KEYS))
    annotation_items = documents.scan_annotations(store).select(
        "*", inline("annotations")
    )
    moments = materialize_as_table(
        _get_timed_items(annotation_items, entries).select(
            "file_id",
            "kind",
            col("pos").alias("item_pos"),
            "start_ms",
            "end_ms",
            col("text").alias("annotation"),
            extract_interaction_key("file_id").alias("interaction_key"),
        )
    )
    line_columns = {
        name: coalesce(name, array()) for name in ("own_lines", "partner_lines")
    }
    return (
        moments.join(_aggregate_speech(moments, entries, store), MOMENT_KEYS, "left")
        .join(_aggregate_affect(moments, entries, store), MOMENT_KEYS, "left")
        .withColumns(line_columns)
        .drop("interaction_key")
    )


def _aggregate_speech(
    moments: DataFrame, entries: DataFrame, store: DataFrame
) -> DataFrame:
    files = served_objects(store, "metadata").filter("feature = 'transcript'")
    files = files.withColumn("interaction_key", extract_interaction_key("file_id"))
    files = apply_bloom_filter(files, moments, ["interaction_key"])
    schema = (
        "path string, file_id string, interaction_key string, "
        "lines array<struct<pos: int, start_s: double, end_s: double, text: string>>"
    )
    parsed = flat_map_rows(
        stores.select_bodies(files, "path", "file_id", "interaction_key"),
        _parse_transcript_lines,
        schema,
    )
    lines = _explode_time_bins(
        _get_timed_items(parsed.select("*", inline("lines")), entries)
    ).selectExpr(
        "interaction_key",
        "cell",
        "struct(file_id, pos, text, start_ms, end_ms) AS line",
    )
    overlap_start_sql = "greatest(start_ms, line.start_ms)"
    agg_template = "sort_array(collect_list(line) FILTER (WHERE line.file_id {} file_id)).text AS {}"
    return (
        _explode_time_bins(moments)
        .join(lines.hint("merge"), ["interaction_key", "cell"])
        .filter(f"{overlap_start_sql} < least(end_ms, line.end_ms)")
        .filter(f"{overlap_start_sql} DIV {_TIME_BIN_MS} = cell")
        .groupBy(MOMENT_KEYS)
        .agg(
            expr(agg_template.format("=", "own_lines")),
            expr(agg_template.format("!=", "partner_lines")),
        )
    )


def _aggregate_affect(
    moments: DataFrame, entries: DataFrame, store: DataFrame
) -> DataFrame:
    features = ["is_valid", *(f"emotion_{name}" for name in _AFFECT_COLUMNS)]
    files = apply_bloom_filter(served_objects(store, "movement"), moments, ["file_id"])
    frames = tensors.explode_feature_frames(files, "movement", *features, narrow=False)
    finite_values_sql = "filter(values, v -> abs(v) < double('inf'))"
    metrics = {
        "sum": f"aggregate({finite_values_sql}, 0D, (a, v) -> a + v)",
        "count": f"size({finite_values_sql})",
    }
    valid_frames = (
        _filter_by_entries(frames, entries)
        .groupBy("file_id", expr(f"frame_idx * 1000L DIV {FRAMES_PER_SECOND} AS ms"))
        .agg(
            expr(
                "any(feature = 'is_valid' AND array_min(transform(values, v -> v != 0))) AS ok"
            ),
            *(
                expr(
                    f"sum(IF(feature = 'emotion_{name}', {metric_sql}, 0)) AS {name}_{metric}"
                )
                for name in _AFFECT_COLUMNS
                for metric, metric_sql in metrics.items()
            ),
        )
        .filter("ok")
        .withColumn("cell", expr(f"ms DIV {_TIME_BIN_MS}"))
    )
    return (
        _explode_time_bins(moments)
        .join(valid_frames.hint("merge"), ["file_id", "cell"])
        .filter("start_ms <= ms AND ms < end_ms")
        .groupBy(MOMENT_KEYS)
        .agg(
            *(
                expr(f"try_divide(sum({n}_sum), sum({n}_count)) AS {n}")
                for n in _AFFECT_COLUMNS
            )
        )
    )


def _filter_by_entries(df: DataFrame, entries: DataFrame) -> DataFrame:
    scoped = df.withColumns(
        {
            "label": layout.path_segment("path", 1),
            "split": layout.path_segment("path", 2),
        }
    )
    return scoped.join(entries, RECORDING_KEYS, "left_semi")


def _get_timed_items(items: DataFrame, entries: DataFrame) -> DataFrame:
    valid_items = items.withColumns(span_columns()).filter(
        is_usable() & isnotnull("text")
    )
    return _filter_by_entries(valid_items, entries)


def _explode_time_bins(spans: DataFrame) -> DataFrame:
    bins_sql = f"sequence(start_ms DIV {_TIME_BIN_MS}, (end_ms - 1) DIV {_TIME_BIN_MS})"
    return spans.withColumn("cell", explode(expr(bins_sql)))


def _parse_transcript_lines(file: Record) -> Iterator[Record]:
    try:
        with transport.open_if_exists(file.pop("body")) as stream:
            items = decode_json_lines(stream.read() if stream else b"").value
    except DecodeError:
        return
    segments = ((pos, item) for pos, item in enumerate(items) if isinstance(item, dict))
    yield file | {
        "lines": [documents.read_segment(item) | {"pos": pos} for pos, item in segments]
    }
