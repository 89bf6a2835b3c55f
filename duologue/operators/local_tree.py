"""Inventory and validation checks for the local directory tree of downloaded bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, concat, expr, lit, when

from duologue.functions import layout
from duologue.functions.registry import FRAMES_PER_SECOND
from duologue.functions.spans import usable_spans
from duologue.operators import media, takes
from duologue.sources import stores

# Maximum deviation from the audio duration at which features and voice activity count as aligned.
FRAME_TOLERANCE = 1
VAD_TOLERANCE_MS = 10


def modality_status(entries: DataFrame, store: DataFrame) -> DataFrame:
    """List the files in each entry's folder that start with its ID, including leftover files."""
    kind_sql = """CASE WHEN endswith(name, '.mp4') THEN 'video' WHEN endswith(name, '.wav') THEN 'audio'
                   WHEN contains(name, '.json') THEN 'json' WHEN contains(name, '.npz') THEN 'npz'
              END"""
    files = store.select(
        "path",
        layout.directory("path").alias("folder"),
        layout.file_stem("path").alias("file_id"),
        layout.file_name("path").alias("name"),
    ).withColumn("kind", expr(kind_sql))
    files_per_recording = files.groupBy("folder", "file_id").agg(
        expr("max(IF(kind = 'video', path, NULL)) AS video_path"),
        expr("max(IF(kind = 'audio', path, NULL)) AS audio_path"),
        expr("sort_array(collect_list(IF(kind = 'json', path, NULL))) AS json_paths"),
        expr("sort_array(collect_list(IF(kind = 'npz', path, NULL))) AS npz_paths"),
        expr("int(count(*)) AS available_files"),
    )
    return entries.join(files_per_recording, ["folder", "file_id"], "left").selectExpr(
        "file_id",
        "IF(available_files > 0, folder, NULL) AS directory",
        "video_path",
        "audio_path",
        "coalesce(json_paths, array()) AS json_paths",
        "coalesce(npz_paths, array()) AS npz_paths",
        "zeroifnull(available_files) AS available_files",
        f"{len(layout.BUNDLE_EXTENSIONS)} AS total_files",
    )


def repair_plan(store: DataFrame, entries: DataFrame) -> DataFrame:
    """List ``stray``, ``misplaced``, ``empty`` and ``unreadable`` files without modifying them."""
    is_bundle_file = layout.has_extension("path", *layout.BUNDLE_EXTENSIONS)
    stem = layout.strip_extension(layout.file_name("path"))
    size_sql = (
        "zeroifnull(length(content))" if stores.is_packed(store) else "size_bytes"
    )
    files = store.select(
        "path",
        when(is_bundle_file, stem).alias("stem"),
        expr(f"{size_sql} = 0 AS is_empty"),
    )
    decoded = media.describe_files(store, "wav", "json", "npz")
    expected_path = concat("folder", lit("/"), layout.file_name("path"))
    problem_sql = """CASE WHEN file_id IS NULL THEN 'stray' WHEN path != expected_path THEN 'misplaced'
                      WHEN is_empty THEN 'empty' WHEN NOT readable THEN 'unreadable' END"""
    return (
        files.join(
            decoded.filter("NOT readable").select("path", "readable"), "path", "left"
        )
        .join(entries.select("file_id", "folder"), expr("stem = file_id"), "left")
        .withColumn("expected_path", expected_path)
        .selectExpr("path", f"{problem_sql} AS problem", "file_id", "expected_path")
        .filter("problem IS NOT NULL")
    )


def check_modality_alignment(store: DataFrame) -> DataFrame:
    """Check each readable take's duration against its sidecar features and voice segments."""
    expected_frames_sql = (
        f"(frames * {2 * FRAMES_PER_SECOND} + sample_rate) DIV (2L * sample_rate)"
    )
    tensor_lengths_sql = "transform(tensors.shape, shape -> bigint(shape[0]))"
    decoded = media.describe_files(
        takes.find_take_files(store, "wav", "npz"), "wav", "npz"
    )
    recordings = (
        decoded.groupBy(takes.sidecar_path("path", "wav").alias("path"))
        .agg(
            expr("max((frames * 1000 + sample_rate - 1) DIV sample_rate) AS audio_ms"),
            expr(f"max({expected_frames_sql}) AS expected_frames"),
            expr(f"min(array_min({tensor_lengths_sql})) AS min_frames"),
            expr(f"max(array_max({tensor_lengths_sql})) AS max_frames"),
        )
        .filter("audio_ms IS NOT NULL")
    )
    voice_activity = takes.read_sidecars(store).select(
        takes.sidecar_path("path", "wav").alias("path"),
        array_max(usable_spans("segments")["end_ms"]).alias("vad_end_ms"),
    )
    is_misaligned_sql = f"""abs(min_frames - expected_frames) > {FRAME_TOLERANCE}
                 OR abs(max_frames - expected_frames) > {FRAME_TOLERANCE}
                 OR vad_end_ms - audio_ms > {VAD_TOLERANCE_MS}"""
    return recordings.join(voice_activity, "path", "left").selectExpr(
        "*", f"({is_misaligned_sql}) IS NOT TRUE AS aligned"
    )
