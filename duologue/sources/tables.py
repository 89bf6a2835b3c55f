"""Batch and streaming readers for the Parquet tables in a corpus directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = (
    "file_id string, label string, split string, batch_idx bigint, archive_idx bigint, "
    "has_annotation_1p int, has_annotation_3p int, has_imitator_movement int"
)

SCHEMAS = {
    "filelist": f"line_no bigint, {CATALOG_SCHEMA}",
    "filelist_updates": f"update_id bigint, released_at timestamp, {CATALOG_SCHEMA}",
    "prompts": (
        "prompt_hash string, interaction_type string, ipc_a string, ipc_b string, "
        "prompt_text string"
    ),
    "relationships": (
        "vendor_id string, session_id string, relationship string, relationship_detail string"
    ),
    "participants": (
        "vendor_id string, participant_id string, extraversion_raw string, "
        "agreeableness_raw string, conscientiousness_raw string, neuroticism_raw string, "
        "openness_raw string"
    ),
    "fetch_requests": (
        "request_id bigint, kind string, label string, split string, key_list array<string>, "
        "max_groups int, files_per_session int, include_video boolean, "
        "feature_groups array<string>, batch_list array<bigint>, archive_list array<bigint>"
    ),
    "remote_objects": (
        "path string, published_at timestamp, http_status int, size_bytes bigint, content binary"
    ),
    "shard_archives": "path string, published_at timestamp, size_bytes bigint, content binary",
    "local_files": "path string, modified_at timestamp, size_bytes bigint, content binary",
    "vad_segments": (
        "file_id string, speaker string, pos int, start_s double, end_s double, is_speech boolean"
    ),
    "transcript_lines": "file_id string, pos int, start_s double, end_s double, text string",
    "face_frames": (
        "file_id string, frame_idx int, is_valid boolean, emotion_valence float, "
        "emotion_arousal float, emotion_scores array<float>, fau_values array<float>"
    ),
}

# By default, the file source ignores files a week older than the newest it has seen, but
# late-arriving files must still be processed.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream a table as its files arrive, processing any backlog in size-limited micro-batches."""
    # The file source requires a directory unless the path is a glob, which can match a file too.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
