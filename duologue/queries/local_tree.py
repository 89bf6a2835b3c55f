"""Queries over downloaded bundles and their audio files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators import audio, local_tree, media, takes
from duologue.plans.frames import align_pairs
from duologue.queries.inputs import new_output_dirs, read_entries
from duologue.sources.tables import read_table


def modality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each recording's four files exist in local storage."""
    return local_tree.modality_status(
        read_entries(spark, data_dir), _read_local_files(spark, data_dir)
    )


def local_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a repair plan for orphaned, misplaced and corrupt files."""
    return local_tree.repair_plan(
        _read_local_files(spark, data_dir), read_entries(spark, data_dir)
    )


def modality_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recording's audio, features and voice activity span the same time range."""
    return local_tree.check_modality_alignment(_read_local_files(spark, data_dir))


def load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each downloaded recording's files and summarize their contents."""
    right_hand_expr = (
        "filter(tensors, tensor -> tensor.feature_key = 'smplh:right_hand_pose')"
    )
    bundles = media.describe_bundles(
        read_entries(spark, data_dir), _read_local_files(spark, data_dir)
    )
    return bundles.selectExpr(
        "file_id",
        "video_bytes",
        f"(frames * {media.RECORDED_RATE} + sample_rate - 1) DIV sample_rate AS audio_samples",
        "json_keys",
        "tensors.feature_key AS feature_keys",
        f"get({right_hand_expr}, 0).shape AS right_hand_shape",
        "unreadable",
    )


def pair_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each interaction's audio files in the local tree and check whether they form a pair."""
    return takes.list_takes(_read_local_files(spark, data_dir))


def audio_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, duration and signal level of every WAV file."""
    return audio.scan_audio(_read_local_files(spark, data_dir))


def resample_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every recording to 16 kHz mono, write it to Parquet, and summarize each signal."""
    (signals_dir,) = new_output_dirs(spark, "signals")
    chunks = audio.resample(_read_local_files(spark, data_dir))
    chunks.write.parquet(signals_dir)
    return audio.summarize_signals(
        spark.read.schema(chunks.schema).parquet(signals_dir)
    )


def stereo_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal level of both channels of each pair at 10 ms intervals."""
    return audio.stereo_levels(_read_local_files(spark, data_dir))


def speaker_bleed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the partner's voice bleeds into each microphone."""
    return audio.speaker_bleed(_read_local_files(spark, data_dir))


def aligned_pair_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pair's audio, voice activity, pose and action units as one 30 Hz table."""
    output_dirs = new_output_dirs(spark, "frames", "reports")
    return align_pairs(_read_local_files(spark, data_dir), *output_dirs).drop("audio")


def _read_local_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "local_files")
