"""Queries that run each streaming job over all available input files and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators.manifest import RECORDING_KEYS
from duologue.queries.inputs import new_output_dirs
from duologue.sinks.keyed_table import KeyedTable
from duologue.sources.tables import stream_table
from duologue.streaming import arrivals, progress


def stream_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each shard once as it arrives, and return the ingestion log."""
    target_dir, output_dir, checkpoint_dir = new_output_dirs(
        spark, "corpus", "output", "checkpoint"
    )
    shard_archives = stream_table(spark, data_dir, "shard_archives")
    arrivals.ingest_arriving_shards(
        shard_archives, target_dir, output_dir, checkpoint_dir
    ).awaitTermination()
    return spark.read.parquet(output_dir).drop("problem")


def stream_pair_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the two speakers' audio files as they are downloaded."""
    output_dir, checkpoint_dir = new_output_dirs(spark, "output", "checkpoint")
    local_files = stream_table(spark, data_dir, "local_files")
    arrivals.match_arriving_takes(
        local_files, output_dir, checkpoint_dir
    ).awaitTermination()
    return KeyedTable(spark, output_dir, arrivals.MATCH_KEYS).read()


def stream_recording_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each recording's available objects and when it became ready for preprocessing."""
    output_dir, checkpoint_dir = new_output_dirs(spark, "output", "checkpoint")
    remote_objects = stream_table(spark, data_dir, "remote_objects")
    progress.track_recordings(
        remote_objects, output_dir, checkpoint_dir
    ).awaitTermination()
    return KeyedTable(spark, output_dir, RECORDING_KEYS).read()


def stream_rollout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate newly published objects by day and modality."""
    output_dir, checkpoint_dir = new_output_dirs(spark, "output", "checkpoint")
    remote_objects = stream_table(spark, data_dir, "remote_objects")
    progress.track_rollout(
        remote_objects, output_dir, checkpoint_dir
    ).awaitTermination()
    return KeyedTable(spark, output_dir, progress.DAY_AND_GROUP_KEYS).read()


def stream_speaker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running speech totals per speaker, handling late and duplicate records."""
    output_dir, checkpoint_dir = new_output_dirs(spark, "output", "checkpoint")
    vad_segments = stream_table(spark, data_dir, "vad_segments")
    progress.track_speakers(vad_segments, output_dir, checkpoint_dir).awaitTermination()
    return KeyedTable(spark, output_dir, progress.SPEAKER_KEYS).read()
