"""Queries that build the stereo corpus from local files, tar shards or a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators.stereo import CHANNEL_MAP_COLUMNS
from duologue.plans import cleaning, stereo
from duologue.queries.inputs import new_output_dirs
from duologue.sources.metadata import read_metadata_tables
from duologue.sources.tables import read_table

_WRITTEN_PAIR_COLUMNS = (
    "interaction_key",
    "channel_0_file_id",
    "channel_1_file_id",
    "frames",
    "segments_0",
    "segments_1",
)


def preprocess_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix each local pair into a 16 kHz stereo file with voice activity and a channel map."""
    local_files = read_table(spark, data_dir, "local_files")
    results = stereo.preprocess_pairs(
        local_files, *new_output_dirs(spark, "stereo", "reports")
    )
    return results.filter("problem IS NULL").select(
        *CHANNEL_MAP_COLUMNS, "frames", "rms_0", "rms_1", "segments_0", "segments_1"
    )


def merged_vad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both speakers' voice activity as one nested list per pair."""
    local_files = read_table(spark, data_dir, "local_files")
    return stereo.merge_voice_activity(
        local_files, *new_output_dirs(spark, "stereo", "reports")
    )


def remove_speaker_bleed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each local pair as stereo with speaker bleed removed and return the cleaned samples."""
    local_files = read_table(spark, data_dir, "local_files")
    dir_names = ("stereo", "reports")
    _, blocks = cleaning.remove_bleed(
        local_files, *new_output_dirs(spark, *dir_names), samples=True
    )
    return blocks


def shards_to_stereo_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stereo corpus for each batch of shards without extracting them."""
    shard_archives = read_table(spark, data_dir, "shard_archives")
    results = stereo.shards_to_stereo(
        shard_archives, *new_output_dirs(spark, "stereo", "state", "reports")
    )
    return results.filter("problem IS NULL").selectExpr(
        "left(corpus, length(corpus) - 1) AS batch_path",
        *_WRITTEN_PAIR_COLUMNS,
        "shard_0 = shard_1 AS same_shard",
    )


def cohort_to_stereo_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the metadata to the cohort's stereo corpus."""
    remote_objects = read_table(spark, data_dir, "remote_objects")
    (output_dir,) = new_output_dirs(spark, "cohort")
    results = stereo.cohort_to_stereo(
        read_metadata_tables(spark, data_dir), remote_objects, output_dir
    )
    return results.filter("problem IS NULL").select(*_WRITTEN_PAIR_COLUMNS)
