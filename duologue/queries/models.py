"""Queries that fit each model to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.common.workspace import materialize
from duologue.models import dominance, face_codebook, pose, speech_timing
from duologue.queries.inputs import new_output_dirs, read_entries, read_timeline
from duologue.sources.tables import read_table


def talk_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each participant's conversational dominance, controlling for their partners."""
    return dominance.fit_talk_dominance(read_table(spark, data_dir, "vad_segments"))


def familiarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out dyads as strangers or acquaintances from turn-taking features."""
    relationships = read_table(spark, data_dir, "relationships")
    return speech_timing.predict_familiarity(
        *_read_timeline_and_entries(spark, data_dir), relationships
    )


def extraversion_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict extraversion for held-out participants from speech timing features."""
    participants = read_table(spark, data_dir, "participants")
    return speech_timing.predict_personality(
        *_read_timeline_and_entries(spark, data_dir), participants
    )


def turn_shift_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether the turn shifts to the partner each time a held-out speaker stops."""
    return speech_timing.predict_turn_shifts(
        *_read_timeline_and_entries(spark, data_dir)
    )


def fau_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a codebook of 16 facial expressions, write per-frame tokens, and describe centroids."""
    (tokens_dir,) = new_output_dirs(spark, "face_tokens")
    frames = materialize(
        face_codebook.select_expression_frames(
            read_table(spark, data_dir, "face_frames")
        )
    )
    centroids = face_codebook.fit_codebook(frames)
    tokens = face_codebook.tokenize(frames, centroids)
    tokens.write.parquet(tokens_dir)
    return face_codebook.describe_codebook(
        spark.read.schema(tokens.schema).parquet(tokens_dir), centroids
    )


def pose_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top four principal components of body pose."""
    return pose.pose_components(read_table(spark, data_dir, "remote_objects"))


def _read_timeline_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_timeline(spark, data_dir), read_entries(spark, data_dir)
