"""Queries on speech, turn-taking and facial expression over the loaded time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators import (
    audits,
    cohorts,
    faces,
    prompt_fit,
    speech,
    transcripts,
    turns,
)
from duologue.queries.inputs import (
    read_entries,
    read_marked_interactions,
    read_timeline,
)
from duologue.sources.tables import read_table


def speaker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each participant's speaking time and speech interval durations."""
    return speech.speaker_profiles(_read_vad(spark, data_dir))


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of segment duration per recording site."""
    return speech.segment_quantiles(_read_vad(spark, data_dir))


def dyad_floor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each conversation's duration into solo speech per speaker, overlap and silence."""
    return turns.compute_floor_stats(read_timeline(spark, data_dir))


def turn_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every speaker change with its gap or overlap."""
    return turns.find_transitions(read_timeline(spark, data_dir))


def turn_taking_by_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turn-taking in the cohort by relationship type, such as strangers or friends."""
    cohort = cohorts.filter_cohort(read_marked_interactions(spark, data_dir))
    return turns.compare_relationships(_read_vad(spark, data_dir), cohort)


def personality_talk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each personality trait with a participant's share of speaking time."""
    participants = read_table(spark, data_dir, "participants")
    return turns.compute_trait_correlations(_read_vad(spark, data_dir), participants)


def dialogue_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the speakers' transcripts into one dialogue per interaction."""
    return transcripts.dialogue_turns(read_table(spark, data_dir, "transcript_lines"))


def transcript_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time offset between each transcript and its recording's voice activity."""
    lines = read_table(spark, data_dir, "transcript_lines")
    return transcripts.audit_timing(lines, _read_vad(spark, data_dir))


def emotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each recording's valence, arousal and most frequent emotion."""
    return faces.emotion_summary(_read_face_frames(spark, data_dir))


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frames in which a face was out of view or not tracked."""
    return faces.tracking_gaps(_read_face_frames(spark, data_dir))


def expression_by_speech_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facial expression by speech state: speaking, listening, overlapping or silent."""
    return faces.expression_by_speech_state(
        _read_face_frames(spark, data_dir), _read_vad(spark, data_dir)
    )


def valence_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation and lag between the two partners' valence."""
    return faces.valence_synchrony(_read_face_frames(spark, data_dir))


def vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recording sites by invalid timestamps, tracking loss and out-of-spec audio."""
    files = read_table(spark, data_dir, "local_files")
    return audits.vendor_quality(
        _read_vad(spark, data_dir), _read_face_frames(spark, data_dir), files
    )


def prompt_transcript_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether an interaction's transcript better matches another prompt from its session."""
    lines, prompts = (
        read_table(spark, data_dir, table) for table in ("transcript_lines", "prompts")
    )
    return prompt_fit.audit_prompts(lines, prompts, read_entries(spark, data_dir))


def _read_vad(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vad_segments")


def _read_face_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_frames")
