"""Queries over the object store's inventory and file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from duologue.functions.cells import finite_or_null
from duologue.operators import audio, audits, documents, manifest, moments, tensors
from duologue.queries.inputs import read_entries
from duologue.sources.tables import read_table


def object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths of all 50 objects for every recording."""
    return manifest.object_manifest(read_entries(spark, data_dir))


def request_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recordings, objects and bytes that each request would fetch."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return manifest.dry_run(
        requests, read_entries(spark, data_dir), _read_remote_objects(spark, data_dir)
    )


def classify_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored object's type, its destination in a bundle, and whether it is expected."""
    return manifest.classify_objects(
        _read_remote_objects(spark, data_dir), read_entries(spark, data_dir)
    )


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which incrementally released ``movement_v4`` features each recording has."""
    return manifest.feature_availability(
        read_entries(spark, data_dir), _read_remote_objects(spark, data_dir)
    )


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog availability flags that do not match the object store."""
    return audits.audit_flags(
        read_entries(spark, data_dir), _read_remote_objects(spark, data_dir)
    )


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of recordings, sessions and participants per modality."""
    return manifest.estimate_coverage(_read_remote_objects(spark, data_dir))


def corpus_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours of audio by label, split and vendor."""
    return audio.corpus_hours(
        read_entries(spark, data_dir), _read_remote_objects(spark, data_dir)
    )


def feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dtype, shape and magnitude of every tensor."""
    return tensors.scan_tensors(_read_remote_objects(spark, data_dir))


def valence_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valence tensors into one row per frame for joining with other time series."""
    frames = tensors.explode_feature_frames(
        _read_remote_objects(spark, data_dir), "movement", "emotion_valence"
    )
    valence = finite_or_null(get("values", 0)).alias("valence")
    return frames.select("path", "file_id", "frame_idx", valence)


def movement_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the old and new versions of the movement features."""
    return tensors.version_drift(_read_remote_objects(spark, data_dir))


def segment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all transcript and voice activity lines into typed rows, preserving their order."""
    return documents.scan_segments(_read_remote_objects(spark, data_dir))


def annotation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common fields from all annotation documents."""
    return documents.scan_annotations(_read_remote_objects(spark, data_dir)).selectExpr(
        "* EXCEPT (document, annotations)", "annotations.text AS texts"
    )


def annotation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, annotated hours and mean duration per annotation type."""
    return documents.annotation_stats(
        documents.scan_annotations(_read_remote_objects(spark, data_dir))
    )


def annotated_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich timed annotations with both transcripts and the participant's valence and arousal."""
    return moments.annotated_moments(
        read_entries(spark, data_dir), _read_remote_objects(spark, data_dir)
    )


def _read_remote_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "remote_objects")
