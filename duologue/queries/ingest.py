"""Queries that ingest objects from the store into bundles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duologue.common.workspace import materialize
from duologue.operators import bundles, catalog, sampling
from duologue.plans import ingest
from duologue.plans.refresh import refresh_bundles
from duologue.queries.inputs import new_output_dirs, read_entries
from duologue.sources.tables import read_table

SECOND_QUARTER = datetime(2025, 4, 1, tzinfo=timezone.utc)


def ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested modalities of the requested recordings, and summarize each bundle."""
    fetch_requests = read_table(spark, data_dir, "fetch_requests")
    output_dirs = new_output_dirs(spark, "bundles", "reports")
    outcomes = ingest.ingest_recordings(
        fetch_requests, *_read_entries_and_store(spark, data_dir), *output_dirs
    )
    return outcomes.select(
        "file_id",
        "folder",
        "wanted",
        "served",
        "failed",
        "status",
        "extensions",
        "json_keys",
        "tensors",
        "wav_sha256",
        "mp4_sha256",
    )


def ingest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all modalities for both speakers of each requested interaction."""
    fetch_requests = read_table(spark, data_dir, "fetch_requests")
    output_dirs = new_output_dirs(spark, "bundles", "reports")
    return ingest.ingest_pairs(
        fetch_requests, *_read_entries_and_store(spark, data_dir), *output_dirs
    )


def ingest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 improvised test recordings from the preferred vendors and fetch all modalities."""
    entries, store = _read_entries_and_store(spark, data_dir)
    candidates = catalog.filter_by_scope(
        entries, "improvised", "test", catalog.PREFERRED_VENDORS
    )
    sampled = materialize(sampling.sample_recordings(candidates, 10))
    output_dirs = new_output_dirs(spark, "bundles", "reports")
    outcomes = ingest.ingest_entries(sampled, store, *output_dirs)
    file_count_expr = "zeroifnull(array_size(extensions)) AS files"
    return sampled.join(outcomes, "file_id").selectExpr(
        "draw", "candidates", "file_id", "served", "status", file_count_expr
    )


def json_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each recording's metadata and annotations into one JSON file, and list its members."""
    (target,) = new_output_dirs(spark, "bundles")
    return bundles.write_documents(*_read_entries_and_store(spark, data_dir), target)


def tensor_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each recording's frame features into one NPZ file, and list its tensors."""
    (target,) = new_output_dirs(spark, "bundles")
    return bundles.write_tensor_archives(
        *_read_entries_and_store(spark, data_dir), target
    )


def bundle_refresh(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_QUARTER
) -> DataFrame:
    """Build bundles from objects published before ``since``, refresh them, and return the changes."""
    entries, store = _read_entries_and_store(spark, data_dir)
    output_dirs = new_output_dirs(spark, "bundles", "state")
    refresh_bundles(entries, store.filter(col("published_at") < since), *output_dirs)
    return refresh_bundles(entries, store, *output_dirs)


def _read_entries_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_entries(spark, data_dir), read_table(spark, data_dir, "remote_objects")
