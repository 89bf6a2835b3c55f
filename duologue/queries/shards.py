"""Queries that plan, read and extract tar shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators import audits, shards
from duologue.plans import decoding, repacking
from duologue.plans import shards as jobs
from duologue.queries.inputs import new_output_dirs, read_entries
from duologue.sources.tables import read_table


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shards required by the batch requests."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return shards.requested_shards(requests, read_entries(spark, data_dir))


def pending_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shards that still need to be fetched, including partially extracted ones."""
    local_files = read_table(spark, data_dir, "local_files")
    return shards.pending_shards(
        read_entries(spark, data_dir),
        local_files,
        _read_shard_archives(spark, data_dir),
    )


def shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the download size of every shard and batch."""
    return shards.shard_sizes(
        read_entries(spark, data_dir), _read_shard_archives(spark, data_dir)
    )


def shard_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of all valid shards, with their locations and checksums."""
    return shards.member_checksums(_read_shard_archives(spark, data_dir))


def shard_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the shards into one sample per recording without extracting them."""
    (reports_dir,) = new_output_dirs(spark, "reports")
    return jobs.read_samples(
        _read_shard_archives(spark, data_dir), reports_dir
    ).selectExpr(
        "shard_path",
        "sample_key",
        "extensions",
        "sample_rate",
        "frames AS audio_frames",
        "video_bytes",
        "json_keys",
        "array_size(tensors) AS tensors",
    )


def shard_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shard's contents against the catalog."""
    return audits.reconcile_shards(
        _read_shard_archives(spark, data_dir), read_entries(spark, data_dir)
    )


def ingest_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested shards that are missing from the local tree."""
    results = _ingest(spark, data_dir, shard_plan(spark, data_dir))
    return results.select("shard_path", "status", "members", "member_bytes")


def shard_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the valid requested shards, for loaders that read tar files directly."""
    results = _ingest(spark, data_dir, shard_plan(spark, data_dir), extract=False)
    return results.select("shard_path", "status", "members", "member_bytes")


def ingest_all_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entire corpus and summarize the results per batch, per split and overall."""
    all_shards = shards.catalog_shards(read_entries(spark, data_dir))
    return shards.summarize_run(_ingest(spark, data_dir, all_shards))


def repair_partial_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract the missing or corrupt members of partially extracted shards."""
    existing_files = read_table(spark, data_dir, "local_files")
    entries = read_entries(spark, data_dir)
    output_dirs = new_output_dirs(spark, "corpus", "reports")
    return jobs.repair_shards(
        entries, _read_shard_archives(spark, data_dir), *output_dirs, existing_files
    )


def shards_to_decoded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the audio, tensors and JSON in the requested shards into one row per second."""
    table_dir, reports_dir = new_output_dirs(spark, "decoded", "reports")
    decoding.decode_shards(
        shard_plan(spark, data_dir),
        _read_shard_archives(spark, data_dir),
        table_dir,
        reports_dir,
    )
    return decoding.read_decoded(spark, table_dir)


def repack_shards_by_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack every batch into 250 kB shards without splitting interactions, and list the shards."""
    output_dirs = new_output_dirs(spark, "shards", "state", "reports")
    return repacking.repack_shards(
        _read_shard_archives(spark, data_dir), *output_dirs, shard_bytes=250_000
    ).results


def _ingest(
    spark: SparkSession, data_dir: str, wanted: DataFrame, extract: bool = True
) -> DataFrame:
    existing_files = read_table(spark, data_dir, "local_files")
    output_dirs = new_output_dirs(spark, "corpus", "reports")
    return jobs.ingest_shards(
        wanted,
        _read_shard_archives(spark, data_dir),
        *output_dirs,
        existing_files,
        extract,
    )


def _read_shard_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_archives")
