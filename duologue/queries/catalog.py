"""Queries for browsing, sampling and selecting from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators import acquaintance, audits, catalog, requests, sampling
from duologue.plans import selection
from duologue.plans.catalog import merge_release, store_entries
from duologue.queries.inputs import new_output_dirs, read_entries
from duologue.sources.tables import read_table


def catalog_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, merge all later releases into it, and return the changes per recording."""
    table_path, report_dir = new_output_dirs(spark, "catalog", "reports")
    store_entries(read_entries(spark, data_dir), table_path)
    return merge_release(
        read_table(spark, data_dir, "filelist_updates"), table_path, report_dir
    )


def candidate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred vendors' recordings in the default label and split."""
    scope = (catalog.DEFAULT_LABEL, catalog.DEFAULT_SPLIT)
    return catalog.filter_by_scope(
        _read_preferred_entries(spark, data_dir), *scope
    ).select("file_id", "vendor_id", "batch_idx", "archive_idx", "line_no")


def available_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted session, interaction and file keys per label and split."""
    return catalog.available_keys(read_entries(spark, data_dir))


def interaction_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interaction's keys, participants, files and location in the archive layout."""
    return catalog.describe_interactions(read_entries(spark, data_dir))


def batch_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches and their archives per label and split."""
    return catalog.list_batches(read_entries(spark, data_dir))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, interactions, participants and recordings overall, by vendor and by session."""
    return catalog.corpus_counts(read_entries(spark, data_dir))


def batch_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch can be processed independently."""
    return audits.audit_batches(read_entries(spark, data_dir))


def participant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of participants linked by shared conversations."""
    return acquaintance.participant_components(read_entries(spark, data_dir))


def sample_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 recordings per label and split from the preferred vendors."""
    return sampling.sample_recordings(
        _read_preferred_entries(spark, data_dir), 100
    ).drop("folder")


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 speaker pairs per label and split from the preferred vendors."""
    return sampling.sample_pairs(_read_preferred_entries(spark, data_dir), 10)


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 sessions per label and split from the preferred vendors, with four files each."""
    return sampling.sample_sessions(_read_preferred_entries(spark, data_dir), 10)


def validate_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each requested key and parse its fields."""
    return requests.validate_keys(read_table(spark, data_dir, "fetch_requests"))


def lookup_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the folder and shard of each requested file ID, flagging unknown IDs."""
    return requests.look_up_files(*_read_requests_and_entries(spark, data_dir))


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the requested session and interaction keys to recordings, in request order."""
    (report_dir,) = new_output_dirs(spark, "reports")
    return selection.resolve_keys(
        *_read_requests_and_entries(spark, data_dir), report_dir
    )


def interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two recordings of each requested interaction, up to the request's limit."""
    return requests.requested_pairs(*_read_requests_and_entries(spark, data_dir))


def session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings of each requested session, up to the request's limits."""
    return requests.session_groups(*_read_requests_and_entries(spark, data_dir))


def rejected_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested keys that match no recording, marked malformed or unknown in their scope."""
    fetch_requests, entries = _read_requests_and_entries(spark, data_dir)
    return requests.unmatched_keys(
        requests.explode_request_keys(fetch_requests),
        requests.with_selector_keys(entries),
    )


def _read_preferred_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_by_scope(
        read_entries(spark, data_dir), vendors=catalog.PREFERRED_VENDORS
    )


def _read_requests_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fetch_requests"), read_entries(spark, data_dir)
