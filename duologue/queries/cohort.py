"""Queries on interaction metadata and the cohort selected from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.operators import audits, cohorts, interactions
from duologue.plans import cohort
from duologue.queries.inputs import (
    new_output_dirs,
    read_entries,
    read_marked_interactions,
)
from duologue.sources.metadata import read_metadata_tables
from duologue.sources.tables import read_table


def cohort_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naturalistic conversations with a known relationship, flagging fully scored ones."""
    return cohorts.filter_cohort(read_marked_interactions(spark, data_dir)).select(
        "interaction_key",
        "participant_1_id",
        "participant_2_id",
        "relationship",
        "relationship_detail",
        "ipc_a",
        "ipc_b",
        "has_all_scores",
    )


def relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's conversations by relationship type."""
    return cohorts.relationship_counts(read_marked_interactions(spark, data_dir))


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the interaction table, then read it back to report the cohort's share of the corpus."""
    table_path, report_path = new_output_dirs(
        spark, "interactions", "cohort_report.json"
    )
    cohort.export_interactions(read_metadata_tables(spark, data_dir), table_path)
    return cohort.write_report(cohort.read_cohort(spark, table_path), report_path)


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions of the fully scored cohort as a key list for ingestion."""
    (sessions_path,) = new_output_dirs(spark, "sessions.json")
    return cohort.write_session_list(
        read_marked_interactions(spark, data_dir), sessions_path
    )


def prompt_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each prompt's usage and the stance it assigns to each speaker."""
    prompts = read_table(spark, data_dir, "prompts")
    return interactions.prompt_usage(read_entries(spark, data_dir), prompts)


def metadata_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the metadata files for missing, unused, conflicting and duplicate join keys."""
    metadata = read_metadata_tables(spark, data_dir)
    return audits.audit_metadata_keys(read_entries(spark, data_dir), metadata)
