"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duologue.common.workspace import new_scratch_path
from duologue.operators import catalog, cohorts, interactions, speech, turns
from duologue.sources.metadata import read_metadata_tables
from duologue.sources.tables import read_table


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog entries from the ``filelist`` table."""
    return catalog.entries(read_table(spark, data_dir, "filelist"))


def read_marked_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction table and flag the rows in the default cohort."""
    return cohorts.mark_cohort(
        interactions.build_interaction_table(read_metadata_tables(spark, data_dir))
    )


def read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversational floor timeline for all dyads."""
    return turns.build_floor_timeline(
        speech.speech_blocks(read_table(spark, data_dir, "vad_segments"))
    )


def new_output_dirs(spark: SparkSession, *names: str) -> list[str]:
    """Return one output path per name under a new run directory in the scratch space."""
    run_dir = new_scratch_path(spark, "run")
    return [f"{run_dir}/{name}" for name in names]
