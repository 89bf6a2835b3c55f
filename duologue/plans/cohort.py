"""Build the interaction table, cohort report and session list from the metadata files."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, create_map

from duologue.common.workspace import materialize
from duologue.operators import cohorts
from duologue.operators.interactions import INTERACTION_KEYS, build_interaction_table
from duologue.sinks.exports import write_csv, write_json_items
from duologue.sources.metadata import Metadata, read_text_csv

# Maps each JSON key in the report to the share column that provides its value.
REPORT_SHARES = {
    "naturalisticSamples_RelTotal": "cohort_of_total",
    "personalitySamples_RelNaturalistic": "scored_of_cohort",
    "personalitySamples_RelTotal": "scored_of_total",
}
REPORT_COUNTS = "relationship_detail_counts"


def export_interactions(metadata: Metadata, output_dir: str) -> DataFrame:
    """Write the interaction table as CSV part files sorted by key, and return it."""
    table = materialize(build_interaction_table(metadata))
    write_csv(table.orderBy(INTERACTION_KEYS), output_dir)
    return table


def read_cohort(
    spark: SparkSession, location: str, condition: Column | str = cohorts.DEFAULT_COHORT
) -> DataFrame:
    """Read an exported interaction table, preserving leading zeros, and flag the cohort's rows."""
    table = read_text_csv(spark, location, [*INTERACTION_KEYS, *cohorts.SCORE_COLUMNS])
    return cohorts.mark_cohort(table, condition)


def write_report(flagged_df: DataFrame, location: str) -> DataFrame:
    """Write the cohort's shares and its relationship counts as a JSON object; return the shares."""
    shares = materialize(cohorts.cohort_shares(flagged_df))
    row = shares.first()
    shares_json = "".join(
        f'"{json_key}": {json.dumps(row[column])},\n '
        for json_key, column in REPORT_SHARES.items()
    )
    write_json_items(
        cohorts.relationship_counts(flagged_df),
        create_map("relationship_detail", "interactions"),
        "count_pos",
        location,
        opening=f'{{{shares_json}"{REPORT_COUNTS}": {{',
        closing="}}",
    )
    return shares


def write_session_list(
    flagged_df: DataFrame, location: str, all_sessions: bool = False
) -> DataFrame:
    """Write the fully scored cohort's sessions, or all sessions, as a JSON array; return them."""
    sessions = cohorts.list_sessions(
        flagged_df if all_sessions else flagged_df.filter(cohorts.SCORED_CONDITION)
    )
    write_json_items(sessions, array("session_key"), "list_pos", location, "[", "]")
    return sessions
