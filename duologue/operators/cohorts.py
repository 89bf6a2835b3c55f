"""Select a study's cohort of conversations and report its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from duologue.common.ordering import add_row_numbers
from duologue.functions.cells import (
    format_percent,
    parse_plain_decimal,
    undisclosed_to_null,
    zero_pad,
)
from duologue.functions.keys import compose_key

TRAITS = (
    "extraversion",
    "agreeableness",
    "conscientiousness",
    "neuroticism",
    "openness",
)
SCORE_COLUMNS = tuple(
    f"participant_{n}_{trait}_raw" for n in (1, 2) for trait in TRAITS
)

# Unscripted conversations about interpersonal stance between people whose relationship is known.
DEFAULT_COHORT = "label = 'naturalistic' AND interaction_type = 'ipc_conversation' AND relationship IS NOT NULL"
SCORED_CONDITION = "in_cohort AND has_all_scores"


def mark_cohort(
    interactions: DataFrame, condition: Column | str = DEFAULT_COHORT
) -> DataFrame:
    """Replace undisclosed values with null and add ``in_cohort`` and ``has_all_scores`` flags.

    The result is the input to the other cohort functions in this module.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    has_all_scores = expr(" AND ".join(f"{name} IS NOT NULL" for name in SCORE_COLUMNS))
    flags = {"in_cohort": condition, "has_all_scores": has_all_scores}
    return undisclosed_to_null(interactions).withColumns(flags)


def filter_cohort(interactions: DataFrame) -> DataFrame:
    """Filter to the rows flagged ``in_cohort`` and add their ``interaction_key``."""
    return interactions.filter("in_cohort").withColumn(
        "interaction_key", compose_key("interaction")
    )


def cohort_shares(interactions: DataFrame) -> DataFrame:
    """Return one row of counts and percentages for the cohort and its fully scored subset."""
    return interactions.selectExpr(
        "count(*) AS total_rows",
        "count_if(in_cohort) AS cohort_rows",
        f"count_if({SCORED_CONDITION}) AS scored_rows",
    ).withColumns(
        {
            "cohort_of_total": format_percent("cohort_rows", "total_rows"),
            "scored_of_cohort": format_percent("scored_rows", "cohort_rows"),
            "scored_of_total": format_percent("scored_rows", "total_rows"),
        }
    )


def relationship_counts(interactions: DataFrame) -> DataFrame:
    """Count cohort rows per relationship type, ranked by descending frequency."""
    counts = (
        interactions.filter("in_cohort AND relationship_detail IS NOT NULL")
        .groupBy("relationship_detail")
        .agg(expr("count(*) AS interactions"))
    )
    ranked = add_row_numbers(
        counts, [], [desc("interactions"), "relationship_detail"], "count_pos"
    )
    return ranked.withColumn("count_pos", col("count_pos").cast("int"))


def list_sessions(interactions: DataFrame) -> DataFrame:
    """List the sessions of the given interactions, numbered in lexicographic order."""
    padded_ids = {
        "vendor_id": zero_pad("vendor_id", 2),
        "session_id": zero_pad("session_id", 4),
    }
    sessions = (
        interactions.withColumns(padded_ids)
        .groupBy(compose_key("session").alias("session_key"))
        .agg(expr(f"count_if({SCORED_CONDITION}) AS scored_rows"))
    )
    return add_row_numbers(sessions, [], ["session_key"], "list_pos")


def trait_scores(participants: DataFrame) -> DataFrame:
    """Compute each participant's ``score`` per ``trait`` as the mean of distinct numeric values."""
    parsed_scores = [
        parse_plain_decimal(f"{trait}_raw").alias(trait) for trait in TRAITS
    ]
    return (
        participants.select(compose_key("person").alias("person_key"), *parsed_scores)
        .unpivot("person_key", list(TRAITS), "trait", "score")
        .dropna()
        .groupBy("person_key", "trait")
        .agg(expr("avg(DISTINCT score) AS score"))
    )
