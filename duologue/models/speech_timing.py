"""Predict familiarity, personality and turn shifts from speech timing features alone.

Each model is fitted on the training split and applied to the remaining splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from duologue.common.joins import join_by_block
from duologue.common.workspace import materialize
from duologue.functions.aggregates import unique_value_or_null
from duologue.functions.keys import compose_key, extract_person_key, extract_session_key
from duologue.models.linear import fit_logistic_regression, fit_ridge_regression
from duologue.operators.cohorts import trait_scores
from duologue.operators.interactions import strip_vendor_prefix

TRAINING_SPLIT = "train"
HELD_OUT_SPLITS = ("dev", "test")
MIDDLE_SCORE = 3.0

# Aggregate expressions over the floor timeline. Gaps are clipped so that one long silence cannot
# dominate, and 1 is added to each denominator to avoid division by zero in short conversations.
_GAP_S = "least(greatest(offset_ms, -1000), 1500) / 1000"
_SMOOTHED_FLOOR_COUNT = "(count_if(NOT is_backchannel) + 1)"
_TIMING_FEATURES = {
    "response_gap": f"sum(IF(is_shift, {_GAP_S}, 0)) / (count_if(is_shift) + 1)",
    "early_starts": "count_if(is_shift AND offset_ms < 0) / (count_if(is_shift) + 1)",
    "backchannel_share": "count_if(is_backchannel) / (count(*) + 1)",
    "shift_share": f"count_if(is_shift) / {_SMOOTHED_FLOOR_COUNT}",
    "log_length": "avg(ln(end_ms - start_ms))",
    "log_floor_length": f"sum(IF(is_backchannel, 0, ln((end_ms - start_ms) / 1000))) / {_SMOOTHED_FLOOR_COUNT}",
}
_CHANNEL_0_ID = "IF(channel = 0, file_id, partner_id)"


def predict_familiarity(
    timeline: DataFrame, entries: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return the predicted probability of familiarity and the true label for each held-out dyad."""
    features = ["response_gap", "early_starts", "backchannel_share", "shift_share"]
    labels = (
        strip_vendor_prefix(relationships)
        .filter("relationship IN ('stranger', 'familiar')")
        .groupBy(compose_key("session").alias("session_key"))
        .agg(
            unique_value_or_null(expr("relationship = 'familiar'")).alias("is_familiar")
        )
        .dropna()
    )
    dyads = timeline.groupBy(
        "interaction_key", expr(f"{_CHANNEL_0_ID} AS channel_0_id")
    ).agg(*_timing_columns(features))
    # Force sort-merge joins: both lookup tables grow with the corpus, but compress so well that
    # Spark would broadcast them.
    dyads = materialize(
        dyads.join(_get_dyad_splits(entries).hint("merge"), "channel_0_id")
        .drop("channel_0_id")
        .withColumn("session_key", extract_session_key("interaction_key"))
        .join(labels.hint("merge"), "session_key")
    )
    probability = fit_logistic_regression(
        dyads.filter("is_training"), features, "is_familiar"
    )
    return dyads.filter("NOT is_training").select(
        "interaction_key", "is_familiar", probability.alias("probability")
    )


def predict_personality(
    timeline: DataFrame,
    entries: DataFrame,
    participants: DataFrame,
    trait: str = "extraversion",
) -> DataFrame:
    """Return the actual and predicted ``trait`` score for each held-out participant.

    To prevent train/test leakage, a participant is held out if any of their recordings is.
    """
    features = list(_TIMING_FEATURES)
    scores = trait_scores(participants).filter(col("trait") == trait)
    held_out_keys = (
        entries.filter(col("split").isin(*HELD_OUT_SPLITS))
        .selectExpr("person_key", "true AS is_held_out")
        .distinct()
    )
    examples = materialize(
        timeline.groupBy(extract_person_key("file_id").alias("person_key"))
        .agg(*_timing_columns(features))
        .join(scores, "person_key")
        .join(held_out_keys, "person_key", "left")
    )
    prediction = fit_ridge_regression(
        examples.filter("is_held_out IS NULL"), features, "score", MIDDLE_SCORE
    )
    return examples.filter("is_held_out").select(
        "person_key", "score", prediction.alias("prediction")
    )


def predict_turn_shifts(timeline: DataFrame, entries: DataFrame) -> DataFrame:
    """Predict the probability that the partner speaks next after each held-out floor segment.

    The features are the segment's duration and whether the partner was audible in its last
    millisecond. A backchannel that ends with the segment counts as audible, because it cannot yet
    be distinguished from a turn shift.
    """
    features = ["log_length", "partner_audible"]
    # Each floor segment after the first provides the features and label for the previous one.
    segment_ends = materialize(
        timeline.filter("end_ms > floor_end_ms").selectExpr(
            f"{_CHANNEL_0_ID} AS channel_0_id",
            "part",
            "IF(is_shift, partner_id, file_id) AS speaker_id",
            "floor_end_ms",
            "rint(10 * ln(floor_end_ms - floor_start_ms)) / 10 AS log_length",
            "int(offset_ms < 0 OR ended_together) AS partner_audible",
            "is_shift",
        )
    )
    dyad_splits = materialize(_get_dyad_splits(entries))
    num_rows = segment_ends.count()
    train_df, held_out_df = (
        join_by_block(
            segment_ends,
            dyad_splits.filter(predicate),
            ["channel_0_id"],
            "part",
            num_rows,
        )
        for predicate in ("is_training", "NOT is_training")
    )
    # The features have low cardinality, so train on grouped counts instead of the full corpus.
    counts = train_df.groupBy(*features, "is_shift").count()
    probability = fit_logistic_regression(
        materialize(counts), features, "is_shift", "`count`"
    )
    return held_out_df.select(
        col("speaker_id").alias("file_id"),
        col("floor_end_ms").alias("end_ms"),
        "is_shift",
        probability.alias("probability"),
    )


def _timing_columns(features: Sequence[str]) -> list[Column]:
    return [expr(f"{_TIMING_FEATURES[name]} AS {name}") for name in features]


def _get_dyad_splits(entries: DataFrame) -> DataFrame:
    """Map ``channel_0_id`` to ``is_training``. An inner join drops dyads not in the catalog."""
    return entries.selectExpr(
        "file_id AS channel_0_id", f"split = '{TRAINING_SPLIT}' AS is_training"
    )
