"""Analyze per-frame facial features. A frame is *valid* if it was successfully tracked.

Each operator projects frames down to the few scalars it needs before deduplication, so the wide
array columns are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, when

from duologue.common.joins import with_join_hint
from duologue.common.ordering import add_running_aggregates
from duologue.common.workspace import materialize
from duologue.functions.aggregates import pearson
from duologue.functions.cells import finite_or_null, finite_sum
from duologue.functions.keys import extract_interaction_key, is_valid_key
from duologue.functions.registry import FRAMES_PER_SECOND
from duologue.operators import speech
from duologue.operators.series import WORD_BITS, build_row_bitmasks, deduplicate_rows

# The categories of emotion_scores, in order.
EMOTIONS = (
    "Anger",
    "Contempt",
    "Disgust",
    "Fear",
    "Happiness",
    "Neutral",
    "Sadness",
    "Surprise",
)
NUM_ACTION_UNITS = 24

_GAP_BLOCK_WORDS = 512
_LAG_BLOCK_FRAMES = 32


def select_valid_frames(
    faces: DataFrame, *values: Column, weight: int = 1
) -> DataFrame:
    """Select ``file_id``, ``frame_idx`` and ``values`` from valid frames and deduplicate them.

    For partition sizing, each frame with its values counts as ``weight`` narrow rows.
    """
    valid_frames = faces.filter(col("is_valid") & is_valid_key("file_id"))
    return deduplicate_rows(
        valid_frames.select("file_id", "frame_idx", *values), "frame_idx", weight
    )


def emotion_summary(faces: DataFrame) -> DataFrame:
    """Summarize each recording's valence, arousal and most frequent top-scoring emotion."""
    argmax = expr("array_position(emotion_scores, array_max(emotion_scores))")
    frame_emotion = when(
        finite_sum("emotion_scores", len(EMOTIONS)).isNotNull(), argmax
    )
    counts_sql = ", ".join(f"count_if(vote = {n})" for n in range(1, len(EMOTIONS) + 1))
    labels_sql = ", ".join(f"'{name}'" for name in EMOTIONS)
    top_emotion_sql = f"elt(int(array_position(votes, array_max(votes))), {labels_sql})"
    return (
        select_valid_frames(faces, *_affect_columns(), frame_emotion.alias("vote"))
        .groupBy("file_id")
        .agg(
            expr("count(*) AS frames"),
            expr("avg(valence) AS mean_valence"),
            expr(
                "IF(min(valence) = max(valence), 0, stddev_pop(valence)) AS sd_valence"
            ),
            expr("avg(arousal) AS mean_arousal"),
            expr(f"array({counts_sql}) AS votes"),
            expr("count(vote) AS voters"),
        )
        .selectExpr(
            "* EXCEPT (votes, voters)",
            f"IF(voters > 0, {top_emotion_sql}, NULL) AS top_emotion",
            "try_divide(array_max(votes), voters) AS top_share",
        )
    )


def tracking_gaps(faces: DataFrame) -> DataFrame:
    """Find contiguous index ranges with no valid frame, up to each recording's last row.

    No rows are generated for missing indices, and valid frames between two valid neighbors are
    skipped. The remaining rows are grouped into gaps by their preceding valid frame.
    """
    interior_mask_sql = "good & shiftleft(good, 1) & shiftrightunsigned(good, 1)"
    bitmasks = materialize(
        build_row_bitmasks(faces.filter("frame_idx >= 0"), "frame_idx", col("is_valid"))
    )
    frames = (
        bitmasks.withColumn("bit", expr(f"explode(sequence(0, {WORD_BITS - 1}))"))
        .filter(f"bit_get(present & ~({interior_mask_sql}), bit) = 1")
        .selectExpr(
            "file_id",
            f"word DIV {_GAP_BLOCK_WORDS} AS block",
            f"int(word * {WORD_BITS} + bit) AS frame_idx",
            "bit_get(good, bit) = 1 AS is_good",
            "bit_get(good & shiftleft(good, 1), bit) = 1 AS stays_good",
        )
    )
    last_valid = {"last_good": expr("IF(is_good, frame_idx, NULL)")}
    return (
        add_running_aggregates(
            frames, ["file_id"], "block", ["frame_idx"], maxima=last_valid
        )
        .withColumn("first_frame", expr("zeroifnull(last_good + 1)"))
        .filter("NOT stays_good AND (NOT is_good OR first_frame < frame_idx)")
        .groupBy("file_id", "first_frame")
        .agg(
            expr("max(frame_idx - int(is_good)) AS last_frame"),
            expr("count_if(NOT is_good) AS untracked"),
        )
        .withColumn("frames", expr("1L + last_frame - first_frame"))
        .selectExpr("* EXCEPT (untracked)", "frames - untracked AS absent_frames")
    )


def expression_by_speech_state(faces: DataFrame, vad: DataFrame) -> DataFrame:
    """Average the facial features of each recording in a dyad by who is speaking at each frame.

    To avoid a range join, frames and speech intervals are unioned and scanned with a running
    window within each time block.
    """
    activity = finite_sum("fau_values", NUM_ACTION_UNITS).alias("activity")
    interaction_keys = faces.select(
        extract_interaction_key("file_id").alias("interaction_key")
    )
    blocks = materialize(
        speech.speech_blocks_for_keys(vad, interaction_keys, "interaction_key")
    )
    members = speech.dyad_members(blocks).select(
        "file_id", "interaction_key", "channel"
    )

    frames = (
        select_valid_frames(faces, *_affect_columns(), activity)
        .withColumn("start_ms", expr(f"floor(frame_idx * 1000L / {FRAMES_PER_SECOND})"))
        .withColumn("block", expr(f"floor(start_ms / {speech.TIME_BLOCK_MS})"))
    )
    events = frames.unionByName(speech.pieces(blocks), allowMissingColumns=True)
    window = Window.partitionBy("interaction_key", "block").orderBy("start_ms")
    max_end_ms = [
        expr(f"max(IF(channel = {n}, end_ms, NULL))").over(window) for n in (0, 1)
    ]
    speaking_flags = {f"talks_{n}": max_end_ms[n] > col("start_ms") for n in (0, 1)}
    state_sql = """CASE WHEN talks_0 AND talks_1 THEN 'both'
                    WHEN IF(channel = 0, talks_0, talks_1) THEN 'speaking'
                    WHEN talks_0 OR talks_1 THEN 'listening' ELSE 'silent' END AS state"""
    return (
        events.join(with_join_hint(materialize(members)), "file_id")
        .withColumns(speaking_flags)
        .filter("frame_idx IS NOT NULL")
        .groupBy("file_id", expr(state_sql))
        .agg(
            expr("count(*) AS frames"),
            expr("avg(arousal) AS mean_arousal"),
            expr("avg(valence) AS mean_valence"),
            expr("avg(activity) AS mean_activity"),
        )
    )


def valence_synchrony(
    faces: DataFrame, max_lag: int = 15, min_frames: int = 30
) -> DataFrame:
    """Correlate two partners' valence at each lag; a positive lag means the higher id lags behind.

    The second partner's frames are shuffled as short overlapping blocks, so rows are exploded by
    lag only after the shuffle.
    """
    frames = materialize(
        select_valid_frames(faces, finite_or_null("emotion_valence").alias("valence"))
        .dropna()
        .withColumn("interaction_key", extract_interaction_key("file_id"))
    )
    dyads = (
        frames.groupBy("interaction_key")
        .agg(expr("count(DISTINCT file_id) AS sides"), expr("min(file_id) AS first_id"))
        .filter("sides = 2")
    )
    frames = frames.join(with_join_hint(materialize(dyads)), "interaction_key")

    def block_sql(offset: int) -> str:
        return f"floor((frame_idx + {offset}L) / {_LAG_BLOCK_FRAMES})"

    first_partner = frames.filter("file_id = first_id").selectExpr(
        "interaction_key",
        f"{block_sql(0)} AS block",
        "frame_idx AS first_idx",
        "valence AS first_valence",
    )
    second_partner = (
        frames.filter("file_id != first_id")
        .selectExpr(
            "*",
            f"explode(sequence({block_sql(-max_lag)}, {block_sql(max_lag)})) AS block",
        )
        .groupBy("interaction_key", "block")
        .agg(expr("collect_list(struct(frame_idx, valence)) AS nearby"))
    )
    return (
        first_partner.join(second_partner, ["interaction_key", "block"])
        .selectExpr("interaction_key", "first_idx", "first_valence", "inline(nearby)")
        .withColumn("lag_frames", expr("frame_idx - first_idx"))
        .filter(f"abs(lag_frames) <= {max_lag}")
        .groupBy("interaction_key", "lag_frames")
        .agg(
            expr("count(*) AS frames"),
            pearson("first_valence", "valence").alias("pearson_r"),
        )
        .filter(f"frames >= {min_frames}")
    )


def _affect_columns() -> list[Column]:
    return [
        finite_or_null(f"emotion_{name}").alias(name) for name in ("valence", "arousal")
    ]
