"""Turn-taking analysis for dyads.

A *backchannel* is a speech interval contained in one of the partner's; every other interval holds
the *floor*. A *shift* is a floor interval that follows a floor interval of the other speaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, size

from duologue.common.joins import join_by_block, with_join_hint
from duologue.common.ordering import add_running_aggregates
from duologue.common.tasks import repartition_by_size
from duologue.common.workspace import materialize, materialize_with_partitioning
from duologue.functions.aggregates import pearson, total, discrete_percentile
from duologue.functions.keys import extract_person_key
from duologue.functions.spans import TIME_LIMIT_MS
from duologue.operators import speech
from duologue.operators.cohorts import TRAITS, trait_scores

# Bucket size for running aggregates. A speaker's intervals are disjoint, so buckets have few rows.
TIME_BUCKET_MS = 600_000


def build_floor_timeline(blocks: DataFrame) -> DataFrame:
    """Return each dyad's speech intervals, annotated with the preceding floor interval.

    ``floor_start_ms``, ``floor_end_ms`` and ``floor_channel`` describe that interval, which is the
    earlier one with the latest end. It determines ``is_backchannel``, ``is_shift`` and ``offset_ms``,
    the gap since its end. ``ended_together`` is true if a backchannel ended at the same time as it.
    """
    blocks = materialize_with_partitioning(blocks)
    members = speech.dyad_members(blocks).drop("speech_ms", "partner_speech_ms")
    num_segments = blocks.select(total(size("pieces"))).first()[0]
    num_partitions = blocks.rdd.getNumPartitions()
    dyad_blocks = join_by_block(
        blocks, materialize(members), ["file_id"], "block", num_segments, num_partitions
    )

    def repartition_by_time_bucket(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "part", expr(f"block * {speech.TIME_BLOCK_MS} DIV {TIME_BUCKET_MS}")
        )
        return materialize_with_partitioning(
            repartition_by_size(df, num_segments, "interaction_key", "part")
        )

    intervals = speech.build_speech_intervals(
        materialize(dyad_blocks), repartition_by_time_bucket
    )
    # Packed sort key whose maximum is the latest end, then the earliest start, then channel 0.
    floor_sort_key = expr(
        f"(end_ms * {TIME_LIMIT_MS} + {TIME_LIMIT_MS - 1} - start_ms) * 2 + 1 - channel"
    )
    channel_ends = {
        f"end_{n}": expr(f"IF(channel = {n}, end_ms, NULL)") for n in (0, 1)
    }
    with_running_max = add_running_aggregates(
        intervals,
        ["interaction_key"],
        "part",
        ["start_ms", desc("end_ms"), "channel"],
        maxima={"reach": floor_sort_key, **channel_ends},
        min_tasks=intervals.rdd.getNumPartitions(),
    )
    return with_running_max.selectExpr(
        "* EXCEPT (reach, end_0, end_1)",
        f"reach DIV {2 * TIME_LIMIT_MS} AS floor_end_ms",
        f"{TIME_LIMIT_MS - 1} - reach DIV 2 % {TIME_LIMIT_MS} AS floor_start_ms",
        "int(1 - reach % 2) AS floor_channel",
        "(end_0 = end_1) IS TRUE AS ended_together",
    ).selectExpr(
        "*",
        "(end_ms <= floor_end_ms) IS TRUE AS is_backchannel",
        "(end_ms > floor_end_ms AND channel != floor_channel) IS TRUE AS is_shift",
        "start_ms - floor_end_ms AS offset_ms",
    )


def compute_floor_stats(timeline: DataFrame) -> DataFrame:
    """Compute each dyad's single-speaker, overlap and silence durations and backchannel counts."""
    overlap = "IF(offset_ms < 0, least(end_ms, floor_end_ms) - start_ms, 0)"
    return (
        timeline.groupBy("interaction_key")
        .agg(
            expr("max(end_ms) - min(start_ms) AS duration_ms"),
            expr(f"sum({overlap}) AS overlap_ms"),
            expr("sum(end_ms - start_ms) FILTER (WHERE channel = 0) AS speech_0"),
            expr("sum(end_ms - start_ms) FILTER (WHERE channel = 1) AS speech_1"),
            expr("count_if(is_backchannel AND channel = 0) AS backchannels_0"),
            expr("count_if(is_backchannel AND channel = 1) AS backchannels_1"),
        )
        .selectExpr(
            "interaction_key",
            "duration_ms",
            "speech_0 - overlap_ms AS only_0_ms",
            "speech_1 - overlap_ms AS only_1_ms",
            "overlap_ms",
            "duration_ms - speech_0 - speech_1 + overlap_ms AS silence_ms",
            "backchannels_0",
            "backchannels_1",
        )
    )


def find_transitions(timeline: DataFrame) -> DataFrame:
    """Return speaker changes, numbered in time order. A negative ``offset_ms`` is an overlap."""
    shifts = timeline.filter("is_shift").selectExpr(
        "interaction_key",
        "part",
        "partner_id AS from_file_id",
        "file_id AS to_file_id",
        "start_ms AS at_ms",
        "offset_ms",
    )
    # Each time bucket is already in a single partition, so number its shifts without shuffling them.
    shifts = materialize_with_partitioning(shifts)
    numbered_shifts = add_running_aggregates(
        shifts,
        ["interaction_key"],
        "part",
        ["at_ms"],
        sums={"shift_pos": lit(1)},
        min_tasks=shifts.rdd.getNumPartitions(),
    )
    return numbered_shifts.selectExpr(
        "interaction_key",
        "int(shift_pos) AS shift_pos",
        "from_file_id",
        "to_file_id",
        "at_ms",
        "offset_ms",
    )


def compare_relationships(vad: DataFrame, cohort: DataFrame) -> DataFrame:
    """Aggregate turn-taking metrics by relationship type for the dyads in a cohort."""
    relationships = materialize(
        cohort.select("interaction_key", "relationship_detail").dropna().distinct()
    )
    # A dyad's duration is the sum of how far each interval extends past the previous floor end.
    minutes = "sum(greatest(end_ms - coalesce(floor_end_ms, start_ms), 0)) / 60000"
    # Materialize the block selection separately so that Spark can split skewed interactions there.
    blocks = materialize(
        speech.speech_blocks_for_keys(vad, relationships, "interaction_key")
    )
    return (
        build_floor_timeline(blocks)
        .join(with_join_hint(relationships), "interaction_key")
        .groupBy("relationship_detail")
        .agg(
            expr("count_if(floor_end_ms IS NULL) AS dyads"),
            expr("count_if(is_shift) AS shifts"),
            discrete_percentile("IF(is_shift, offset_ms, NULL)", 0.5).alias(
                "median_offset_ms"
            ),
            expr("avg(IF(is_shift, int(offset_ms < 0), NULL)) AS overlapping_share"),
            expr(f"count_if(is_backchannel) / ({minutes}) AS backchannels_per_minute"),
        )
    )


def compute_trait_correlations(vad: DataFrame, participants: DataFrame) -> DataFrame:
    """Correlate each personality trait with participants' mean share of speaking time."""
    # Decimal summation makes the mean independent of row order, so equal shares stay equal.
    share = "CAST(speech_ms / (speech_ms + partner_speech_ms) AS decimal(25, 24))"
    mean_shares = (
        speech.dyad_members(speech.speech_blocks(vad))
        .groupBy(extract_person_key("file_id").alias("person_key"))
        .agg(expr(f"double(avg({share})) AS share"))
    )
    all_traits = vad.sparkSession.sql(
        "SELECT explode(:traits) AS trait", {"traits": list(TRAITS)}
    )
    return (
        trait_scores(participants)
        .join(mean_shares, "person_key")
        .unionByName(all_traits, allowMissingColumns=True)
        .groupBy("trait")
        .agg(
            expr("count(person_key) AS persons"),
            pearson("share", "score").alias("pearson_r"),
        )
    )
