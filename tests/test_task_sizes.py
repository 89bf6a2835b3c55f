"""Task count scales with row count, and results are unchanged, even with few shuffle partitions."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import spark_partition_id

from duologue.common.workspace import materialize, materialize_with_partitioning
from duologue.models import face_codebook, speech_timing
from duologue.operators import catalog, speech, turns
from tests.support.builders import make_catalog_rows
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.corpus import make_dataframe

ROWS_PER_TASK = 200
SESSIONS = range(4)
IDS = [f"V1_S{session}_I1_P{session}x{side}" for session in SESSIONS for side in (0, 1)]


@pytest.fixture(scope="module")
def vad(spark):
    """VAD segments for four synthetic conversations, each spanning many timeline parts."""
    segments = [
        {
            "file_id": file_id,
            "pos": pos,
            "start_s": start,
            "end_s": start + 1 + pos * (n + 3) % 83,
        }
        for n, file_id in enumerate(IDS)
        for pos, start in enumerate(range(n % 2 * 40, 30_000, 100))
    ]
    return make_dataframe(spark, "vad_segments", segments)


@pytest.fixture(scope="module")
def entries(spark):
    rows = ({"file_id": i, "split": "dev" if i < "V1_S2" else "train"} for i in IDS)
    return catalog.entries(make_dataframe(spark, "filelist", make_catalog_rows(*rows)))


@pytest.fixture
def in_small_tasks(configure):
    """Provide a helper that builds a DataFrame before and after lowering rowsPerTask.

    The helper asserts that both builds produce the same rows and returns the second.
    """

    def build_and_compare(build_df):
        baseline_rows = collect_dicts(build_df())
        configure(
            {
                "spark.duologue.rowsPerTask": ROWS_PER_TASK,
                "spark.duologue.broadcastBytes": -1,
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.shuffle.partitions": 1,
            }
        )
        result = build_df()
        assert baseline_rows
        assert_same_rows(collect_dicts(result), baseline_rows)
        return result

    return build_and_compare


def _is_evenly_partitioned(df) -> bool:
    sizes = collect_sorted_tuples(df.groupBy(spark_partition_id()).count(), "count")
    return len(sizes) >= 4 and max(sizes) <= (2 * ROWS_PER_TASK,)


def _get_min_sweep_task_count(df) -> int:
    """Return the smallest partition count among the plan's shuffles on (interaction_key, part)."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    shuffle_pattern = r"hashpartitioning\(interaction_key#\w+, part#\w+, (\d+)\)"
    return min(map(int, re.findall(shuffle_pattern, plan.getvalue())))


def _get_shuffled_columns(df) -> set[str]:
    """Return the input column names of all shuffles in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.select("*").explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_timeline_partition_size_is_bounded(vad, in_small_tasks):
    assert _is_evenly_partitioned(
        in_small_tasks(lambda: turns.build_floor_timeline(speech.speech_blocks(vad)))
    )
    assert _is_evenly_partitioned(speech.speech_blocks(vad))


def test_turn_shift_prediction_partition_size_is_bounded(vad, entries, in_small_tasks):
    timeline = turns.build_floor_timeline(speech.speech_blocks(vad))
    assert _is_evenly_partitioned(
        in_small_tasks(lambda: speech_timing.predict_turn_shifts(timeline, entries))
    )


def test_ended_together_flag_propagates_across_timeline_parts(spark):
    spans = [
        (0, 0, 10),
        (1, 8, 10),
        (1, 700, 710),
        (0, 705, 709),
        (0, 720, 730),
        (1, 720, 730),
    ]
    segments = [
        {"file_id": IDS[side], "pos": pos, "start_s": start, "end_s": end}
        for pos, (side, start, end) in enumerate([*spans, (0, 740, 750)])
    ]
    timeline = turns.build_floor_timeline(
        speech.speech_blocks(make_dataframe(spark, "vad_segments", segments))
    )
    floor_ends = collect_sorted_tuples(
        timeline.filter("end_ms > floor_end_ms"), "floor_end_ms", "ended_together"
    )
    assert floor_ends == [(10_000, True), (710_000, False), (730_000, True)]


def test_transition_partition_size_is_bounded(vad, in_small_tasks):
    timeline = turns.build_floor_timeline(speech.speech_blocks(vad))
    assert _is_evenly_partitioned(
        in_small_tasks(lambda: turns.find_transitions(timeline))
    )


def test_timeline_and_transitions_shuffle_only_summary_columns(vad, in_small_tasks):
    timeline = in_small_tasks(
        lambda: turns.build_floor_timeline(speech.speech_blocks(vad))
    )
    partition_keys = {"interaction_key", "part"}
    assert _get_shuffled_columns(timeline) == partition_keys | {
        "reach",
        "end_0",
        "end_1",
    }
    assert _get_shuffled_columns(turns.find_transitions(timeline)) == partition_keys | {
        "shift_pos"
    }


def test_dyad_join_does_not_shuffle_speech_blocks(vad, in_small_tasks, watch):
    materialized_dfs = watch(turns, "materialize")
    in_small_tasks(lambda: turns.build_floor_timeline(speech.speech_blocks(vad)))
    assert {"pieces", "partner_id"} <= set(materialized_dfs[-1].columns)
    assert "pieces" not in _get_shuffled_columns(materialized_dfs[-1])


def test_transition_partition_size_is_bounded_for_materialized_timeline(
    vad, in_small_tasks
):
    timeline = materialize(
        turns.build_floor_timeline(speech.speech_blocks(vad)).coalesce(1)
    )
    assert _is_evenly_partitioned(
        in_small_tasks(lambda: turns.find_transitions(timeline))
    )


def test_transitions_span_parts_and_ignore_invalid_and_duplicate_segments(
    spark, in_small_tasks
):
    first, second = IDS[:2]
    spans = [
        *((first, 0, 120), (first, 120, 130), (second, 125, 1300), (first, 600, 720)),
        *((first, 1299, 1320), (second, 999_990, 999_999.999)),
        *(
            (None, 1, 2),
            ("", 1, 2),
            (first, None, 2000),
            (second, 2000, 1999),
            (IDS[2], 0, 1),
        ),
        *((f"V1_S9_I1_P{n % 3}", n, n + 1) for n in range(2 * ROWS_PER_TASK)),
    ]
    segments = [
        {"file_id": file_id, "pos": pos, "start_s": start, "end_s": end}
        for pos, (file_id, start, end) in enumerate(spans)
    ]

    def build_transitions(rows: list[dict]):
        blocks = speech.speech_blocks(make_dataframe(spark, "vad_segments", rows))
        return turns.find_transitions(turns.build_floor_timeline(blocks))

    assert build_transitions([]).isEmpty()
    transitions = in_small_tasks(lambda: build_transitions(segments * 2))
    assert collect_sorted_tuples(
        transitions, "shift_pos", "to_file_id", "at_ms", "offset_ms"
    ) == [
        (0, second, 125_000, -5_000),
        (1, first, 1_299_000, -1_000),
        (2, second, 999_990_000, 998_670_000),
    ]


def test_adaptive_execution_is_restored_after_failed_checkpoint(spark):
    with pytest.raises(Exception, match="on purpose"):
        materialize_with_partitioning(
            spark.range(1).selectExpr("raise_error('on purpose')")
        )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_familiarity_aggregation_task_count_scales_with_rows(
    spark, vad, entries, in_small_tasks, watch
):
    labels = ("stranger", "familiar")
    rows = [
        {"vendor_id": "V1", "session_id": str(n), "relationship": labels[n % 2]}
        for n in SESSIONS
    ]

    def build_predictions():
        timeline = turns.build_floor_timeline(speech.speech_blocks(vad))
        return speech_timing.predict_familiarity(
            timeline, entries, make_dataframe(spark, "relationships", rows)
        )

    materialized_dfs = watch(speech_timing, "materialize")
    in_small_tasks(build_predictions)
    assert (
        _get_min_sweep_task_count(materialized_dfs[-1]) >= vad.count() / ROWS_PER_TASK
    )


def test_familiarity_does_not_broadcast_catalog_or_labels(
    spark, vad, entries, configure, watch, capsys
):
    rows = [
        {"vendor_id": "V1", "session_id": str(n), "relationship": "familiar"}
        for n in SESSIONS
    ]
    timeline = turns.build_floor_timeline(speech.speech_blocks(vad))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    materialized_dfs = watch(speech_timing, "materialize")
    held_out = speech_timing.predict_familiarity(
        timeline, entries, make_dataframe(spark, "relationships", rows)
    )
    predictions = collect_sorted_tuples(held_out, "interaction_key", "probability")
    assert predictions == [("V1_S0_I1", 0.75), ("V1_S1_I1", 0.75)]
    materialized_dfs[-1].explain()
    joins = re.findall(
        r"(\w+Join) \[(channel_0_id|session_key)#", capsys.readouterr().out
    )
    assert set(joins) == {
        ("SortMergeJoin", "channel_0_id"),
        ("SortMergeJoin", "session_key"),
    }


def test_codebook_training_partition_size_is_bounded(spark, in_small_tasks):
    rows = [
        {
            "file_id": IDS[0],
            "frame_idx": 50 * n,
            "is_valid": True,
            "fau_values": [n] * 24,
        }
        for n in range(600)
    ]
    faces = make_dataframe(spark, "face_frames", rows * 2)
    frames = in_small_tasks(
        lambda: materialize(face_codebook.select_expression_frames(faces))
    )
    assert frames.count() == len(rows) and _is_evenly_partitioned(frames)
    assert len(face_codebook.fit_codebook(frames, size=2)) == 2


def test_personality_aggregation_task_count_scales_with_rows(
    spark, vad, entries, in_small_tasks, watch
):
    rows = [
        {
            "vendor_id": "1",
            "participant_id": i.split("_P")[1],
            "extraversion_raw": str(1 + n % 4),
        }
        for n, i in enumerate(IDS)
    ]

    def build_predictions():
        timeline = turns.build_floor_timeline(speech.speech_blocks(vad))
        return speech_timing.predict_personality(
            timeline, entries, make_dataframe(spark, "participants", rows)
        )

    materialized_dfs = watch(speech_timing, "materialize")
    in_small_tasks(build_predictions)
    assert (
        _get_min_sweep_task_count(materialized_dfs[-1]) >= vad.count() / ROWS_PER_TASK
    )


def test_floor_stats_task_count_scales_with_rows(vad, in_small_tasks):
    blocks = speech.speech_blocks(vad)
    stats = in_small_tasks(
        lambda: turns.compute_floor_stats(turns.build_floor_timeline(blocks))
    )
    assert _get_min_sweep_task_count(stats) >= vad.count() / ROWS_PER_TASK


def test_segment_deduplication_task_count_scales_with_rows(vad, in_small_tasks, capsys):
    quantiles = in_small_tasks(
        lambda: speech.segment_quantiles(vad.union(vad), accuracy=10**5)
    )
    assert set(collect_sorted_tuples(quantiles, "segments")) == {(vad.count(),)}
    quantiles.select("*").explain()
    shuffle_pattern = r"hashpartitioning\(file_id#.*, (\d+)\), [A-Z_]+"
    _, num_tasks, map_side_plan = re.split(shuffle_pattern, capsys.readouterr().out)
    assert (
        int(num_tasks) >= 2 * vad.count() / ROWS_PER_TASK
        and "Aggregate" not in map_side_plan
    )
