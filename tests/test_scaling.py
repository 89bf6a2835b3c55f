"""Tests for large-data code paths and the query plan properties that keep them efficient."""

from __future__ import annotations

import random
import re
import uuid
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from duologue.common import joins, ordering
from duologue.common.graphs import connected_components
from duologue.common.workspace import materialize_as_table
from duologue.functions import registry
from duologue.operators import (
    acquaintance,
    bundles,
    catalog,
    prompt_fit,
    requests,
    stereo,
    takes,
)
from duologue.plans import frames
from duologue.plans.stereo import preprocess_pairs
from duologue.queries.equivalents import load_sql
from duologue.queries.inputs import read_entries
from duologue.queries.lookup import all_queries
from duologue.sources.metadata import make_request
from duologue.sources.stores import list_file_tree
from duologue.sources.tables import read_table
from tests.support import brute_force
from tests.support.awkward import edge_case_tables
from tests.support.builders import (
    make_catalog_rows,
    make_noise,
    make_sidecar,
    make_store_rows,
    wav,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.corpus import (
    Corpus,
    make_dataframe,
    read_tree,
    write_tables,
    write_tree,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> Corpus:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, edge_case_tables())
    return Corpus(data_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)


def test_skewed_group_is_numbered_across_tasks(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'a', string(id % 50)) AS key", "id"
    )
    blocks_df = ordering.sort_into_blocks(df, ["key", "id"]).where("key = 'a'")
    assert blocks_df.select("_block").distinct().count() >= 3
    numbered_df = ordering.add_row_numbers(df, ["key"], [desc("id")], "position")
    expected_expr = "row_number() OVER (PARTITION BY key ORDER BY id DESC) - 1"
    assert collect_sorted_tuples(
        numbered_df, "id", "position"
    ) == collect_sorted_tuples(df.selectExpr("id", expected_expr), "*")


def test_running_aggregates_carry_across_blocks(spark):
    values = [random.Random(n).randrange(n + 1) for n in range(60)]
    df = spark.createDataFrame(
        [("a", n // 7 * 5, n, value) for n, value in enumerate(values)],
        ["key", "block", "n", "value"],
    )
    value = col("value")
    result_df = ordering.add_running_aggregates(
        df, ["key"], "block", ["n"], {"sum": value}, {"top": value}
    )
    expected = zip(
        range(60), [0, *accumulate(values)], [None, *accumulate(values, max)]
    )
    assert collect_sorted_tuples(result_df, "n", "sum", "top") == list(expected)


def test_large_request_is_ranked_by_page(spark, monkeypatch, plan_of):
    monkeypatch.setattr(requests, "_PAGE_KEYS", 7)
    keys = [f"V00_S{n:04d}_I1" for n in reversed(range(90))]
    catalog_keys = keys[::2]
    file_ids = [
        f"{key}_P{participant}" for key in catalog_keys for participant in (1, 2)
    ]
    entries_df = catalog.entries(
        make_dataframe(spark, "filelist", make_catalog_rows(*file_ids))
    )
    request_df = make_request(spark, "interaction", key_list=keys, max_groups=40)
    pairs_df = requests.requested_pairs(request_df, entries_df)
    assert re.search(
        r"windowspecdefinition\(request_id#\w+, key_page#", plan_of(pairs_df)
    )
    assert collect_sorted_tuples(pairs_df, "pair_pos", "interaction_key") == list(
        enumerate(catalog_keys[:40])
    )


def test_channel_map_is_single_file_regardless_of_partition_count(
    spark, tmp_path, as_if_large
):
    column_exprs = [f"string(id) AS {column}" for column in stereo.CHANNEL_MAP_COLUMNS]
    for row_count in (1_000_003, 2):
        results_df = spark.range(row_count).selectExpr(
            "'a/' AS corpus", "NULL AS problem", *column_exprs
        )
        stereo.write_channel_maps(
            results_df, spark.sql("SELECT 'b/' AS corpus"), tmp_path
        )
        files = read_tree(tmp_path)
        assert {
            path: re.findall(r"\n(\d+)", text.decode()) for path, text in files.items()
        } == {
            "a/channel_map.csv": sorted(map(str, range(row_count))),
            "b/channel_map.csv": [],
        }


@pytest.mark.parametrize("sparse", [False, True])
def test_skewed_group_is_joined_across_partitions(spark, as_if_large, sparse):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 1000) AS key")
    groups_df = df.where("key IS NULL OR key < 100").groupBy("key").count()
    joined_df = joins.join_skewed_groups(df, groups_df, ["key"], "count", "id", sparse)
    expected_expr = "CASE WHEN key IS NULL THEN 3000 WHEN key < 100 THEN 6 END"
    assert collect_sorted_tuples(joined_df, "*") == collect_sorted_tuples(
        df.selectExpr("*", expected_expr), "*"
    )
    partitions = {
        partition
        for key, partition in collect_sorted_tuples(
            joined_df, "key", spark_partition_id()
        )
        if key is None
    }
    assert len(partitions) > 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, configure):
    configure({joins.FILTER_SETTING: 1000})
    filtered_df = joins.apply_bloom_filter(
        spark.range(108_000), spark.range(8000), ["id"]
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 8000)", "count_if(id >= 8000)"
    ).first()
    assert matches == 8000 and 0 < false_positives < 4500


def test_connected_components_merges_long_chains_across_tasks(spark):
    edges_df = (
        spark.range(900)
        .where("id % 300 != 299")
        .selectExpr("string(id) a", "string(id + 1) b")
    )
    components = connected_components(edges_df, links_per_task=60).groupBy("root")
    ranges_df = components.agg(
        expr("min(int(node)) AS low"), expr("max(int(node)) AS high"), count("*")
    )
    assert collect_sorted_tuples(ranges_df.drop("root"), "*") == [
        (0, 299, 300),
        (300, 599, 300),
        (600, 899, 300),
    ]


def test_large_session_is_truncated_to_each_request_limit(spark):
    file_ids = [f"V1_S1_I{n}_P1" for n in range(700)]
    entries_df = catalog.entries(
        make_dataframe(spark, "filelist", make_catalog_rows(*file_ids))
    )
    limits = [0, 3, 256, 257, 9000]
    defaults = {"kind": "session", "key_list": ["V1_S1"]}
    request_rows = [
        defaults | {"request_id": limit, "files_per_session": limit} for limit in limits
    ]
    groups_df = requests.session_groups(
        make_dataframe(spark, "fetch_requests", request_rows), entries_df
    )
    assert collect_sorted_tuples(groups_df, "request_id", "file_ids") == [
        (n, file_ids[: n or None]) for n in limits
    ]


def test_counts_partners_in_large_interaction_without_enumerating_pairs(spark):
    file_ids = [f"V1_S1_I1_P{n}" for n in range(60_000)]
    rows = make_catalog_rows(
        *file_ids, "V1_S2_I1_P0", "V1_S2_I1_P1", "V1_S2_I1_Pguest", "V2_S1_I1_P0"
    )
    participants_df = acquaintance.participant_components(
        catalog.entries(make_dataframe(spark, "filelist", rows))
    )
    assert collect_sorted_tuples(
        participants_df.groupBy("partners", "component_size").count(), "*"
    ) == [
        (0, 1, 1),
        (2, 60_001, 1),
        (59_999, 60_001, 59_998),
        (60_000, 60_001, 2),
    ]


def test_counts_partners_in_overlapping_large_interactions_without_enumerating_pairs(
    spark,
):
    memberships = [
        *((1, n) for n in range(60_001)),
        *((2, n) for n in range(1, 60_003)),
    ]
    rows = make_catalog_rows(
        *(
            f"V1_S1_I{interaction}_P{participant}"
            for interaction, participant in memberships
        )
    )
    participants_df = acquaintance.participant_components(
        catalog.entries(make_dataframe(spark, "filelist", rows))
    )
    counts = collect_sorted_tuples(participants_df.groupBy("partners").count(), "*")
    assert counts == [(60_000, 1), (60_001, 2), (60_002, 60_000)]


def test_partner_counts_are_exact_when_large_and_small_interactions_overlap(spark):
    rng = random.Random(0)
    interactions = [
        rng.sample(range(150), size) for size in [1, 2, 3, 16, 17, 30, 45] * 3
    ]
    rows = make_catalog_rows(
        *(f"V1_S1_I{n}_P{p}" for n, members in enumerate(interactions) for p in members)
    )
    participants_df = acquaintance.participant_components(
        catalog.entries(make_dataframe(spark, "filelist", rows))
    )
    adjacency = {
        p: set().union(*(members for members in interactions if p in members))
        for p in set().union(*interactions)
    }
    expected = {
        f"V1_P{participant}": len(neighbors) - 1
        for participant, neighbors in adjacency.items()
    }
    assert (
        dict(collect_sorted_tuples(participants_df, "person_key", "partners"))
        == expected
    )


@pytest.mark.parametrize(
    "name",
    ["dialogue_turns", "transcript_timing_audit", "turn_transitions", "session_groups"],
)
def test_queries_match_sql_without_broadcasts(spark, awkward, as_if_large, name):
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, awkward.folder)), awkward.sql(load_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    ["ingest_recordings", "ingest_shards", "preprocess_pairs", "talk_dominance_scores"],
)
def test_queries_match_brute_force_without_broadcasts(
    spark, awkward, as_if_large, name
):
    expected = list(getattr(brute_force, name)(awkward))
    assert_same_rows(collect_dicts(QUERIES[name](spark, awkward.folder)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_interactions",
        "object_manifest",
        "request_dry_run",
        "sample_pairs",
        "shard_plan",
        "speaker_profiles",
        "tracking_gaps",
    ],
)
def test_relational_queries_run_in_jvm_and_use_equi_joins(
    spark, awkward, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward.folder))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_segment_scan_uses_udf_only_for_oversized_lines_and_avoids_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(QUERIES["segment_scan"](spark, awkward.folder))
    (udf_argument,) = re.findall(r"Arguments: \[parse_again\((.{24})", plan)
    assert udf_argument.startswith("CASE WHEN (octet_length(")
    assert (
        not re.search("MapIn|Pandas|Exchange", plan) and plan.count("ReadSchema") == 1
    )


@pytest.mark.parametrize(
    "name",
    ["classify_objects", "feature_availability", "modality_status", "pending_shards"],
)
def test_listings_never_read_content(spark, awkward, plan_of, name):
    assert "content" not in plan_of(QUERIES[name](spark, awkward.folder))


@pytest.mark.parametrize(
    "name",
    [
        "load_bundles",
        "local_repair_plan",
        "speaker_bleed",
        "stereo_levels",
        "vendor_quality",
    ],
)
def test_files_are_decoded_before_any_shuffle(
    spark, awkward, plan_of, as_if_large, name
):
    shuffles = _get_shuffled_columns(plan_of(QUERIES[name](spark, awkward.folder)))
    assert shuffles and not any(
        re.search("content#|body#", columns) for columns in shuffles
    )


def test_ingest_shuffles_content_once_for_table_source_and_never_for_path_source(
    spark, awkward, plan_of, as_if_large
):
    selection = bundles.select(read_entries(spark, awkward.folder))
    store_df = read_table(spark, awkward.folder, "remote_objects")
    for source, expected_shuffles in ((store_df, 1), (awkward.folder, 0)):
        plan = plan_of(bundles.get_requested_bodies(selection, source))
        assert (
            sum("body#" in columns for columns in _get_shuffled_columns(plan))
            == expected_shuffles
        )


def test_large_selection_filters_unselected_recordings_before_shuffle(
    spark, as_if_large, plan_of
):
    file_ids = [f"V1_S1_I{n}_P1" for n in range(2000)]
    store_df = make_dataframe(
        spark,
        "remote_objects",
        make_store_rows({f"a/b/audio/{n}.wav": b"sound" for n in file_ids}),
    )
    selected_df = spark.createDataFrame(
        [(f"a/b/{n}", 1) for n in file_ids[:50]], ["recording", "wanted"]
    )
    filtered_df = bundles.filter_at_scan(store_df, selected_df)
    assert not any(
        "body#" in columns for columns in _get_shuffled_columns(plan_of(filtered_df))
    )
    filtered_keys = set(collect_sorted_tuples(filtered_df, "recording"))
    assert (
        filtered_keys >= set(collect_sorted_tuples(selected_df, "recording"))
        and len(filtered_keys) <= 55
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, -1])
def test_scan_matches_only_requested_feature_groups(
    spark, tmp_path, configure, plan_of, broadcast_bytes
):
    configure({"spark.duologue.broadcastBytes": broadcast_bytes})
    templates = [
        "audio/{}.wav",
        "video/{}.mp4",
        "metadata/vad/{}.jsonl",
        "smplh/body_pose/{}.npy",
    ]
    files = {
        f"a/b/{template.format('V1_S1_I1_P1')}": template.split("/")[0].encode()
        for template in templates
    }
    rows = make_store_rows(files | {None: b"", "": b""}) + make_store_rows(
        {"a/b/audio/V1_S1_I1_P1.wav": None}
    )
    write_tables(tmp_path, {"remote_objects": rows})
    store_df = read_table(spark, tmp_path, "remote_objects")

    def scan(*masks: int | None):
        selected_rows = [("a/b/V1_S1_I1_P1", mask) for mask in masks]
        recordings_df = spark.createDataFrame(
            selected_rows, "recording string, wanted bigint"
        )
        return bundles.filter_at_scan(store_df, recordings_df)

    speech_df = scan(
        registry.build_object_mask("audio"),
        registry.build_object_mask("metadata"),
        None,
    )
    bodies_df = speech_df.selectExpr("ifnull(string(body), '') AS body")
    assert collect_sorted_tuples(bodies_df, "body") == [
        ("",),
        ("audio",),
        ("metadata",),
    ]
    assert "jsonl" in plan_of(speech_df) and not re.search(
        "npy|mp4", plan_of(speech_df)
    )
    assert scan().isEmpty() and scan(0, None).isEmpty()


def test_mixing_shuffles_audio_once(spark, awkward, plan_of, as_if_large, tmp_path):
    store_df = read_table(spark, awkward.folder, "local_files").selectExpr(
        "*", "left(path, 0) corpus"
    )
    pairs_df = takes.with_segments(
        takes.count_takes(store_df, ["corpus"]), takes.read_sidecars(store_df)
    )
    plan = plan_of(stereo.mix_pairs(materialize_as_table(pairs_df), store_df, tmp_path))
    assert (
        sum(
            bool(re.search("content#|body#", columns))
            for columns in _get_shuffled_columns(plan)
        )
        == 1
    )


@pytest.mark.parametrize("packed", [True, False])
def test_parses_sidecars_only_for_paired_recordings(spark, tmp_path, watch, packed):
    audio = wav(make_noise(480))
    sidecar = make_sidecar((0, 1), (2, 3))
    paired_sidecars = {
        "V1_S1_I1_P1.json": sidecar,
        "a.b/V1_S1_I2_P1.x.json": sidecar,
        "V1_S1_I2_P2.json": sidecar,
        # Synthetic edge case: a sidecar with null or empty content.
        "V1_S1_I3_P1.json": None if packed else b"",
    }
    stems = [
        "V1_S1_I1_P1",
        "V1_S1_I1_P2",
        "a.b/V1_S1_I2_P1.x",
        "V1_S1_I2_P2",
        "V1_S1_I3_P1",
    ]
    stems += [
        "V1_S1_I3_P2",
        "V1_S1_I4_P1",
        "V1_S1_I5_P1",
        "V1_S1_I5_P2",
        "copy/V1_S1_I5_P2",
    ]
    unpaired_sidecars = {f"V1_S1_I{n}_P1.json": sidecar for n in range(4, 200)}
    files = (
        paired_sidecars | unpaired_sidecars | {f"{stem}.wav": audio for stem in stems}
    )
    if packed:
        rows = make_store_rows(files) + make_store_rows(
            {"V1_S1_I1_P1.json": sidecar, None: sidecar}
        )
        store_df = make_dataframe(spark, "local_files", rows)
    else:
        store_df = list_file_tree(spark, write_tree(tmp_path / "bundles", files))

    parsed_dfs = watch(takes, "parse_sidecars")
    results_df = preprocess_pairs(store_df, tmp_path / "stereo", tmp_path / "reports")
    written_df = results_df.where("problem IS NULL")
    assert collect_sorted_tuples(
        written_df, "interaction_key", "segments_0", "segments_1"
    ) == [
        ("V1_S1_I1", 2, 0),
        ("V1_S1_I2", 2, 2),
    ]
    failed_df = results_df.where("problem IS NOT NULL")
    assert collect_sorted_tuples(failed_df, "interaction_key", "problem") == [
        ("V1_S1_I3", "bad sidecar")
    ]
    assert {path for (path,) in collect_sorted_tuples(parsed_dfs[0], "path")} == set(
        paired_sidecars
    )


def test_large_file_listing_is_not_broadcast(spark, tmp_path, plan_of, configure):
    files = {uuid.UUID(int=n**16).hex: b"" for n in range(200)}
    listing_df = list_file_tree(spark, write_tree(tmp_path, files))
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    assert "Broadcast" not in plan_of(
        spark.range(10**9).join(listing_df, expr("id = size_bytes"))
    )


def test_deduplication_and_sampling_apply_limits_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(QUERIES["sample_recordings"](spark, awkward.folder))
    assert "row_number(), 1, Partial" in plan and "row_number(), 100, Partial" in plan


def test_key_skewed_on_both_sides_is_joined_across_partitions(spark, as_if_large):
    left_df = spark.range(700).selectExpr("IF(id < 600, 0, id) AS key", "id AS a")
    right_df = spark.range(300, 650).selectExpr("IF(id < 600, 0, id) AS key", "id AS b")
    joined_df = joins.tiled_join(left_df, right_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT a, b)",
        "count(DISTINCT task) FILTER (WHERE key = 0) > 4",
    )
    assert joined_df.selectExpr(*agg_exprs).first() == (
        600 * 300 + 50,
        600 * 300 + 50,
        True,
    )


def test_large_session_scores_only_prompts_with_shared_words(spark, watch):
    base_df = spark.range(1200).selectExpr(
        "string(id) AS n", "'word' || IF(id = 5, 6, id) AS text"
    )
    transcripts_df = base_df.selectExpr(
        "'V1_S1_I' || n || '_P1' AS file_id", "'the ' || text AS text"
    )
    prompts_df = base_df.selectExpr(
        "n AS prompt_hash", "'The word' || n AS prompt_text"
    )
    entries_df = base_df.selectExpr("'V1_S1' AS session_key", "n AS interaction_id")
    scored_dfs = watch(prompt_fit, "materialize")
    flagged_df = prompt_fit.audit_prompts(transcripts_df, prompts_df, entries_df).where(
        "suspect"
    )
    assert collect_sorted_tuples(flagged_df, "interaction_key", "best_prompt") == [
        ("V1_S1_I5", "6")
    ]
    assert [df.count() for df in scored_dfs] == [1201]


def test_frame_alignment_shuffles_audio_once_and_never_full_archives(
    spark, awkward, plan_of, as_if_large, tmp_path
):
    store_df = read_table(spark, awkward.folder, "local_files").withColumn(
        "corpus", lit("")
    )
    pairs_df = takes.with_segments(
        takes.count_takes(store_df, ["corpus"]), takes.read_sidecars(store_df)
    )
    pairs_df = materialize_as_table(takes.with_speech_spans(pairs_df))
    shuffles = _get_shuffled_columns(
        plan_of(frames.write_frames(pairs_df, store_df, tmp_path))
    )
    assert sum(bool(re.search("content#|body#", columns)) for columns in shuffles) == 1
