"""Tests for querying, sampling and exporting a catalog, and building a cohort from its metadata."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from duologue.operators import catalog, cohorts, interactions, requests, sampling
from duologue.plans import cohort
from duologue.sources.metadata import make_request, read_metadata_csv
from tests.support.builders import make_catalog_rows
from tests.support.compare import read_report, collect_sorted_tuples
from tests.support.corpus import make_dataframe, write_tree

FIRST = "V00_S0809_I00000582_P0947"
SECOND = "V00_S0809_I00000582_P0948"
ALONE = "V01_S0223_I00000127_P1505"
OTHER = "V03_S0456_I00000789_P2001"
CATALOG_LINES = (
    {"file_id": SECOND, "archive_idx": 5},
    {"file_id": FIRST, "archive_idx": 6},
    {"file_id": ALONE, "archive_idx": 3},
    {"file_id": OTHER, "label": "naturalistic", "split": "train", "batch_idx": 1},
)


@pytest.fixture(scope="module")
def entries(spark):
    return catalog.entries(
        make_dataframe(spark, "filelist", make_catalog_rows(*CATALOG_LINES))
    )


def test_scope_filters_by_label_split_and_vendor(entries):
    assert catalog.filter_by_scope(entries).count() == 4
    assert (
        catalog.filter_by_scope(entries, vendors=catalog.PREFERRED_VENDORS).count() == 3
    )
    assert collect_sorted_tuples(
        catalog.filter_by_scope(entries, "naturalistic", "train"), "file_id"
    ) == [(OTHER,)]
    assert catalog.filter_by_scope(entries, "unheard of").count() == 0


def test_available_keys_can_be_filtered_and_limited(entries):
    keys_df = catalog.available_keys(
        catalog.filter_by_scope(entries, split="dev"), ["file"], limit=2
    )
    assert collect_sorted_tuples(keys_df, "key_pos", "key_text") == [
        (0, FIRST),
        (1, SECOND),
    ]
    with pytest.raises(ValueError, match="Unknown key type"):
        catalog.available_keys(entries, ["participant"])


def test_describe_interactions_preserves_catalog_order(entries):
    summary_df = catalog.describe_interactions(entries).filter(
        "session_key = 'V00_S0809'"
    )
    assert collect_sorted_tuples(summary_df, "participants", "archive_idx") == [
        (["0948", "0947"], 5)
    ]


def test_keys_match_exactly_and_duplicate_keys_do_not_form_pairs(spark, entries):
    session_request = make_request(
        spark, "session", key_list=["V00_S08", "V01_S0223", "V00_S0809"]
    )
    resolved_df = requests.resolve_keys(session_request, entries)
    assert collect_sorted_tuples(resolved_df, "result_pos", "file_id") == [
        (0, ALONE),
        (1, SECOND),
        (2, FIRST),
    ]
    interaction_request = make_request(
        spark, "interaction", key_list=[ALONE[:-6], ALONE[:-6], FIRST[:-6]]
    )
    pairs_df = requests.requested_pairs(interaction_request, entries)
    assert collect_sorted_tuples(
        pairs_df, "pair_pos", "first_file_id", "second_file_id"
    ) == [(0, SECOND, FIRST)]


@pytest.fixture(scope="module")
def many_entries(spark):
    ids = (
        f"V{n % 10:02d}_S{n // 200:04d}_I{n // 20 % 10}_P{n // 10 % 2}"
        for n in range(20_000)
    )
    return catalog.entries(make_dataframe(spark, "filelist", make_catalog_rows(*ids)))


def test_sampling_is_deterministic_per_seed(many_entries):
    def collect_sample(entries, size, seed):
        return collect_sorted_tuples(
            sampling.sample_recordings(entries, size, seed), "draw", "file_id"
        )

    sample = collect_sample(many_entries, 100, 1)
    assert (
        collect_sample(
            many_entries.repartition(7).sortWithinPartitions(rand(0)), 100, 1
        )
        == sample
    )
    assert collect_sample(many_entries, 1500, 1)[:100] == sample
    assert (
        len(
            {row[1] for row in sample}
            & {row[1] for row in collect_sample(many_entries, 100, 2)}
        )
        < 6
    )


def test_sampling_is_uniform(many_entries):
    ids = collect_sorted_tuples(
        sampling.sample_recordings(many_entries, 1000), "file_id"
    )
    vendor_counts = Counter(file_id[:3] for (file_id,) in ids)
    chi_squared_limit = 27.9
    assert len(set(ids)) == 1000 and len(vendor_counts) == 10
    assert (
        sum((count - 100) ** 2 / 100 for count in vendor_counts.values())
        < chi_squared_limit
    )


def test_sample_sessions_returns_all_files_without_limit(many_entries):
    sessions_df = sampling.sample_sessions(many_entries, 3, files_per_session=None)
    assert [len(row.file_ids) for row in sessions_df.collect()] == [20, 20, 20]


def _make_metadata_files(extra_column: str) -> dict[str, bytes]:
    score_columns = ",".join(f"{trait}_raw" for trait in cohorts.TRAITS)
    files = {
        "filelist": [
            "file_id,label",
            f"{ALONE},NA",
            f"{SECOND},naturalistic",
            f"{FIRST},",
        ],
        "interactions": [
            f"prompt_hash,interaction_type,{extra_column}",
            '00000582,ipc_conversation," a\n""b"""',
        ],
        "relationships": [
            "vendor_id,session_id,relationship,relationship_detail",
            "V00,0809,familiar,friends",
        ],
        "participants": [
            f"vendor_id,participant_id,{score_columns},age",
            "00,0947,1,2,3,4,5,030",
            "00,0948,1,1,1,1,1,",
        ],
    }
    return {f"{name}.csv": "\n".join(lines).encode() for name, lines in files.items()}


def test_metadata_exports_to_table_report_and_session_list(spark, tmp_path):
    metadata = read_metadata_csv(
        spark, write_tree(tmp_path / "in", _make_metadata_files("prompt v1.2"))
    )
    cohort.export_interactions(metadata, tmp_path / "table")
    paired_row, unpaired_row = read_report(tmp_path / "table")
    assert (paired_row["session_id"], paired_row["participant_ids"]) == (
        "0809",
        "0947|0948",
    )
    assert (paired_row["prompt v1.2"], paired_row["participant_1_age"]) == (
        ' a\n"b"',
        "030",
    )
    assert (unpaired_row["label"], unpaired_row["participant_2_id"]) == ("", "")

    cohort_df = cohort.read_cohort(spark, tmp_path / "table")
    cohort.write_report(cohort_df, tmp_path / "report.json")
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "naturalisticSamples_RelTotal": "50.00%",
        "relationship_detail_counts": {"friends": 1},
        "personalitySamples_RelNaturalistic": "100.00%",
        "personalitySamples_RelTotal": "50.00%",
    }
    empty_cohort_df = cohort.read_cohort(spark, tmp_path / "table", "label = 'none'")
    for df, include_all, expected_sessions in [
        (cohort_df, False, ["V00_S0809"]),
        (cohort_df, True, ["V00_S0809", "V01_S0223"]),
        (empty_cohort_df, False, []),
    ]:
        cohort.write_session_list(df, tmp_path / "sessions.json", include_all)
        assert json.loads((tmp_path / "sessions.json").read_text()) == expected_sessions


def test_duplicate_column_across_metadata_files_is_rejected(spark, tmp_path):
    metadata = read_metadata_csv(
        spark, write_tree(tmp_path, _make_metadata_files("relationship"))
    )
    with pytest.raises(ValueError, match="the columns relationship"):
        interactions.build_interaction_table(metadata)
