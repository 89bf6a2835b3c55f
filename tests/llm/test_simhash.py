"""Test SimHash fingerprints and connected components against brute force, using synthetic texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from duologue.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    values = np.array(list(fingerprints.values()), np.uint64)
    labels = np.array(list(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return dict(zip(fingerprints, labels.tolist()))


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_near_duplicates_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in read_table_rows()
    }
    components = reference_components(fingerprints)
    result = queries.near_duplicates(spark, table_folder())
    assert collect_sorted_tuples(
        result, "doc_id", "fingerprint", "component_id"
    ) == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_skewed_buckets_preserve_connected_components(spark, as_if_large, distance):
    rng, values = random.Random(distance), []
    # Build groups that share half their bits, sparse enough that most edges have no alternate path.
    for random_mask in (0xFFFFFFFF, 0xFFFFFFFF << 32, 2**64 - 1):
        centre = rng.getrandbits(64)
        values += [centre ^ rng.getrandbits(64) & random_mask for _ in range(600)]
    for _ in range(2500):
        flipped_bits = rng.sample(
            range(64), rng.choice([0, distance - 1, distance, distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    df = make_df(
        spark,
        list(enumerate(map(_to_signed_int64, values))),
        "doc_id bigint, fingerprint bigint",
    )
    clustered = simhash.cluster_fingerprints(df, distance)
    expected = reference_components(dict(enumerate(values)), distance)
    assert dict(collect_sorted_tuples(clustered, "doc_id", "component_id")) == expected


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    edges = simhash.find_spanning_edges(spark.range(2048).toDF("node"), max_distance=3)
    num_pairs = 2048 * (11 + 55 + 165) // 2
    assert 2047 <= edges.count() < num_pairs / 5


def test_tile_with_many_probes_is_split_across_tasks(spark, as_if_large):
    tiled_nodes = spark.range(8000).selectExpr(
        "0L AS host", "0L AS tile", "id < 9 resident", "id node"
    )
    chunks = (
        simhash._split_tiles_into_chunks(tiled_nodes)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    probes, members, partition_ids = zip(*chunks)
    assert sorted(node for nodes in probes for node in nodes) == list(range(8000))
    assert all(sorted(nodes) == list(range(9)) for nodes in members)
    assert max(map(len, probes)) < 128 and len(set(partition_ids)) > 4


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "one"),
        (8, "one\vtwo"),
        (9, "a tie in\xa0two shingles"),
    ]
    result = simhash.fingerprint_texts(
        with_conflicting_columns(make_df(spark, rows)), keep=["text"]
    )
    assert dict(collect_sorted_tuples(result, "*")) == {
        t: _to_signed_int64(reference_fingerprint(t)) for _, t in rows
    }


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark, as_if_large):
    original = generate_text(0, 3000)
    edited = generate_text(0, 3000) + " and a few more words"
    assert (
        0
        < (reference_fingerprint(original) ^ reference_fingerprint(edited)).bit_count()
        <= 3
    )
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*EDGE_CASE_ROWS, (20, edited), (21, original), (22, generate_text(1))],
        )
    )
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and deduped.exceptAll(docs).isEmpty()
    assert [k for (k,) in collect_sorted_tuples(deduped, "doc_id")] == [
        None,
        -6,
        1,
        4,
        5,
        20,
        22,
        2**63 - 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_df(spark, [])).count() == 0
