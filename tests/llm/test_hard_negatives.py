"""Test hard-negative mining against brute-force scoring. The vectors are synthetic."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from duologue.llm import hard_negatives
from duologue.llm.hard_negatives import mine_hard_negatives, quantize
from duologue.llm.shared_lists import Cluster, Vectors, find_clusters, unit
from tests.llm.support import (
    make_df,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, label bigint, vector array<bigint>"


def _reference_triplets(
    rows, anchor_step: int, positives: int = 5, negatives: int = 10
):
    anchors = {
        key: rest for key, *rest in sorted(rows, reverse=True) if key % anchor_step == 0
    }
    for anchor, (anchor_label, vector) in anchors.items():
        scored = [
            (-sum(map(mul, vector, other)), key, label) for key, label, other in rows
        ]
        ranked = [
            (key, label, -score)
            for score, key, label in sorted(scored)
            if key != anchor
        ]
        for positive, _, pos_score in [row for row in ranked if row[1] == anchor_label][
            :positives
        ]:
            in_band = [
                r
                for r in ranked
                if r[1] != anchor_label
                and 30 * pos_score <= 100 * r[2] <= 90 * pos_score
            ]
            for rank, (negative, _, score) in enumerate(in_band[:negatives], 1):
                yield anchor, positive, rank, negative, pos_score, score


def _mine_triplets(spark, data, anchor_step: int, **options):
    data = with_conflicting_columns(make_df(spark, data, VECTOR_SCHEMA))
    return collect_sorted_tuples(
        mine_hard_negatives(data, expr(f"vec_id % {anchor_step} = 0"), **options), "*"
    )


def _make_clustered_vectors(size: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    rng = np.random.default_rng(seed)
    return np.rint(
        50 * centroids[rng.integers(12, size=size)] + rng.normal(0, 4, (size, 16))
    )


def test_embedding_triplets_match_brute_force(spark):
    embeddings = spark.read.parquet(f"{table_folder()}/embeddings.parquet")
    vectors = embeddings.withColumn("vector", quantize(col("embedding")))
    rows = [
        (row["vec_id"], row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_table_rows("embeddings")
    ]
    triplets = collect_sorted_tuples(
        mine_hard_negatives(vectors, expr("vec_id % 20 = 0")), "*"
    )
    assert (
        triplets == sorted(_reference_triplets(rows, 20)) and len(triplets) == 25 * 50
    )


def test_handles_ties_and_skew_across_many_partitions(spark, as_if_large, monkeypatch):
    sizes = {"_PANEL_SIZE": 64 * 40, "_SHORTEST_LANE": 1, "_LONGEST_LANE": 900}
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 4)).tolist()
    rows = [
        (n - 300, n % 4 % 3, [2, 1, 0, 1] if n % 3 else v)
        for n, v in enumerate(vectors)
    ]
    assert _mine_triplets(spark, rows, 7) == sorted(_reference_triplets(rows, 7))


def test_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, 0, [3, 4]),
        (0, 1, [9, 9]),
        (1, 0, [3, 4, 5]),
        (1, 0, [3, 4, 5]),
        (2, 1, [3]),
        (3, 1, [1, 3]),
        (4, 0, [-5, -5]),
        (10, 0, []),
        (20, 7, [1, 1]),
        (30, 2, [2**30 + 1, 1]),
        (31, 2, [2**30 + 3, 1]),
        (2**63 - 1, 3, [2**29 + 1, 2]),
    ]
    invalid_rows = [
        (None, 0, [3, 4]),
        (5, None, [3]),
        (6, 1, None),
        (7, 1, [3, None]),
        (8, 0, [2**31]),
    ]
    triplets = _mine_triplets(
        spark, valid_rows + invalid_rows, 10, positives=4, negatives=2
    )
    assert triplets == sorted(_reference_triplets(valid_rows, 10, 4, 2))
    assert {row[0] for row in triplets} == {0, 10, 30}


def test_only_finite_components_are_quantized(spark):
    vectors = [
        [0.5, -0.001],
        [],
        [math.nan],
        [math.inf, 1.0],
        [1.0, None],
        None,
        [1e30],
    ]
    df = make_df(spark, list(enumerate(vectors)), "id bigint, embedding array<double>")
    actual = collect_sorted_tuples(
        df.withColumn("vector", quantize(col("embedding"))), "id", "vector"
    )
    assert [vector for _, vector in actual] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(1, 0, [1])], [(0, 0, [1])]])
def test_missing_anchor_or_positive_returns_no_rows(spark, rows):
    assert _mine_triplets(spark, rows, 10) == []


def test_tight_clusters_terminate_search_early_with_full_recall():
    def make_table(values: np.ndarray, first_id: int) -> pa.Table:
        columns = {"vec_id": first_id + np.arange(len(values)), "vector": list(values)}
        bands = [[{"low": -(10**9), "high": 10**9}]] * len(values)
        return pa.table(columns | {"label": np.zeros(len(values), int), "bands": bands})

    anchors = _make_clustered_vectors(600, 1)
    candidates = _make_clustered_vectors(20_000, 2)
    clusters = find_clusters(unit(anchors), 20)
    n_dot_products = 0
    blocks = [
        Vectors.of(make_table(candidates, 0)[start : start + 5000], 16)
        for start in range(0, 20_000, 5000)
    ]
    for members in (
        anchors[clusters == cluster_id] for cluster_id in np.unique(clusters)
    ):
        cluster = Cluster(make_table(members, -1000), 16, 5, same_label=True)
        n_dot_products += sum(map(cluster.walk, blocks))
        top_ids = np.argsort(-members @ candidates.T, axis=1, kind="stable")[:, :5]
        assert cluster.found()["vec_id"].to_pylist() == top_ids.ravel().tolist()
    assert n_dot_products < 0.3 * len(anchors) * len(candidates)
