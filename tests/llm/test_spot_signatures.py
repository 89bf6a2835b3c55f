"""Test spot signatures against a brute-force reference, using synthetic texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, size

from duologue.llm import spot_signatures as spots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    explain_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


def reference_signatures(
    text: str | None, length: int = 2, distance: int = 1
) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = {*spots.ANCHORS, *spots.OTHER_STOPWORDS}
    signatures = set()
    for i, word in enumerate(words):
        if word in spots.ANCHORS:
            content_words = [
                token for token in words[i : i + 60] if token not in stopwords
            ]
            if content_words:
                signatures.add(
                    (word, *content_words[distance - 1 :: distance][:length])
                )
        window = words[max(i - spots.ANCHOR_REACH, 0) : i + spots.ANCHOR_REACH + 1]
        if set(window).isdisjoint(spots.ANCHORS):
            signatures.add(tuple(words[i : i + length]))
    return frozenset(signatures or {tuple(words) or text or ""})


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(spark, capsys, length, distance):
    story = "At a rally to kick off the weeklong campaign, the candidate was in a good mood."
    texts = [
        story,
        f"Home | News | Login\n{story.upper()}",
        story[:40],
        "no anchors here",
        "the",
    ]
    texts += [
        "no anchors there",
        "?!",
        "",
        None,
        generate_text(1),
        generate_text(1)[:600] + generate_text(2)[:300],
    ]
    pairs = list(combinations(texts, 2))
    left, right = (
        spots.extract_signatures(col(name), length, distance) for name in "ab"
    )
    result = make_df(spark, pairs, "a string, b string").select(
        "*",
        spots.jaccard_similarity(left, right, 0.2).alias("near"),
        (spots.fingerprint(left) == spots.fingerprint(right)).alias("equal"),
    )
    similarities = [
        jaccard(*(reference_signatures(t, length, distance) for t in pair))
        for pair in pairs
    ]
    expected = [
        {
            "a": a,
            "b": b,
            "near": similarity if similarity >= 0.2 else 0.0,
            "equal": similarity == 1,
        }
        for (a, b), similarity in zip(pairs, similarities)
    ]
    assert_same_rows(collect_dicts(result), expected)
    assert similarities[0] == 1 and not re.search(
        "Python|Arrow|Pandas", explain_plan(result, capsys)
    )


def test_footer_does_not_dominate_similarity_of_texts_without_anchors(spark):
    first, second = (
        " ".join(f"{stem}{n}" for n in range(2000)) for stem in ("слово", "буква")
    )
    footer = " Powered by the example engine"
    pairs = [(0, first + footer, second + footer), (1, first + footer, first)]
    similarity = spots.jaccard_similarity(
        *(spots.extract_signatures(col(name)) for name in "ab")
    )
    df = make_df(spark, pairs, "n bigint, a string, b string")
    (_, unrelated_score), (_, duplicate_score) = collect_sorted_tuples(
        df, "n", similarity
    )
    assert 0 < unrelated_score < 0.001 and duplicate_score > 0.99


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_pruning_preserves_clusters(spark, monkeypatch, threshold):
    monkeypatch.setattr("duologue.common.joins._TILE_ROWS", 4)
    rng = random.Random(0)
    words = generate_text(0, 4000).split()
    starts = (rng.randrange(3800) for _ in range(200))
    excerpts = [
        " ".join(words[start : start + rng.randrange(90, 130)]) for start in starts
    ]
    rows = [*enumerate(excerpts * 2, 100), *EDGE_CASE_ROWS]
    signature_sets, clusters = [reference_signatures(text) for _, text in rows], []
    for signatures in set(signature_sets):
        connected = [
            c
            for c in clusters
            if any(jaccard(signatures, other) >= threshold for other in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {signatures}.union(*connected)
        ]
    assert 20 < len(clusters) < 170
    expected = []
    for members in clusters:
        ids = [
            doc_id
            for (doc_id, _), signatures in zip(rows, signature_sets)
            if signatures in members
        ]
        cluster_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [{"doc_id": doc_id, "class_id": cluster_id} for doc_id in ids]
    clustered = spots.cluster_documents(
        with_conflicting_columns(make_df(spark, rows)), threshold
    )
    assert_same_rows(collect_dicts(clustered), expected)


def test_near_duplicates_cluster_without_pairwise_comparison(spark, watch):
    candidate_dfs = watch(spots, "_verify")
    docs = make_df(
        spark, [(n, f"{generate_text(0)} the copy{n} of{n}") for n in range(600)]
    )
    assert collect_sorted_tuples(spots.cluster_documents(docs), "*") == [
        (n, 0) for n in range(600)
    ]
    assert [pairs.distinct().count() for pairs in candidate_dfs] == [0, 0]


def test_docs_with_different_shared_signatures_cluster_via_representatives(
    spark, watch
):
    candidate_dfs = watch(spots, "_verify")
    docs = make_df(
        spark,
        [
            (n, f"{generate_text(0)} the copy{n} x the copy{n + 1} x")
            for n in range(600)
        ],
    )
    assert collect_sorted_tuples(spots.cluster_documents(docs), "*") == [
        (n, 0) for n in range(600)
    ]
    num_representative_pairs, num_cross_cluster_pairs = (
        pairs.distinct().count() for pairs in candidate_dfs
    )
    assert 600 <= num_representative_pairs <= 3 * 600 and num_cross_cluster_pairs == 0


def test_below_threshold_docs_with_same_shared_signatures_cluster_only_transitively(
    spark,
):
    def make_text(topic: str, *unique_words: str) -> str:
        return " ".join(
            f"the {word} x"
            for word in [*(f"{topic}{n}" for n in range(8)), *unique_words]
        )

    # Same-topic texts with two unique signatures score 8/12 pairwise and 8/10 with the base text.
    rows = [
        (n, make_text("first" if n < 3 else "second", f"p{n}", f"q{n}"))
        for n in range(6)
    ]
    rows += [(6, make_text("second")), (7, make_text("second", "p", "q", "r"))]
    assignments = collect_sorted_tuples(
        spots.cluster_documents(make_df(spark, rows)), "*"
    )
    assert assignments == list(enumerate([0, 1, 2, 3, 3, 3, 3, 7]))


def test_long_run_of_anchors_takes_linear_time(spark):
    docs = make_df(spark, [(1, "the " * 200_000 + "end")])
    assert docs.select(size(spots.extract_signatures(col("text")))).first()[0] == 1


def test_empty_input_returns_no_rows(spark):
    assert spots.cluster_documents(make_df(spark, [])).count() == 0
