"""Test weighted source mixing. The documents are synthetic."""

from __future__ import annotations

import struct
from collections import Counter
from functools import reduce
from itertools import cycle

import pytest
import xxhash
from pyspark.sql.functions import col, expr

from duologue.llm import queries
from duologue.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.plain import group

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in shares if shares[name] > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def _words(text: str | None) -> int:
    return len((text or "").encode().split())


def test_each_source_is_within_tolerance_of_target(spark):
    planned = {
        row["doc_id"]: row
        for row in collect_dicts(queries.source_mix(spark, table_folder()))
    }
    sources = group(read_table_rows(), lambda doc: doc["source"])
    sizes = {
        name: sum(_words(doc["text"]) for doc in docs) for name, docs in sources.items()
    }
    for name, target in reference_targets(sizes).items():
        rows = [planned[doc["doc_id"]] for doc in sources[name]]
        assert [row["size"] for row in rows] == [
            _words(doc["text"]) for doc in sources[name]
        ]
        assert {row["source_size"] for row in rows} == {sizes[name]}
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        assert all(abs(row["copies"] - target / sizes[name]) < 1 for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_samples_documents_with_lowest_pareto_ranks(spark):
    sizes = {doc_id: 102 + doc_id * 7 % 26 for doc_id in range(300)}
    total = sum(sizes.values())
    sum_squares = sum(size**2 for size in sizes.values())
    sample_size = round(0.4 * total / (sum_squares / total))

    def pareto_rank(doc_id: int) -> float:
        fields = (struct.pack("<q", value) for value in (0, doc_id, sizes[doc_id]))
        uniform = (
            reduce(lambda seed, data: xxhash.xxh64_intdigest(data, seed), fields, 42)
            / 2**64
        )
        inclusion_prob = sample_size * sizes[doc_id] / total
        return (uniform / (1 - uniform)) / (inclusion_prob / (1 - inclusion_prob))

    docs = make_df(
        spark,
        [(doc_id, "word " * size, "web") for doc_id, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    sampled_ids = set(sorted(sizes, key=pareto_rank)[:sample_size])
    planned = collect_sorted_tuples(
        plan_mix(docs, [1], total_share=1.4), "doc_id", "copies"
    )
    assert planned == [(doc_id, 1 + (doc_id in sampled_ids)) for doc_id in sizes]


def test_skewed_source_is_sampled_evenly_regardless_of_partitioning(spark, as_if_large):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, 'unnamed', 'hot') AS source",
        "1 + id % 997 AS tokens",
    )
    baseline, repartitioned = (
        plan_mix(df, {"hot": 1}, total_share=0.27, size=col("tokens"))
        for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_tuples(baseline, "doc_id", "copies") == collect_sorted_tuples(
        repartitioned, "doc_id", "copies"
    )
    hot_source = baseline.filter("doc_id % 10 != 0")
    ratio_to_target = hot_source.selectExpr("sum(copies * size) / max(target)").first()[
        0
    ]
    assert ratio_to_target == pytest.approx(1, abs=0.005)
    sampling_rates = hot_source.groupBy(expr("size DIV 250")).avg("copies").collect()
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3] * 4, abs=0.03)
    assert baseline.filter("doc_id % 10 = 0 AND copies > 0").isEmpty()


def test_samples_have_a_fixed_size_and_favour_larger_documents(spark):
    # Each source has five documents of 1030 tokens and five of 1280, all in the same size bucket.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id DIV 10) AS source", "1030 + id % 2 * 250 AS tokens"
    )
    rows = collect_dicts(
        plan_mix(docs, [1], total_share=1.4, size=col("tokens"), keep=["source"])
    )
    sampled = [row for row in rows if row["copies"] == 2]
    assert {row["copies"] for row in rows} == {1, 2}
    assert list(Counter(row["source"] for row in sampled).values()) == [4] * 3000
    large_doc_fraction = sum(row["size"] == 1280 for row in sampled) / len(sampled)
    assert large_doc_fraction == pytest.approx(1280 / (1030 + 1280), abs=0.015)


def test_mix_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (*row, source)
        for row, source in zip(EDGE_CASE_ROWS, cycle(["é", None, "", "Z"]))
    ]
    rows.append((20, "", "only empty texts"))
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    planned = collect_dicts(
        plan_mix(docs, keep=["doc_id", "source", "size"], **queries.MIX_OPTIONS)
    )
    sources = group(rows, lambda row: row[2])
    sizes = {
        name: sum(_words(row[1]) for row in source_rows)
        for name, source_rows in sources.items()
    }
    assert len(planned) == len(rows)
    assert {row["source"]: row["target"] for row in planned} == pytest.approx(
        reference_targets(sizes)
    )
    mixed = mix_sources(docs, **queries.MIX_OPTIONS)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row["doc_id"], "mine") for row in planned for _ in range(row["copies"])
    )
    assert Counter(collect_sorted_tuples(mixed, "doc_id", "copies")) == expected


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], DOCUMENT_SCHEMA), [1]).count() == 0
