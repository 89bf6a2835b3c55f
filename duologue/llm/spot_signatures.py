"""Document fingerprints from spot signatures (Theobald et al., SIGIR 2008), without Python UDFs.

Articles and auxiliary verbs distinguish prose from menus and advertisements. Each such anchor word
and the chain of content words after it form a signature, and a document's fingerprint is its set of
signatures. In regions with no nearby anchor, such as tables, code and other languages, every word
starts a chain, so the whole text is covered. Two sets are compared only if their sizes allow them
to reach the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from duologue.common.joins import join_skewed_groups, tiled_join
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import evaluate_once

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the this that is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une du est sont ont
    el los las una es son ha
""".split()

# Prepositions, conjunctions and pronouns in the same languages. Chains skip these and the anchors.
OTHER_STOPWORDS = """
    of to in on at by for from with as and or but not it he she they we you i
    und oder von zu im mit auf für nicht sich
    de et ou à au en dans pour par sur que qui ne pas il
    y o del al por con para se lo no su
""".split()

ANCHOR_REACH = 12

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_EPSILON = 1e-9
_BUCKET_KEYS = ["spot", "size_class"]


def extract_signatures(
    text: Column,
    chain_length: int = 2,
    spot_distance: int = 1,
    anchors: Sequence[str] = ANCHORS,
    stopwords: Sequence[str] = OTHER_STOPWORDS,
) -> Column:
    """Return a text's distinct signatures as a sorted, non-empty array of 64-bit hashes.

    Words are lowercased runs of letters, marks and digits. A chain takes every
    ``spot_distance``-th content word and may be truncated at the end of the text. A word with no
    anchor within ``ANCHOR_REACH`` words also starts a chain. A text that still has no signature
    falls back to a hash of its words or, if it has none, of the raw text. Null is treated as empty.
    """
    text = coalesce(text, lit(""))
    all_stopwords = sorted({*anchors, *stopwords})

    def hash_anchored_chains(words: Column, content_positions: Column) -> Column:
        def hash_preceding_anchors(pos: Column, rank: Column) -> Column:
            """Return signatures for the anchors between a content word and the previous one."""
            start = coalesce(get(content_positions, rank - 1) + 1, lit(0))
            matches = F.filter(
                F.slice(words, start + 1, pos - start), lambda w: w.isin(*anchors)
            )
            ranks = (rank + (n + 1) * spot_distance - 1 for n in range(chain_length))
            chain = [get(words, get(content_positions, i)) for i in ranks]
            return transform(matches, lambda anchor: xxhash64(anchor, *chain))

        return flatten(transform(content_positions, hash_preceding_anchors))

    def hash_unanchored_chains(words: Column, anchor_positions: Column) -> Column:
        def get_gap_positions(prev_anchor: Column, next_anchor: Column) -> Column:
            first = coalesce(prev_anchor + ANCHOR_REACH + 1, lit(0))
            last = coalesce(next_anchor - ANCHOR_REACH, F.size(words)) - 1
            return when(first <= last, sequence(first, last))

        gaps = zip_with(
            concat(array(lit(None)), anchor_positions),
            anchor_positions,
            get_gap_positions,
        )
        starts = flatten(array_compact(gaps))
        return transform(
            starts, lambda i: xxhash64(F.slice(words, i + 1, chain_length))
        )

    def build_signatures(words: Column) -> Column:
        content_positions = array_compact(
            transform(words, lambda w, i: when(~w.isin(all_stopwords), i))
        )
        anchor_positions = array_compact(
            transform(words, lambda w, i: when(w.isin(*anchors), i))
        )
        signatures = concat(
            evaluate_once(
                content_positions, lambda pos: hash_anchored_chains(words, pos)
            ),
            evaluate_once(
                anchor_positions, lambda pos: hash_unanchored_chains(words, pos)
            ),
        )
        fallback = array(
            when(F.size(words) > 0, xxhash64(words)).otherwise(xxhash64(text))
        )
        return evaluate_once(
            signatures, lambda s: when(F.size(s) > 0, s).otherwise(fallback)
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(evaluate_once(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Hash a signature set to a 32-digit hex digest used to identify identical sets."""
    return md5(signatures.cast("string"))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    Sets are intersected only if their size classes differ by at most one and their sizes are close
    enough. A null input gives 0.
    """
    return _pruned_jaccard(
        left, right, (array_size(left), array_size(right)), threshold
    )


def cluster_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the smallest id in its connected component.

    Rows are connected if their signatures have a Jaccard similarity of at least ``threshold``.
    Every input row is returned, including duplicates. A ``class_id`` is null only if every
    ``doc_id`` in the cluster is null.

    A signature unique to one set affects only that set's size. Sets with the same size and the same
    shared signatures are therefore *equivalent*: they are equally similar to every other set, so
    they are compared once as a group and all join the cluster of any set they match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = docs.select("doc_id", extract_signatures(col("text")).alias("spots"))
    rows = materialize_as_table(
        rows.withColumn("node", unhex(fingerprint(col("spots"))))
    )
    sets = materialize_as_table(
        rows.groupBy("node").agg(
            expr("min(doc_id) AS first_id"),
            expr("count(*) AS copies"),
            expr("any_value(spots) AS spots"),
        )
    )
    shared_sets = materialize_as_table(_shared_signatures(sets))
    roots = _merge_equivalent_sets(shared_sets, threshold)
    roots = join_skewed_groups(
        shared_sets.select("node", "kind"), roots, ["kind"], "twins", "node"
    )
    nodes = sets.drop("spots").join(roots.select("node", "root"), "node", "left")
    nodes = materialize_as_table(nodes.withColumn("root", coalesce("root", "node")))
    clusters = nodes.groupBy("root").agg(
        expr("min(first_id) AS class_id"), expr("count(*) n")
    )
    nodes = join_skewed_groups(nodes, clusters, ["root"], "n", "node")
    members = join_skewed_groups(
        rows.drop("spots"), nodes, ["node"], "copies", "doc_id"
    )
    return members.select("doc_id", "class_id")


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """Collect each set's signatures that also occur in other sets into ``ranked``, rarest first.

    Equivalent sets get the same ``kind``.
    """
    postings = sets.selectExpr("node", "size(spots) AS size", "explode(spots) AS spot")
    frequencies = (
        postings.groupBy("spot").agg(expr("count(*) AS holders")).filter("holders > 1")
    )
    return (
        join_skewed_groups(
            postings, frequencies, ["spot"], "holders", "node", sparse=True
        )
        .filter("holders > 1")
        .groupBy("node", "size")
        .agg(expr("sort_array(collect_list(struct(holders, spot))).spot AS ranked"))
        .withColumn("kind", unhex(md5(struct("size", "ranked").cast("string"))))
    )


def _merge_equivalent_sets(shared_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the component ``root`` of each ``kind`` whose sets match each other or another set."""
    groups = materialize_as_table(
        shared_sets.groupBy(col("kind").alias("node")).agg(
            expr("count(*) AS twins"),
            expr("any_value(size) AS size"),
            expr("any_value(ranked) AS ranked"),
        )
    )
    links = materialize_as_table(_find_spanning_edges(groups, threshold))
    group_similarity = _pruned_jaccard(
        groups.ranked, groups.ranked, [groups["size"]] * 2, threshold
    )
    linked_nodes = groups.filter((groups.twins > 1) & (group_similarity > 0)).select(
        "node"
    )
    linked_nodes = linked_nodes.union(
        links.selectExpr("explode(array(a, b))")
    ).distinct()
    linked_groups = groups.select("node", "twins").join(linked_nodes, "node")
    return _with_component_roots(linked_groups, links).withColumnRenamed("node", "kind")


def _find_spanning_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Find enough edges ``a``-``b`` to span each connected component of the similarity graph.

    The first pass compares each set with one leader per bucket, the set with the most potential
    overlap, which connects large groups of near-duplicates in linear time. The second pass compares
    all sets that share a bucket and are still in different components.
    """
    postings = materialize_as_table(_build_prefix_index(sets, threshold))
    leader = expr("max_by(node, (room - size, node)) AS leader")
    leaders = postings.groupBy(_BUCKET_KEYS).agg(leader, expr("count(*) AS n"))
    postings = join_skewed_groups(
        postings, leaders.filter("n > 1"), _BUCKET_KEYS, "n", "node"
    ).filter("n > 1")
    postings = materialize_as_table(postings)
    leader_edges = materialize_as_table(
        _verify(postings.select("leader", "node"), sets, threshold)
    )
    cross_edges = _verify(
        _find_cross_component_pairs(
            _with_component_roots(postings, leader_edges), threshold
        ),
        sets,
        threshold,
    )
    return leader_edges.union(cross_edges)


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, under its own size class and the next one.

    This is prefix filtering: similar sets must overlap within the rarest ``1 - threshold`` fraction
    of their signatures. Their total overlap is bounded by the suffix of either set that starts at
    their rarest common signature. ``room`` is the size of the largest set for which that bound
    still meets the threshold.
    """
    # Signatures unique to one set count toward the prefix as the rarest, but need no bucket.
    prefix_length = (
        f"greatest(size(ranked) - ceil({threshold - _EPSILON}D * size) + 1, 0)"
    )
    overlap_factor = 1 + 1 / (threshold - _EPSILON)
    size_class = _size_class(col("size"), threshold)
    return (
        sets.withColumn("n_shared", F.size("ranked"))
        .selectExpr(
            "*", f"posexplode(slice(ranked, 1, int({prefix_length}))) AS (place, spot)"
        )
        .selectExpr(
            "node",
            "size",
            "spot",
            f"(n_shared - place) * {overlap_factor}D - size AS room",
        )
        .withColumn("size_class", explode(array(size_class, size_class + 1)))
    )


def _find_cross_component_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets in one bucket with different roots, never generating same-root pairs."""
    set_struct = "(node, size, room) AS own"
    postings = materialize_as_table(
        postings.selectExpr(*_BUCKET_KEYS, "root", set_struct)
    )
    # The smaller set is the probe side, so its size bound (room) must be at least its own size.
    # The larger set is matched only in its own size class.
    smaller = postings.filter("own.room >= own.size")
    larger = postings.filter(
        col("size_class") == _size_class(col("own.size"), threshold)
    )
    larger = larger.withColumnsRenamed({"root": "other_root", "own": "other"})
    component_keys = [*_BUCKET_KEYS, "other_root"]
    bounds = materialize_as_table(
        larger.groupBy(component_keys).agg(
            expr("min(other.size) AS size"), expr("max(other.room) room")
        )
    )
    is_candidate = "root != other_root AND size <= own.room AND own.size <= room"
    probes = (
        tiled_join(smaller, bounds, _BUCKET_KEYS)
        .filter(is_candidate)
        .drop("size", "room")
    )
    return (
        tiled_join(materialize_as_table(probes), larger, component_keys)
        .filter("other.size BETWEEN own.size AND own.room AND own.size <= other.room")
        .select("own.node", "other.node")
    )


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs ``a``-``b`` that meet the threshold, excluding self-pairs."""
    pairs = candidates.toDF("a", "b").filter("a != b").distinct()
    for side in pairs.columns:
        side_df = sets.select("node", "size", "ranked").toDF(
            side, f"{side}_size", f"{side}_spots"
        )
        pairs = pairs.join(side_df.hint("merge"), side)
    similarity = _pruned_jaccard(
        pairs.a_spots, pairs.b_spots, (pairs.a_size, pairs.b_size), threshold
    )
    return pairs.filter(similarity > 0).select("a", "b")


def _pruned_jaccard(
    left: Column, right: Column, sizes: Sequence[Column], threshold: float
) -> Column:
    """Compute ``jaccard_similarity`` from the full set sizes and all possibly shared signatures."""
    size_classes = [_size_class(size, threshold) for size in sizes]
    sizes_compatible = (F.abs(size_classes[0] - size_classes[1]) <= 1) & (
        least(*sizes) >= (threshold - _EPSILON) * greatest(*sizes)
    )

    def jaccard(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return when(similarity >= threshold - _EPSILON, similarity)

    score = evaluate_once(F.size(array_intersect(left, right)), jaccard)
    return coalesce(when(sizes_compatible, score), lit(0.0))


def _with_component_roots(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the connected component of each ``node`` given the edges ``a``-``b``.

    Uses randomized contraction: each iteration rehashes the nodes and maps each one to the lowest
    hash among itself and its neighbours, which shrinks any graph by a constant factor
    (Bögeholz et al., ICDE 2020).
    """
    roots = links.select("a", "b").toDF("node", "root").limit(0)
    for step in count():
        links = materialize_as_table(links)
        if links.isEmpty():
            return df.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        rank_exprs = ", ".join(
            f"(xxhash64({step}, {side}) AS rank, {side} AS id)" for side in "ab"
        )
        endpoints = links.selectExpr(
            "explode(array(a, b)) AS root", f"least({rank_exprs}) AS lower"
        )
        mapping = endpoints.groupBy("root").agg(expr("min(lower).id AS moved"))
        if step:
            roots = roots.join(mapping, "root", "left").selectExpr(
                "node", "coalesce(moved, root)"
            )
        roots = materialize_as_table((roots if step else mapping).toDF("node", "root"))
        for side in links.columns:
            links = links.join(mapping.toDF(side, f"new_{side}"), side)
        links = links.selectExpr("new_a AS a", "new_b AS b").filter("a != b").distinct()


def _size_class(size: Column, threshold: float) -> Column:
    """Bin sizes by powers of ``1 / threshold``, so similar sets are at most one class apart."""
    return floor(ln(size) / (_EPSILON - math.log(max(threshold, _EPSILON**2))))
