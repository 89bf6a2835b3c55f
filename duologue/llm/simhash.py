"""Near-duplicate detection by SimHash and multi-index hashing (Norouzi et al., CVPR 2012).

If two 64-bit fingerprints differ in at most ``d`` bits, one of their two halves differs in at most
``d // 2``. Fingerprints are therefore bucketed into *cells* by each half, and a cell is compared
only with the cells within that Hamming radius. No matching pair is missed.

Exact duplicates share a fingerprint and are searched once. Near duplicates cause skewed cells,
which are split into *tiles* by bit parities. Flipping a bit flips one parity, so a fingerprint
again only has to probe a Hamming ball of tiles. Heavily probed tiles are split into *chunks* spread
across tasks. Each task verifies the full Hamming distance and returns only the edges needed to
preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from duologue.common.graphs import connected_components
from duologue.common.joins import join_skewed_groups
from duologue.common.ordering import top_n_per_group
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import map_column, pack, prepare_tasks, unpack, text_or_empty

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_SEGMENT_BITS = 32
_TILE_SIZE = 64
_MAX_TILE_BITS = 16
_PIECE_VISITORS, _PIECE_RESIDENTS = 64, 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: a bitwise majority vote of XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    Text with fewer than ``shingle_words`` words is one shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + n : start + n + _SHINGLE_BATCH_SIZE] for n in range(width)
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each row's ``fingerprint``, treating null text as empty."""

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
            )
        ]

    return map_column(
        docs, text_or_empty().cast("binary"), hash_batch, "fingerprint bigint", keep
    )


def cluster_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to rows with ``doc_id`` and ``fingerprint``.

    Rows share an edge if their fingerprints differ in at most ``max_distance`` bits, with null
    treated as 0. Each connected component is identified by its smallest ``doc_id``, which is null
    only if all its ids are null. All rows are preserved and counted, including duplicates.
    """
    packed = df.select(
        pack(df.columns), "doc_id", zeroifnull("fingerprint").alias("node")
    )
    return unpack(
        _with_components(packed, max_distance), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Texts without a near duplicate are not shuffled.
    """
    join_keys = ["doc_id", "text_hash"]
    df = docs.select(
        pack(docs.columns), "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    nodes = fingerprint_texts(df, shingle_words, join_keys).withColumnRenamed(
        "fingerprint", "node"
    )
    duplicates = (
        _with_components(nodes, max_distance)
        .filter("component_size > 1")
        .groupBy(*join_keys, "root", "component_id")
        .count()
    )
    df = join_skewed_groups(
        df.drop("text"), duplicates, join_keys, "count", "doc_id", sparse=True
    )
    canonical = df.filter("root IS NOT NULL AND doc_id <=> component_id")
    return unpack(
        top_n_per_group(canonical, ["root"], ["text_hash"]).union(
            df.filter("root IS NULL")
        )
    )


def find_spanning_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``-``b`` spanning the near-duplicate graph of distinct ``node`` values."""
    radius = max_distance // 2
    mask = (1 << _SEGMENT_BITS) - 1
    # A cell key is one half of a fingerprint, plus an extra bit that identifies the half.
    halves = f"node & {mask}, shiftrightunsigned(node, {_SEGMENT_BITS}) | {mask + 1}"
    members = nodes.selectExpr("node", f"explode(array({halves})) AS cell")
    cells = materialize_as_table(
        members.groupBy("cell").agg(expr("count(*) AS members"))
    )
    joined = join_skewed_groups(
        members, _find_neighbor_cells(cells, radius), ["cell"], "members", "node"
    )

    # Within a probed cell, any remaining distance must come from the other half.
    other_half = (
        f"if(cell > {mask}, node, shiftrightunsigned(node, {_SEGMENT_BITS})) & {mask}"
    )
    xor_fold = f"sequence(0, {_SEGMENT_BITS}, greatest(tile_bits, 1)), 0L, (x, n) -> x ^ (rest >> n)"
    cell_probes = joined.selectExpr(
        "node", "cell", f"{other_half} AS rest", "inline(hosts)"
    ).selectExpr(
        "node",
        "host",
        "host = cell AS own_cell",
        "shiftleft(1L, tile_bits) AS tiles",
        f"aggregate({xor_fold}) % shiftleft(1L, tile_bits) AS home",
        f"{max_distance} - bit_count(host ^ cell) AS spare",
    )
    flip_masks = F.filter(
        expr(_hamming_ball_sql(_MAX_TILE_BITS, max_distance)),
        lambda flip_mask: (flip_mask < col("tiles"))
        & (bit_count(flip_mask) <= col("spare")),
    )
    tile_probes = (
        cell_probes.withColumn("step", explode(flip_masks))
        .filter("NOT own_cell OR home ^ step <= home")
        .selectExpr(
            "host", "home ^ step AS tile", "own_cell AND step = 0 AS resident", "node"
        )
    )
    prepare_tasks(nodes.sparkSession)
    verify = partial(_verify, max_distance=max_distance)
    return _split_tiles_into_chunks(materialize_as_table(tile_probes)).mapInArrow(
        verify, "a bigint, b bigint"
    )


def _split_tiles_into_chunks(probes: DataFrame) -> DataFrame:
    """Split each tile into bounded chunks that together cover all of its comparisons.

    Every list of probing fingerprints (``visitors``) is paired with every list of indexed
    fingerprints (``residents``). Indexed fingerprints also probe their own tile.
    """
    tile_keys = ["host", "tile"]
    chunk_keys = ["host", "tile", "across", "down"]
    tiles = probes.groupBy(tile_keys).agg(
        expr("count(*) AS visits"),
        expr(f"ceil(count(*) / {_PIECE_VISITORS}) AS wide"),
        expr(f"ceil(count_if(resident) / {_PIECE_RESIDENTS}) AS high"),
    )
    probe_side = "(pmod(xxhash64(node), wide) AS across, n AS down, false AS hosts)"
    index_side = "(n AS across, pmod(xxhash64(node), high) AS down, true AS hosts)"
    chunk_assignments = f"""transform(sequence(0, high - 1), n -> {probe_side})
                || IF(resident, transform(sequence(0, wide - 1), n -> {index_side}), array())"""
    return (
        join_skewed_groups(
            probes, tiles.filter("high > 0 AND visits > 1"), tile_keys, "visits", "node"
        )
        .filter("visits IS NOT NULL")
        .selectExpr(*tile_keys, "node", f"inline({chunk_assignments})")
        .repartitionByRange(*chunk_keys)
        .groupBy(chunk_keys)
        .agg(
            expr("collect_list(node) FILTER (WHERE NOT hosts) AS visitors"),
            expr("collect_list(node) FILTER (WHERE hosts) AS residents"),
        )
        .select("visitors", "residents")
    )


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, ``component_id`` and ``component_size`` to rows with id and ``node``."""
    df = materialize_as_table(df)
    nodes = materialize_as_table(
        df.groupBy("node").agg(
            expr("min(doc_id) AS first_id"), expr("count(*) AS copies")
        )
    )
    roots = connected_components(find_spanning_edges(nodes, max_distance))
    nodes = nodes.join(roots, "node", "left").filter("root IS NOT NULL OR copies > 1")
    nodes = materialize_as_table(nodes.withColumn("root", coalesce("root", "node")))
    components = nodes.groupBy("root").agg(
        expr("min(first_id) AS component_id"),
        expr("sum(copies) AS component_size"),
        expr("count(*) AS nodes"),
    )
    nodes = join_skewed_groups(nodes, components, ["root"], "nodes", "node")
    return join_skewed_groups(df, nodes, ["node"], "copies", "doc_id").withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _find_neighbor_cells(cells: DataFrame, radius: int) -> DataFrame:
    """Return each cell's probe targets (``hosts``): itself and larger cells within ``radius``.

    Cells with a single fingerprint and no neighbors are omitted.
    """
    probes = cells.selectExpr(
        "*", f"explode({_hamming_ball_sql(_SEGMENT_BITS, radius)}) AS step"
    )
    tile_bits = (
        f"least(greatest(ceil(log2(residents / {_TILE_SIZE})), 0), {_MAX_TILE_BITS})"
    )
    is_larger = "array(residents, host) >= array(members, cell)"
    targets = f"collect_list((host, int({tile_bits}) AS tile_bits)) FILTER (WHERE {is_larger})"
    # Hamming distance is symmetric, so only the cell with the higher key needs to probe.
    matches = (
        probes.selectExpr("cell", "members", "cell ^ step AS host")
        .filter("host < cell")
        .join(cells.toDF("host", "residents"), "host")
    )
    reverse_pair = (
        "(host AS cell, residents AS members, cell AS host, members AS residents)"
    )
    return (
        matches.selectExpr(
            f"inline(array((cell, members, host, residents), {reverse_pair}))"
        )
        .union(cells.select("*", "*"))
        .groupBy("cell", "members")
        .agg(expr(targets).alias("hosts"), expr("sum(residents) AS nearby"))
        .filter("nearby > 1")
    )


def _hamming_ball_sql(num_bits: int, radius: int) -> str:
    """Build a SQL array of all ``num_bits``-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for n in range(radius + 1) for bits in combinations(range(num_bits), n)
    )
    return (
        f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_sets)})"
    )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        edges = []
        for chunk in zip(*batch.columns):
            probes, indexed = (side.values.to_numpy() for side in chunk)
            distances = np.bitwise_count((probes[:, None] ^ indexed).view(np.uint64))
            rows, columns = np.nonzero(distances <= max_distance)
            edges.append(
                _reduce_to_star_edges(np.stack([probes[rows], indexed[columns]]))
            )
        yield pa.record_batch(list(_reduce_to_star_edges(np.hstack(edges))), ["a", "b"])


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    while np.not_equal(*(edge_roots := roots[endpoints].reshape(2, -1))).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
