"""Hard negative mining for contrastive training: rows of other labels that score near a positive.

The search is exact. Anchors are partitioned into *panels* that fit in one task and are clustered
within each panel. Candidates are partitioned into *lanes*. Each task scans one lane, block by
block, against the clusters of one panel and emits only the top-k matches per anchor. Both sides
are hash-partitioned by id, so frequent vectors or labels do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from duologue.common.ordering import top_n_per_group
from duologue.common.tasks import get_partition_count
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import prepare_tasks
from duologue.llm.shared_lists import Cluster, Vectors, find_clusters

# Inner products fit in 64 bits when the vectors' squared norms are below this limit.
_SCORE_LIMIT = 2**62

_SEARCH_RESULT_SCHEMA = "anchor_id bigint, band bigint, vec_id bigint, score bigint"

_ANCHORS_PER_CLUSTER = 64
# Measured in vector components, so higher-dimensional vectors mean fewer rows.
_PANEL_SIZE, _BLOCK_SIZE = 1 << 21, 1 << 20
_SHORTEST_LANE, _LONGEST_LANE = 1 << 17, 1 << 26


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < _SCORE_LIMIT)
    return when(is_finite, transform(scaled, lambda x: floor(x)))


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Mine triplets from rows with ``vec_id``, an integer ``label`` and an integer ``vector``.

    Rows are scored by their inner product with the anchor and ranked by descending score, with ties
    broken by ascending id. An anchor's positives are the top ``positives`` other rows with its
    label. For each positive, the negatives are the top ``negatives`` rows with a different label
    whose score is within the ``percent`` range of the positive's score, so a positive that scores
    below zero yields no triplets. The output columns are ``anchor_id``, ``positive_id``, a
    one-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its id, label, vector or any component is null, or if its norm is at least
    2^31, beyond which scores overflow. Shorter vectors are zero-padded. Duplicate rows are separate
    candidates, but never for an anchor with the same id. If anchors share an id, only the one with
    the smallest label and vector is used. Other columns are ignored, and the result is empty if
    there are no anchors.
    """
    squared_norm = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {_SCORE_LIMIT}"
    )
    column_types = {"vec_id": "bigint", "label": "bigint", "vector": "array<bigint>"}
    columns = (col(name).cast(dtype) for name, dtype in column_types.items())
    grid = _SearchGrid.over(
        materialize_as_table(valid_df.select(*columns, is_anchor.alias("is_anchor")))
    )
    anchors_df = grid.clustered_anchors()

    unbounded_bands = expr(
        f"array(({-_SCORE_LIMIT * 3 // 2} AS low, {_SCORE_LIMIT * 3 // 2} AS high))"
    )
    positives_df = grid.search(
        anchors_df.withColumn("bands", unbounded_bands), positives, same_label=True
    )
    positives_df = materialize_as_table(
        positives_df.selectExpr(
            "anchor_id",
            "place AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    low, high = (
        f"CAST(positive_score AS decimal(20)) * {pct} / 100" for pct in percent
    )
    band_expr = f"(bigint(ceil({low})) AS low, bigint(floor({high})) AS high)"
    bands_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
        expr(f"sort_array(collect_list((band, {band_expr} AS scores))).scores AS bands")
    )
    negatives_df = grid.search(
        anchors_df.join(bands_df, "vec_id"), negatives, same_label=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place + 1 AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _SearchGrid:
    """Materialized input rows, with the panel and lane counts derived from their size."""

    rows: DataFrame
    width: int
    panels: int
    lanes: int

    @classmethod
    def over(cls, df: DataFrame) -> _SearchGrid:
        """Build a grid with enough lanes to saturate the cluster and make executor loss cheap."""
        prepare_tasks(df.sparkSession)
        size_exprs = "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
        n_rows, n_anchors, width = df.selectExpr(*size_exprs).first()
        # Use a minimum width to account for the memory taken by each anchor's top-k candidates.
        n_panels = max(math.ceil(n_anchors * max(width, 64) / _PANEL_SIZE), 1)
        target_lanes = min(
            get_partition_count(df.sparkSession) / n_panels,
            n_rows * width / _SHORTEST_LANE,
        )
        return cls(
            df,
            width,
            n_panels,
            math.ceil(max(target_lanes, n_rows * width / _LONGEST_LANE, 1)),
        )

    def clustered_anchors(self) -> DataFrame:
        """Assign each anchor to a ``panel`` and to a ``cluster`` within that panel."""
        anchors_df = top_n_per_group(
            self.rows.filter("is_anchor"), ["vec_id"], ["label", "vector"]
        )
        anchors_df = anchors_df.select(
            "vec_id", "label", "vector", _hash_bucket(self.panels).alias("panel")
        )
        schema = f"{anchors_df.schema.toNullable().toDDL()}, cluster bigint"
        width = self.width

        def assign_clusters(panel: pa.Table) -> pa.Table:
            directions = Vectors.of(panel, width).directions
            return panel.append_column(
                "cluster", [find_clusters(directions, _ANCHORS_PER_CLUSTER)]
            )

        return materialize_as_table(
            anchors_df.groupBy("panel").applyInArrow(assign_clusters, schema)
        )

    def search(self, anchors_df: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top ``limit`` rows per anchor and score band, ranked by zero-based ``place``."""
        n_tiles = self.panels * self.lanes
        first_tile = col("panel") * self.lanes
        anchor_tiles = explode(sequence(first_tile, first_tile + self.lanes - 1))
        lane = _hash_bucket(self.lanes)
        candidate_tiles = explode(sequence(lane, lit(n_tiles - 1), lit(self.lanes)))
        partitioned_df = (
            self.rows.select("vec_id", "label", "vector", candidate_tiles.alias("tile"))
            .unionByName(
                anchors_df.withColumn("tile", anchor_tiles).drop("panel"), True
            )
            .repartitionById(n_tiles, col("tile").cast("int"))
            .sortWithinPartitions(asc_nulls_last("cluster"))
        )
        search_tile = partial(
            _search_tile, width=self.width, limit=limit, same_label=same_label
        )
        matches_df = partitioned_df.mapInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        return top_n_per_group(
            matches_df, ["anchor_id", "band"], [desc("score"), "vec_id"], limit, "place"
        )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _search_tile(
    batches: Iterator[pa.RecordBatch], width: int, limit: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Search one lane against one panel. Anchors must come first, sorted by cluster."""
    anchor_batches, clusters = [], []
    for block in _candidate_blocks(
        batches, max(_BLOCK_SIZE // width, 1), anchor_batches
    ):
        if anchor_batches and not clusters:
            panel = pa.Table.from_batches(anchor_batches)
            offsets = np.unique(panel["cluster"].to_numpy(), return_index=True)[1]
            cluster_tables = (
                panel[start:end] for start, end in pairwise([*offsets, len(panel)])
            )
            clusters = [
                Cluster(table, width, limit, same_label) for table in cluster_tables
            ]
        candidates = Vectors.of(block, width)
        for cluster in clusters:
            cluster.walk(candidates)
    for cluster in clusters:
        yield cluster.found()


def _candidate_blocks(
    batches: Iterator[pa.RecordBatch], size: int, anchor_batches: list[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield candidate blocks of about ``size`` rows, appending anchors to ``anchor_batches``."""
    buffer = []
    for batch in batches:
        n_anchors = len(batch) - batch["cluster"].null_count
        if n_anchors:
            anchor_batches.append(batch[:n_anchors])
        if n_anchors < len(batch):
            buffer.append(batch[n_anchors:])
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
