"""Exact maximum inner product search (MIPS) using shared lists (Abuzaid et al., ICDE 2019).

Anchors are clustered by direction. By the triangle inequality, the angle between an anchor and a
candidate is at least the candidate's angle to the centroid minus the largest anchor-to-centroid
angle. This gives an upper bound on every anchor's score, so candidates are sorted once per
cluster, and each anchor stops scanning when the bound falls below its current top-k threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MISSING_SENTINEL = np.iinfo(np.int64).min
# Well above the rounding error of an angle or cosine, so upper bounds are never underestimated.
_MARGIN = 1e-6
# Up to this limit, float64 represents every partial sum of an inner product exactly.
_FLOAT64_EXACT_LIMIT = 2.0**52
_FIRST_STEP, _SCORES_AT_ONCE = 64, 1 << 19
_KMEANS_ITERATIONS = 5


class Vectors(NamedTuple):
    """A matrix of integer-valued vectors with their ids, labels, norms and unit directions."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Vectors:
        """Read ``vec_id``, ``label`` and ``vector``, zero-padding each vector to ``width``."""
        vectors = table["vector"].combine_chunks()
        values = np.zeros((len(table), width))
        has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
        values[has_value] = vectors.flatten().to_numpy()
        norms = np.linalg.norm(values, axis=1)
        return cls(
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
            values,
            norms,
            unit(values),
        )


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def find_clusters(directions: np.ndarray, size: int) -> np.ndarray:
    """Assign directions to clusters of roughly ``size`` members using spherical k-means."""
    centroids = directions[::size]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(
            directions, len(directions) * len(centroids) // _SCORES_AT_ONCE + 1
        )
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        centroids = unit(sums)
    return assignments


class Cluster:
    """A cluster of anchors that tracks the top ``limit`` candidates per anchor and score band.

    A candidate is eligible if its id differs from the anchor's and its label matches (or differs,
    when ``same_label`` is false). Candidates are ranked by descending score, then ascending id.
    """

    def __init__(self, anchors: pa.Table, width: int, limit: int, same_label: bool):
        self._anchors = Vectors.of(anchors, width)
        self._same_label = same_label
        self._centre = unit(self._anchors.directions.sum(axis=0))
        self._spread = self._angles(self._anchors)[self._anchors.norms > 0].max(
            initial=0
        )
        bands = anchors["bands"].combine_chunks()
        self._owners = np.arange(len(anchors)).repeat(bands.value_lengths())
        self._lows, self._highs = (
            bands.flatten().field(name).to_numpy() for name in ("low", "high")
        )
        self._scores = np.full((len(self._owners), limit), _MISSING_SENTINEL)
        self._ids = np.zeros_like(self._scores)

    def walk(self, candidates: Vectors) -> int:
        """Update the top-k from ``candidates`` and return the number of inner products computed."""
        min_angles = np.maximum(self._angles(candidates) - self._spread - _MARGIN, 0)
        bounds = candidates.norms * (np.cos(min_angles) + _MARGIN)
        scan_order = np.argsort(-bounds)
        active = np.flatnonzero(self._lows <= self._highs)
        offset = 0
        num_products = 0
        while offset < len(scan_order):
            max_scores = (
                self._anchors.norms[self._owners[active]] * bounds[scan_order[offset]]
            )
            active = active[
                max_scores >= np.maximum(self._lows, self._scores[:, -1])[active]
            ]
            if not len(active):
                break
            # Double the step size so that each step yields only a few top-k updates.
            step = max(min(offset, _SCORES_AT_ONCE // len(active)), _FIRST_STEP)
            num_products += self._visit(
                active, candidates, scan_order[offset : offset + step]
            )
            offset += step
        return num_products

    def found(self) -> pa.RecordBatch:
        """Return the top candidates as ``anchor_id``, ``band`` index, ``vec_id`` and ``score``."""
        bands, ranks = np.nonzero(self._scores > _MISSING_SENTINEL)
        anchor_idx = self._owners[bands]
        return pa.record_batch(
            {
                "anchor_id": self._anchors.ids[anchor_idx],
                "band": bands - self._owners.searchsorted(anchor_idx),
                "vec_id": self._ids[bands, ranks],
                "score": self._scores[bands, ranks],
            }
        )

    def _angles(self, vectors: Vectors) -> np.ndarray:
        return np.arccos(np.clip(vectors.directions @ self._centre, -1, 1))

    def _visit(
        self, bands: np.ndarray, candidates: Vectors, batch_idx: np.ndarray
    ) -> int:
        anchors = self._anchors
        anchor_idx = self._owners[bands]
        members, rows = np.unique(anchor_idx, return_inverse=True)
        left = anchors.values[members]
        right = candidates.values[batch_idx]
        if (
            anchors.norms[members].max() * candidates.norms[batch_idx].max()
            > _FLOAT64_EXACT_LIMIT
        ):
            left = left.astype(np.int64)
            right = right.astype(np.int64)
        scores = (left @ right.T).astype(np.int64)[rows]
        ids = candidates.ids[batch_idx]

        kth_scores = self._scores[bands, -1]
        mask = (
            anchors.labels[anchor_idx, None] == candidates.labels[batch_idx]
        ) == self._same_label
        mask &= scores >= np.maximum(self._lows[bands], kth_scores)[:, None]
        mask &= scores <= self._highs[bands, None]
        rows, columns = np.divmod(np.flatnonzero(mask), len(batch_idx))
        bands = bands[rows]
        scores = scores[rows, columns]
        ids = ids[columns]
        is_better = (scores > kth_scores[rows]) | (ids < self._ids[bands, -1])
        is_better &= ids != anchors.ids[anchor_idx[rows]]
        self._insert(bands[is_better], scores[is_better], ids[is_better])
        return len(members) * len(batch_idx)

    def _insert(self, bands: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(bands)
        limit = self._scores.shape[1]
        bands = np.append(bands, changed.repeat(limit))
        scores = np.append(scores, self._scores[changed])
        ids = np.append(ids, self._ids[changed])
        order = np.lexsort((ids, ~scores, bands))
        top_k = order[bands[order].searchsorted(changed)[:, None] + np.arange(limit)]
        self._scores[changed], self._ids[changed] = scores[top_k], ids[top_k]
