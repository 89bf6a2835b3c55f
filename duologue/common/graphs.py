"""Connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duologue.common.tasks import Record, map_partitions
from duologue.common.workspace import materialize, materialize_as_table


class UnionFind(dict):
    """Task-local disjoint sets. Maps each node to its parent; the smallest node is the root."""

    def find(self, node: Hashable) -> Hashable:
        """Return the root of a node's set, adding an unseen node as a singleton."""
        while (parent := self.setdefault(node, node)) != node:
            self[node] = self[parent]
            node = parent
        return node

    def link(self, a: Hashable, b: Hashable) -> None:
        """Merge the sets of two nodes."""
        roots = self.find(a), self.find(b)
        self[max(roots)] = min(roots)


def connected_components(links: DataFrame, links_per_task: int = 100_000) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to the ``root`` of its connected component.

    Each task runs union-find on its edges. Conflicting roots for a node form a smaller graph for
    the next iteration, until the remaining edges fit in one task. Roots are chosen by a hash that
    is reseeded each time, so even a long chain shrinks by a constant factor per iteration
    (Bögeholz et al., ICDE 2020).
    """
    roots = None
    for iteration in count():
        links = materialize_as_table(links)
        num_tasks = math.ceil(links.count() / links_per_task)
        local_roots = _local_roots(links, iteration, num_tasks)
        min_roots = local_roots.groupBy("node").agg(expr("min(root) AS root"))
        if roots is None:
            roots = min_roots
        else:
            joined = roots.join(min_roots.toDF("root", "new_root"), "root", "left")
            roots = materialize(
                joined.selectExpr("node", "coalesce(new_root, root) AS root")
            )
        if num_tasks <= 1:
            return roots
        conflicts = (
            local_roots.toDF("node", "a")
            .join(min_roots.toDF("node", "b"), "node")
            .filter("a != b")
        )
        links = conflicts.select("a", "b").distinct()


def _local_roots(links: DataFrame, iteration: int, num_tasks: int) -> DataFrame:
    """Return each ``node`` with its local ``root`` in every partition that contains it."""
    node_type = links.schema["a"].dataType.simpleString()
    if num_tasks > 1:
        bidirectional = links.selectExpr("inline(array((a, b), (b AS a, a AS b)))")
        # Range partitioning co-locates similar nodes and splits a high-degree node across tasks.
        partitioned = bidirectional.repartitionByRange(num_tasks, "a", "b")
    else:
        partitioned = links.coalesce(1)
    ranked = partitioned.selectExpr(
        "a",
        "b",
        f"xxhash64({iteration}, a) AS a_rank",
        f"xxhash64({iteration}, b) AS b_rank",
    )
    return materialize(
        map_partitions(ranked, _union_find, f"node {node_type}, root {node_type}")
    )


def _union_find(links: Iterator[Record]) -> Iterator[Record]:
    """Run union-find on one partition, using each component's lowest-ranked node as its root."""
    forest = UnionFind()
    for link in links:
        forest.link((link["a_rank"], link["a"]), (link["b_rank"], link["b"]))
    for node in forest:
        yield {"node": node[1], "root": forest.find(node)[1]}
