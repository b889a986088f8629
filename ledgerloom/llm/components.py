"""Connected components of a graph given as links between 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

LINKS_PER_TASK = 1_000_000


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's links: each node that isn't the smallest of its tree, with that one."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [node for node in parent if root(node) != node]
    yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "root": pa.array([parent[n] for n in nodes], pa.int64())})


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it, then all its smaller ones."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    large = large.distinct()
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return small.union(least).distinct()


def connected(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that can reach a smaller one.

    ``links`` has two columns of non-null integers, in any order and with
    repeats. Each task joins its own links by union-find. While there is more
    than one task's worth, links are then moved to the smallest nodes near them,
    and that is repeated until nothing changes.
    """
    links = stored(links.toDF("node", "root").where("node <> root"), "links")
    while True:
        tasks = 1 + links.count() // links_per_task
        forest = stored(links.repartition(tasks).mapInArrow(_forests, "node long, root long"), "forests")
        if tasks == 1:
            return forest
        moved = stored(_stars(forest), "stars")
        if moved.exceptAll(forest).isEmpty() and forest.exceptAll(moved).isEmpty():
            return forest
        links = moved
