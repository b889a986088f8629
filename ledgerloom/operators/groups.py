"""Group rows that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.intermediate import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours and the node itself, linked with the smallest of them."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    near = links.join(smallest, "node")
    return near.select(F.col("other").alias("node"), "smallest").union(smallest.select("node", "smallest"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node that it reaches, for all nodes of ``links``.

    ``links`` has two columns of one type, in any direction; nulls link nothing. In each
    round, larger neighbours and then smaller ones move to the smallest node next to
    them, which takes about as many rounds as the longest chain's length has binary digits.
    """
    links = links.toDF("node", "other").where("node is not null and other is not null")
    pairs = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("other", "node"))
        larger = _to_smallest(both).where("node > smallest").toDF("node", "other").distinct()
        moved = _to_smallest(larger).where("node > smallest").toDF("node", "other").distinct()
        moved = stored(moved, "links")
        if moved.exceptAll(pairs).isEmpty() and pairs.exceptAll(moved).isEmpty():
            break
        pairs = moved
    nodes = links.select("node").union(links.select("other")).distinct()
    roots = pairs.toDF("moved", "root")
    return nodes.join(roots, F.col("node") == F.col("moved"), "left").select("node", F.coalesce("root", "node").alias("smallest"))
