"""Group vectors that point almost the same way.

Cross-polytope hashing turns each vector by a pseudo-random rotation (signs and
fast Hadamard transforms) and takes the nearest coordinate axis. Vectors with
equal axes for three rotations or more meet in a bucket; each also visits the
bucket of its next-best axis. The more vectors there are, the more rotations make a
bucket, so that buckets don't fill up; more tables then keep the recall. At a cosine
of 0.93 about one pair in several thousand misses all tables. Buckets are compared
exactly, in blocks, and give only the links that hold a group together. Within the groups all links are then counted
by products of blocks, so no pair is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected
from ledgerloom.llm.storage import stored

_TURNS = 3  # rotations whose axes make a bucket, at least
_TABLES = 20  # for that many; each further rotation halves the pairs that meet in one table
_BLOCK = 512  # vectors multiplied with as many others in one group


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def _width(size: int) -> int:
    """The next power of two."""
    return 1 << max(1, (size - 1).bit_length())


def bucket_plan(vectors: int, size: int) -> tuple[int, int]:
    """Rotations per bucket and tables for so many vectors of a size: a table has more buckets than vectors."""
    turns = _TURNS
    while (2 * _width(size)) ** turns < vectors:
        turns += 1
    return turns, _TABLES << (turns - _TURNS)


def cross_polytope_keys(vectors: np.ndarray, turns: int, tables: int) -> np.ndarray:
    """Two buckets per table for each row: that of its nearest axes, and one with the closest runner-up."""
    width = _width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    draw, rows = np.random.default_rng(width), np.arange(len(vectors))
    out = np.empty((len(vectors), tables, 2), dtype=np.int64)
    for table in range(tables):
        first, second, gap = [], [], []
        for _ in range(turns):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * draw.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            for axes in (first, second):
                best = size.argmax(axis=1)
                axes.append(2 * best + (turned[rows, best] < 0))
                gap.append(size[rows, best].copy())
                size[rows, best] = -1
        near, runner_up, gaps = np.array(first), np.array(second), np.array(gap[::2]) - np.array(gap[1::2])
        other = near.copy()
        flip = gaps.argmin(axis=0)
        other[flip, rows] = runner_up[flip, rows]
        for probe, axes in enumerate((near, other)):
            key = np.full(len(vectors), table, dtype=np.int64)
            for axis in axes:
                key = key * (2 * width) + axis
            out[:, table, probe] = key
    return out.reshape(len(vectors), -1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1. The largest part is divided out first, against overflow."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    out = out / np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _bucket_keys(classes: DataFrame) -> DataFrame:
    sizes = classes.groupBy("space", "size").count().groupBy("size").agg(F.max("count").alias("most"))
    plans = {row["size"]: bucket_plan(row["most"], row["size"]) for row in sizes.collect()}  # one row per length of vectors

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for one in np.unique(size):
                part = batch.filter(pa.array(size == one))
                keys = cross_polytope_keys(_matrix(part.column("vector")), *plans[int(one)])
                row = np.repeat(np.arange(len(keys)), keys.shape[1])
                columns = {c: part.column(c).take(pa.array(row)) for c in ("space", "class")}
                yield pa.record_batch(columns | {"bucket": pa.array(keys.ravel())})

    return classes.select("space", "class", "size", "vector").mapInArrow(hashed, "space long, class long, bucket long").distinct()


def _in_blocks(members: DataFrame, group: list[str], size: Column) -> DataFrame:
    """Deal each group's rows into blocks; rows of every two blocks meet under one (low, high)."""
    blocks = F.ceil(size / _BLOCK)
    mine = F.pmod(F.xxhash64("class"), blocks)
    dealt = members.select("*", mine.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return dealt.select("*", low.alias("low"), high.alias("high")).groupBy(*group, "low", "high")


def _near(group: pa.Table, cosine: float) -> np.ndarray:
    """Which vectors of a group are near each other, as far as this group has to tell."""
    unit = _matrix(group["vector"])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if group["low"][0] != group["high"][0]:
        block = group["block"].to_numpy()
        near &= block[:, None] != block
    return near


def group_near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors (column ``embedding``) are linked if their labels and lengths are
    equal and their cosine is at least ``cosine``, in double precision.
    ``n_links`` counts other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks the vector that has it.
    Vectors that are null, empty, zero or hold a null or non-finite number, and
    those without a label or id, are linked with nothing. Rows that repeat an id
    count as vectors of their own. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    own = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        F.xxhash64("embedding").alias("same"),
        vector.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    # Equal vectors are one class; how many there are only matters for the counts.
    classes = own.where("usable").groupBy("space", "same", "vector").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("vector")), "vectors")

    keys = stored(_bucket_keys(classes), "buckets")
    shared = keys.groupBy("space", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = keys.join(shared, ["space", "bucket"]).join(classes.select("class", "vector"), "class")

    def join_near(group: pa.Table) -> pa.Table:
        near, names = _near(group, cosine), group["class"].to_numpy()
        links, left = [], near.any(axis=1)
        while left.any():  # each group of linked vectors once, by what is near those found last
            first = int(left.argmax())
            reached = np.zeros(len(near), dtype=bool)
            reached[first], last = True, np.array([first])
            while len(last):
                last = np.flatnonzero(near[last].any(axis=0) & ~reached)
                reached[last] = True
                links += [(names[i], names[first]) for i in last]
            left &= ~reached
        a, b = zip(*links) if links else ((), ())
        return pa.table({"node": pa.array(a, pa.int64()), "root": pa.array(b, pa.int64())})

    links = _in_blocks(met, ["space", "bucket"], F.col("members")).applyInArrow(join_near, "node long, root long")
    roots = connected(links)
    # A group's smallest vector has no row of its own among the roots.
    grouped = roots.union(roots.select("root", "root").distinct()).toDF("class", "root")
    grouped = stored(grouped.join(classes, "class"), "groups")
    sizes = grouped.groupBy("root").agg(F.count("*").alias("members"))

    def count_near(group: pa.Table) -> pa.Table:
        near, copies = _near(group, cosine), group["copies"].to_numpy()
        return pa.table({"class": group["class"], "links": pa.array(near @ copies.astype(np.int64))})

    counted = _in_blocks(grouped.join(sizes, "root"), ["root"], F.col("members")).applyInArrow(count_near, "class long, links long")
    counted = counted.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.select("space", "same", "vector", "class", "copies").join(counted, "class", "left")
    known = known.join(grouped.select("class", "root"), "class", "left")
    linked = own.where("usable").join(known, ["space", "same", "vector"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "class").alias("component_id"),
    )
    alone = own.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
