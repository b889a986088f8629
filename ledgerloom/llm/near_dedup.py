"""Group documents whose word shingles are nearly the same.

Texts with equal shingle sets form a class. Classes whose SuperMinHash
signatures agree on a band are compared on their full sets: first each with the
smallest of its band, and union-find joins what is linked. Members of a band
that are still apart are then all compared with each other, in blocks. So links
are found without listing the pairs of a group, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import KeyFilter
from ledgerloom.llm.components import connected
from ledgerloom.llm.minhash import band_keys, super_minhash
from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import mix, shingles, slices, split_words

BAND_ROWS = 6  # 21 bands: of pairs with a similarity of 0.85, one in 20,000 shares none; of 0.8, one in 600
_BLOCK = 128  # members of a band compared with as many others in one group


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, A-Z lower-cased, as sorted hashes."""
    words = split_words(texts, fold_case=True)
    hashes, begins = shingles(words.hash, words.first, size)
    return [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:])]


def are_similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the common part of two sets is at least that share of their union."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set and the band keys of each document."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), fold_case=True)
            hashes, begins = shingles(words.hash, words.first, size)
            keys = band_keys(super_minhash(hashes, begins), BAND_ROWS)
            sets = [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:])]
            totals = [[int(part.sum().view(np.int64)) for part in (one, mix(one))] for one in sets]
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel().view(np.int64))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_1": pa.array([total[0] for total in totals], pa.int64()),
                    "set_2": pa.array([total[1] for total in totals], pa.int64()),
                    "bands": bands,
                }
            )

    schema = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, schema)


def _links_to_first(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between each class and the smallest one of its bands, confirmed on the full sets."""
    firsts = members.groupBy("band").agg(F.min("doc").alias("first"))
    pairs = members.join(firsts, "band").where("doc <> first").select("doc", "first").distinct()
    own = texts.select(F.col("id").alias("doc"), "text")
    other = texts.select(F.col("id").alias("first"), F.col("text").alias("first_text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            mine, theirs = (shingle_sets(batch.column(c), size) for c in ("text", "first_text"))
            linked = pa.array([are_similar(a, b, percent) for a, b in zip(mine, theirs)], pa.bool_())
            yield batch.select(["doc", "first"]).filter(linked)

    return pairs.join(own, "doc").join(other, "first").select("doc", "first", "text", "first_text").mapInArrow(
        confirm, "doc long, first long"
    )


def _links_within_bands(apart: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of a band that are in different groups.

    ``apart`` has ``band``, ``doc``, ``root`` (its group), ``main`` (the band's
    largest group) and how many members are in it (``inside``) and not
    (``outside``). Both parts are dealt into blocks, those outside first. Every two
    blocks meet in one group, but for two of the largest group: it is joined already.
    """
    outer, inner = F.ceil(F.col("outside") / _BLOCK), F.ceil(F.col("inside") / _BLOCK)
    is_inside, draw = F.col("root") == F.col("main"), F.xxhash64("doc")
    mine = F.when(is_inside, outer + F.pmod(draw, inner)).otherwise(F.pmod(draw, outer))
    met = F.sequence(F.lit(0), F.when(is_inside, outer).otherwise(outer + inner) - 1)
    dealt = apart.select("band", "doc", "root", mine.alias("block"), F.explode(met).alias("other"))
    dealt = dealt.select(
        "band", "doc", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(group: pa.Table) -> pa.Table:
        doc, root, block = (group[c].to_numpy() for c in ("doc", "root", "block"))
        sets = shingle_sets(group["text"].combine_chunks(), size)
        length = np.array([len(one) for one in sets])
        within = group["low"][0] == group["high"][0]
        found = []
        for i in range(len(doc)):
            others = np.arange(len(doc)) > i if within else block != block[i]
            near = 100 * np.minimum(length, length[i]) >= percent * np.maximum(length, length[i])
            for j in np.flatnonzero(others & near & (root != root[i])):
                if j > i and are_similar(sets[i], sets[j], percent):
                    found.append((doc[i], doc[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"doc": pa.array(a, pa.int64()), "first": pa.array(b, pa.int64())})

    with_text = dealt.join(texts.select(F.col("id").alias("doc"), "text"), "doc")
    return with_text.groupBy("band", "low", "high").applyInArrow(compare, "doc long, first long")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the distinct ``size``-word shingles they share are at
    least ``percent`` of all that either has; a shorter text has one shingle, its
    whole word sequence. ``component_id`` is the smallest ``doc_id`` reachable by
    links, and ``kept`` marks the document that has it. Null texts and texts without
    words are linked with nothing. Documents without an id are kept, on their own,
    with a null component. Rows that repeat an id are one document. Other columns are
    ignored; an empty table gives no rows.
    """
    sketches = stored(sketch(docs, size), "sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")

    banded = classes.select(F.col("class").alias("doc"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared, "band"), "bands")
    # Only texts that may be compared are moved.
    wanted = stored(members.select("doc").distinct(), "wanted")
    possible = KeyFilter(wanted.select(F.xxhash64("doc")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text is not null")
    texts = texts.where(possible.may_contain(F.xxhash64("id")))
    texts = stored(texts.join(wanted, F.col("id") == F.col("doc"), "left_semi"), "texts")

    links = stored(_links_to_first(members, texts, size, percent), "first-links")
    roots = connected(links)
    # Of two members, one is the smallest: they are compared already.
    placed = members.where("members > 2").join(roots, F.col("doc") == F.col("node"), "left").select(
        "band", "doc", F.coalesce("root", "doc").alias("root")
    )
    largest = F.max(F.struct("n", "root"))
    split = placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        largest["root"].alias("main"), largest["n"].alias("inside"), (F.sum("n") - largest["n"]).alias("outside")
    )
    apart = stored(placed.join(split.where("outside > 0"), "band"), "apart")
    more = _links_within_bands(apart, texts, size, percent)
    roots = connected(links.union(more))

    grouped = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "set_1", "set_2", F.coalesce("root", "class").alias("root")
    )
    linked = named.select("doc_id", "n_shingles", "set_1", "set_2").join(grouped, ["set_1", "set_2"])
    linked = linked.select("doc_id", "n_shingles", F.col("root").alias("component_id"))
    alone = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
