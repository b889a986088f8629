"""Remove passages that repeat across documents.

Every run of twelve words that occurs earlier counts as repeated, wherever it
stands and however it is laid out in lines. Each run is found by the smallest
hash of the shorter runs in it, so only text around repeated hashes is looked at
closely. Neighbouring runs mostly share that hash; they are kept in one row, and
rows with equal words are one class. Lines and lists that are nearly the same as
earlier ones count as repeated as a whole. What is repeated is joined, and only
longer passages are removed; short lines in common stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import KeyFilter
from ledgerloom.llm.near_dedup import group_near_duplicates
from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import Words, mix, slices, split_words

WINDOW = 12
_KEYS = 7  # runs of six words in a window; the smallest hash of them is its key
_PASSAGE_WORDS = 24
_GAP = 5  # fewer words between two repeated parts go with them
_NEW_LINE = 10


class Windows(NamedTuple):
    """Neighbouring windows with the same key, up to seven together."""

    first: np.ndarray  # index of the first one's first word
    count: np.ndarray
    key: np.ndarray
    same: np.ndarray  # equal for equal words
    hashes: np.ndarray  # of all windows, in order


def _after(values: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([values[n:], np.zeros(min(n, len(values)), values.dtype)])


def _joined(one: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """Hashes of runs of words from those of their first ``n`` words and of the rest."""
    return mix(one * np.uint64(3) + _after(other, n))


def windows_of(words: Words) -> Windows:
    """All runs of ``WINDOW`` words within a text."""
    three = _joined(_joined(words.hash, words.hash, 1), words.hash, 2)
    six = _joined(three, three, 3)
    length = np.diff(words.first)
    left = np.repeat(words.first[1:], length) - np.arange(len(six))
    at = np.flatnonzero(left >= WINDOW)
    two = np.minimum(six, _after(six, 1))
    four = np.minimum(two, _after(two, 2))
    key = np.minimum(four, _after(four, 3))[at]
    hashes = _joined(six, six, 6)[at]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) > 1) | (key[1:] != key[:-1])
    start = np.flatnonzero(begins)
    # Only where words recur at once do more windows share a key.
    begins |= (np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % _KEYS == 0
    start = np.flatnonzero(begins)
    count = np.diff(np.append(start, len(at)))
    same = mix(hashes[start] * np.uint64(3) + hashes[start + count - 1] + count.astype(np.uint64))
    return Windows(at[start], count, key[start], same, hashes)


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each line. Short lines in a row are taken together, up to ends that depend on their words."""
    n = len(words.hash)
    lines = np.cumsum(words.data == _NEW_LINE)
    begins_text = np.zeros(n + 1, dtype=bool)
    begins_text[words.first] = True
    begins = begins_text[:n].copy()
    if n:
        begins |= np.diff(lines[words.start], prepend=0) > 0
    first = np.flatnonzero(begins)
    short = np.diff(np.append(first, n)) < WINDOW
    apart = begins_text[first] | (mix(words.hash[first]) % np.uint64(8) == 0)
    apart[1:] |= ~short[1:] | ~short[:-1]
    first = first[apart]
    return first, np.diff(np.append(first, n))


def _repeated_keys(docs: DataFrame) -> DataFrame:
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = windows_of(split_words(batch.column("text"), fold_case=True)).key
            yield pa.record_batch({"key": pa.array(keys.view(np.int64))})

    return docs.select("text").mapInArrow(keys_of, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")


def _candidates(docs: DataFrame, repeated: KeyFilter) -> DataFrame:
    """Windows whose key occurs elsewhere, and the paragraphs that have some, with their ``text``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), fold_case=True)
            found = windows_of(words)
            hit = repeated.test(found.key)
            hashes = found.hashes[np.repeat(hit, found.count)].view(np.int64)
            first, count = found.first[hit], found.count[hit]
            ends = np.concatenate([[0], np.cumsum(count)])

            begin, length = _paragraphs(words)
            chosen = np.unique(np.searchsorted(begin, first, side="right") - 1)
            chosen = chosen[length[chosen] >= WINDOW]
            begin, length = begin[chosen], length[chosen]
            texts = [words.data[a:b].tobytes() for a, b in zip(words.start[begin], words.end[begin + length - 1])]

            at = np.concatenate([first, begin])
            row = np.searchsorted(words.first, at, side="right") - 1
            none = len(begin)
            yield pa.record_batch(
                {
                    "doc": batch.column("doc").take(pa.array(row)),
                    "word": pa.array(at - words.first[row], pa.int64()),
                    "words": pa.array(np.concatenate([count + WINDOW - 1, length]), pa.int64()),
                    "set": pa.concat_arrays([pa.array(found.same[hit].view(np.int64)), pa.nulls(none, pa.int64())]),
                    "windows": pa.concat_arrays(
                        [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes)), pa.nulls(none, pa.list_(pa.int64()))]
                    ),
                    "text": pa.concat_arrays([pa.nulls(len(first), pa.string()), pa.array(texts, pa.binary()).cast(pa.string())]),
                }
            )

    schema = "doc long, word long, words long, set long, windows array<long>, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null").mapInArrow(select, schema)


def _is_later(doc: str, word: str, kept: str) -> Column:
    """Whether a window is another one than the kept one and doesn't overlap it."""
    return (F.col(doc) != F.col(f"{kept}.doc")) | (F.col(word) >= F.col(f"{kept}.word") + WINDOW)


def _repeated_windows(found: DataFrame) -> DataFrame:
    """``doc``, ``word`` and ``words`` of windows that occur earlier; those that overlap their first occurrence don't count."""
    classes = found.groupBy("set").agg(
        F.min(F.struct("doc", "word")).alias("first"), F.count("*").alias("n"), F.first("windows").alias("windows")
    )
    classes = stored(classes, "window-classes")
    single = classes.select("set", "first.doc", "first.word", F.posexplode("windows").alias("i", "window"))
    single = single.withColumn("word", F.col("word") + F.col("i"))
    kept = single.groupBy("window").agg(F.min(F.struct("doc", "word")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    # Of a class's first occurrence, only some windows may occur earlier.
    part = single.join(kept.drop("n"), "window").where(_is_later("doc", "word", "kept"))
    part = part.groupBy("set").agg(F.min("i").alias("low"), F.max("i").alias("high"))
    known = stored(classes.join(part, "set", "left").where("n > 1 or low is not null").select("set", "first", "low", "high"), "known-windows")
    again = found.select("set", "doc", "word", "words").join(known, "set")
    whole = _is_later("doc", "word", "first")
    return again.where(whole | F.col("low").isNotNull()).select(
        "doc",
        F.when(whole, F.col("word")).otherwise(F.col("word") + F.col("low")).alias("word"),
        F.when(whole, F.col("words")).otherwise(F.col("high") - F.col("low") + WINDOW).alias("words"),
    )


def _repeated_paragraphs(found: DataFrame, percent: int) -> DataFrame:
    """``doc``, ``word`` and ``words`` of paragraphs that are nearly the same as an earlier one."""
    named = found.withColumn("id", F.xxhash64("doc", "word"))
    groups = group_near_duplicates(named.select(F.col("id").alias("doc_id"), "text"), percent=percent)
    groups = groups.select(F.col("doc_id").alias("id"), F.col("component_id").alias("group")).distinct()
    placed = stored(named.select("id", "doc", "word", "words").join(groups, "id").drop("id"), "paragraph-groups")
    occurrence = F.struct("doc", "word")
    kept = placed.groupBy("group").agg(F.min(occurrence).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return placed.join(kept, "group").where(occurrence != F.col("kept")).select("doc", "word", "words")


def _cut_out(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Each text without its repeated parts that are long enough."""
    words = split_words(texts)
    out = []
    for row, (text, spans) in enumerate(zip(texts, repeated)):
        if not text.is_valid or not spans.is_valid:
            out.append(text.as_py())
            continue
        begin, length = (spans.values.field(name).to_numpy() for name in ("word", "words"))
        order = np.argsort(begin)
        begin, end = begin[order], np.maximum.accumulate((begin + length)[order])
        new = np.append(True, begin[1:] - end[:-1] >= _GAP)
        begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:], len(new)) - 1]
        # A removed part goes up to the next word.
        start = np.append(words.start[words.first[row] : words.first[row + 1]], words.offset[row + 1]) - words.offset[row]
        end = np.minimum(end, len(start) - 1)  # another text may have the same id
        data, at, parts = text.as_buffer().to_pybytes(), 0, []
        for a, b in zip(begin, end):
            if b - a >= _PASSAGE_WORDS:
                parts.append(data[at : start[a]])
                at = start[b]
        out.append(b"".join([*parts, data[at:]]).decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with all their columns; ``text`` lacks passages that an earlier document has.

    A passage is repeated where each twelve words in a row occur earlier, whatever
    the line breaks and the case of A-Z, and where a line shares ``percent`` of the
    five-word shingles that it or an earlier line has. Up to four words between two
    such parts belong to it. The occurrence in the document with the smallest
    ``doc_id`` stays, the first one there. Passages are removed from 24 words on; a
    text that only repeats others becomes empty. Null and empty texts and documents
    without an id stay as they are. Of rows that repeat an id, all lose the passages
    that one of them repeats.
    """
    repeated = KeyFilter(stored(_repeated_keys(docs), "repeated-keys"))
    found = stored(_candidates(docs, repeated), "repeated-parts")
    again = _repeated_windows(found.where("set is not null")).union(_repeated_paragraphs(found.where("text is not null"), percent))
    spans = again.groupBy("doc").agg(
        F.collect_list(F.struct("word", "words")).alias("spans"), (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("reach")
    )
    spans = stored(spans.where(F.col("reach") >= _PASSAGE_WORDS), "spans")

    # Only texts that may change go through the join.
    touched = KeyFilter(spans.select(F.xxhash64("doc")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    rows = rows.withColumn("touched", touched.may_contain(F.xxhash64("id")))
    changed = rows.where("touched").join(spans, F.col("id") == F.col("doc"), "left")
    text = F.arrow_udf(_cut_out, "string")(F.col("row.text"), F.col("spans"))
    changed = changed.select(F.col("row").withField("text", text).alias("row"))
    return rows.where("not touched").select("row").union(changed).select("row.*")
