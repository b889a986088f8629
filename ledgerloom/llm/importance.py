"""Draw documents that read like a target: importance resampling over hashed word runs.

Runs of one to three words are counted in hashed buckets, for the corpus and for
the target texts. A bucket's gain says how much likelier the target has it; a
document's weight is the sum of its runs' gains. Noise from the document's id turns
the highest scores into a draw in proportion to the weights. The lowest score drawn
is found by halving its range, with an exact count over the stored scores for each
step, so nothing is sorted but the documents drawn.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import slices, text_bytes
from ledgerloom.operators.ranges import number_rows

LONGEST = 3  # words in a run
_STEPS = 16  # parts into which one count divides a range: four halvings at once
_LONG_WORD = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True  # 0-9, a-z, all beyond ASCII


def _byte_table() -> np.ndarray:
    """What the CRC-32 of the zlib format makes of each last byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def _after(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given for each byte of them."""
    return table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]


def _zero_tables() -> list[np.ndarray]:
    """What 1, 2, 4, 8, ... zero bytes make of a checksum before them."""
    each = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    tables = [_BYTES[each & 255] ^ each >> 8]
    for _ in range(31):
        tables.append(_after(tables[-1], tables[-1]))
    return tables


_BYTES = _byte_table()
_ZEROS = _zero_tables()


def join_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from those of their parts; ``length`` is that of the second, in bytes."""
    first = first.copy()
    for i in range(int(length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(length >> i & 1)
        first[rows] = _after(_ZEROS[i], first[rows])
    return first ^ second


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, all words' next bytes at a time; very long words go one by one."""
    crc = np.full(len(start), 0xFFFFFFFF, dtype=np.uint32)
    left = np.flatnonzero(length <= _LONG_WORD)
    at = 0
    while len(left):
        crc[left] = _BYTES[(crc[left] ^ data[start[left] + at]) & 255] ^ crc[left] >> 8
        at += 1
        left = left[length[left] > at]
    crc = ~crc
    for i in np.flatnonzero(length > _LONG_WORD):
        crc[i] = zlib.crc32(data[start[i] : start[i] + length[i]])
    return crc


def word_runs(texts: pa.Array, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each text's number of words, and for each length of run the rows and buckets of all runs."""
    data, offset = text_bytes(texts)
    data = _LOWER[data]
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offset[(offset > 0) & (offset < len(data))]  # a word ends with its text
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offset)
    n_words = np.diff(first)
    row = np.repeat(np.arange(len(n_words)), n_words)
    crc = checksums(data, start, end - start)
    length = end - start + 1
    spaced = join_checksums(np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32), crc, length - 1)
    runs = [(row, crc % buckets)]
    for size in range(2, LONGEST + 1):
        crc = join_checksums(crc[:-1], spaced[size - 1 :], length[size - 1 :])
        whole = row[: len(crc)] == row[size - 1 :]
        runs.append((row[: len(crc)][whole], crc[whole] % buckets))
    return n_words, runs


def count_runs(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall in each bucket. A task returns one row for each of its buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            for _, bucket in word_runs(batch.column("text"), buckets)[1]:
                total += np.bincount(bucket, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found), "n": pa.array(total[found])})

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most one row per bucket
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target has a run of each bucket, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (t.dtype.type(corpus.sum()) + buckets) / ((s + 1) * (t.dtype.type(target.sum()) + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all runs of words."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in slices(batches):
            n_words, runs = word_runs(batch.column("text"), len(gains))
            weight, n_features = np.zeros((2, len(n_words)), dtype=np.int64)
            for row, bucket in runs:
                ends = np.concatenate([[0], np.cumsum(gains[bucket])])
                first = np.searchsorted(row, np.arange(len(n_words) + 1))
                weight += np.diff(ends[first])
                n_features += np.diff(first)
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_features), pa.array(weight)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return docs.select("doc_id", "text").mapInArrow(add, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel variate that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def last_of_first(rows: DataFrame, keys: Sequence[str], n: int) -> list[int]:
    """The keys up to which ``rows`` has exactly ``n`` rows, in ascending order of its integer columns ``keys``.

    Each key's range is narrowed by counts over all rows that are still tied. The
    list stops before keys that aren't needed, since all tied rows belong to the ``n``.
    """
    found: list[int] = []
    for key in keys:
        low, high, at_high = rows.agg(F.min(key), F.max(key), F.count("*")).first()
        below = 0
        while low < high:
            points = sorted({low + (high - low) * i // _STEPS for i in range(_STEPS)})
            counts = [below, *rows.agg(*(F.count_if(F.col(key) <= point) for point in points)).first(), at_high]
            i = bisect_left(counts, n, lo=1)
            low, high = [low, *(point + 1 for point in points)][i - 1], [*points, high][i - 1]
            below, at_high = counts[i - 1], counts[i]
        found.append(low)
        if at_high == n:
            break
        rows, n = rows.where(F.col(key) == low), n - below
    return found


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Every document with its score, and its ``rank`` among those drawn to resemble ``target``.

    Both tables have a column ``text``; ``doc_id`` is an integer. Words are runs of digits, letters and all
    characters beyond ASCII; A-Z count as a-z. Of the documents with ``least_words``
    words, the highest ``percent`` of scores are drawn and ranked 1, 2, 3, ...; the
    others have a null rank. Equal scores go by the smaller ``doc_id``, no id last.

    Returns ``doc_id``, ``n_words``, ``n_features`` (runs of one to three words),
    ``weight``, ``score`` and ``rank``. Null and empty texts have no words and weigh
    nothing. Repeated rows are drawn one by one. Without target texts, or without
    documents, the result is still defined. Other columns are ignored.
    """
    gains = bucket_gains(count_runs(docs, buckets), count_runs(target, buckets))
    scored = weigh(docs, gains).withColumns(
        {
            "score": F.col("weight") + noise(F.col("doc_id"), seed),
            "no_id": F.col("doc_id").isNull().cast("long"),
            "id": F.coalesce("doc_id", F.lit(0)).cast("long"),
            "row": F.monotonically_increasing_id(),
        }
    )
    scored = stored(scored.withColumn("from_top", -F.col("score")), "scores")
    eligible = F.col("n_words") >= least_words
    result = ["doc_id", "n_words", "n_features", "weight", "score"]
    n = scored.where(eligible).count() * percent // 100
    if not n:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    keys = ["from_top", "no_id", "id", "row"]
    last = last_of_first(scored.where(eligible), keys, n)
    drawn = eligible & (F.struct(*keys[: len(last)]) <= F.struct(*(F.lit(value).cast("long") for value in last)))
    ranked = number_rows(scored.where(drawn), [F.col(key) for key in keys], "rank")
    return ranked.select(*result, "rank").union(scored.where(~drawn).select(*result, F.lit(None).cast("long")))
