"""Pack documents into training sequences of one length.

Lengths decide where a piece can go, so the plan is made on the histogram of
piece lengths: at most ``capacity`` numbers, however many documents there are.
For the longest length with pieces left, sums of one, two and three lengths
that fill the gap exactly are looked up by their complement and used as often
as their pieces last. What has no exact filling is then packed best-fit.
Spark cuts the documents, ranks pieces of equal length and gives each its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import append_id, word_encoder
from ledgerloom.llm.words import slices


class LengthPlan:
    """Which lengths share a sequence, and how many sequences are alike.

    ``rows`` has (length, first rank, copies, first sequence, offset): pieces of
    that length from that rank on go, ``copies`` to a sequence, to that sequence
    and those after it, at that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._left = [0] * (capacity + 1)
        self._used = [0] * (capacity + 1)
        self._present = 0  # bit l: pieces of length l are left
        self._mirror = 0  # bit capacity - l: the same
        for length, count in counts.items():
            self._add(length, count)
        for exact in (True, False):
            for length in range(capacity, 0, -1):
                while self._left[length]:
                    fill = self._fill(length, exact)
                    if fill is None:
                        break
                    self._emit(fill)

    def _add(self, length: int, count: int) -> None:
        self._left[length] += count
        bit, mirrored = 1 << length, 1 << (self.capacity - length)
        if self._left[length]:
            self._present |= bit
            self._mirror |= mirrored
        else:
            self._present &= ~bit
            self._mirror &= ~mirrored

    def _pair(self, gap: int) -> list[int] | None:
        """Two lengths left that sum to ``gap``, the larger as large as possible."""
        both = self._present & (self._mirror >> (self.capacity - gap))
        if gap % 2 == 0 and self._left[gap // 2] < 2:
            both &= ~(1 << (gap // 2))
        return [both.bit_length() - 1, gap - both.bit_length() + 1] if both else None

    def _complement(self, gap: int) -> list[int] | None:
        """Up to three lengths left that sum to ``gap``."""
        if gap == 0:
            return []
        if self._left[gap]:
            return [gap]
        if pair := self._pair(gap):
            return pair
        largest = self._largest(gap - 2)
        while largest * 3 >= gap:
            self._add(largest, -1)
            pair = self._pair(gap - largest)
            self._add(largest, 1)
            if pair:
                return [largest, *pair]
            largest = self._largest(largest - 1)
        return None

    def _largest(self, most: int) -> int:
        """The largest length left up to ``most``, or 0."""
        return max(0, (self._present & ((2 << most) - 1)).bit_length() - 1) if most > 0 else 0

    def _fill(self, length: int, exact: bool) -> list[int] | None:
        """The lengths of a sequence that begins with ``length``."""
        taken, gap = [length], self.capacity - length
        self._add(length, -1)
        while (rest := self._complement(gap)) is None and not exact and (best := self._largest(gap)):
            taken.append(best)
            gap -= best
            self._add(best, -1)
        for one in taken:
            self._add(one, 1)
        return None if exact and rest is None else taken + (rest or [])

    def _emit(self, lengths: list[int]) -> None:
        """Use this combination until one of its lengths runs out."""
        copies = Counter(lengths)
        times = min(self._left[length] // n for length, n in copies.items())
        offset = 0
        for length, n in copies.items():
            self.rows.append((length, self._used[length], n, self.sequences, offset))
            self._used[length] += n * times
            self._add(length, -n * times)
            offset += n * length
        self.sequences += times


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of a document, with its rank among pieces of equal length in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in slices(batches):
            ids, begins = append_id(*word_encoder(tokenizer).encode(batch.column("text")), end_id)
            ids = ids.astype("<u4", copy=False)
            total = np.diff(begins)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(total[row] - start, capacity)
            at = begins[row] + start
            by_length = np.argsort(length, kind="stable")
            ordered = length[by_length]
            rank = np.empty(len(row), dtype=np.int64)
            rank[by_length] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(at, length)], pa.int64()),
                    "task": pa.array(np.full(len(row), task), pa.int32()),
                    "rank": pa.array(rank),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document, with ``end_id`` after it, in a sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers,
    ``sequence_id`` and ``offset`` in the sequence. Null and empty texts are a
    piece of one id. Repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most `capacity` rows
    plan = LengthPlan({row["length"]: row["n"] for row in histogram}, capacity)
    rows = np.array(sorted(plan.rows), dtype=np.int64).reshape(-1, 5)
    lengths, first_rank = rows[:, 0].copy(), rows[:, 1].copy()

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(before, ["task", "length"]).select(*columns, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = np.empty(len(length), dtype=np.int64)
            for one in np.unique(length):
                low, high = np.searchsorted(lengths, [one, one + 1])
                same = length == one
                found[same] = low + np.searchsorted(first_rank[low:high], rank[same], side="right") - 1
            _, first, copies, sequence, offset = rows[found].T
            yield pa.record_batch(
                {c: batch.column(c) for c in columns}
                | {
                    "sequence_id": pa.array(sequence + (rank - first) // copies),
                    "offset": pa.array(offset + (rank - first) % copies * length),
                }
            )

    kinds = ", ".join(f"{c} {ranked.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
