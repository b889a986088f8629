"""Token ids on disk as one wavelet matrix per shard.

A shard is one Parquet file with one row. It keeps whole documents in id order,
and their tokens as one bit plane per bit of an id, highest first; each plane
orders the next by its bits. Planes and a small table of running counts answer
``access``, ``count`` and ``select`` without decoding the rest of the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import append_id, word_encoder
from ledgerloom.llm.words import slices

SHARD_TOKENS = 2 << 20
_BLOCK = 512  # bits between two running counts
_ONES = np.array([bin(byte).count("1") for byte in range(256)], dtype=np.uint8)


def _integer(bits: int) -> type:
    """The smaller the numbers, the faster they are put in order."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of token ids that can be searched in its compressed form."""

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]) -> None:
        self.length = length
        self.planes = [np.frombuffer(plane, dtype=np.uint8) for plane in planes]
        self.ranks = [np.frombuffer(rank, dtype="<u4") for rank in ranks]
        self.zeros = [length - int(rank[-1]) for rank in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks = [], []
        ids = ids.astype(_integer(bits))
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            blocks = np.add.reduceat(_ONES[plane], np.arange(0, len(plane), _BLOCK // 8), dtype=np.int64) if len(plane) else []
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' orders are undone from the last to the first."""
        ids = np.zeros(self.length, dtype=_integer(len(self.planes)))
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, plane = at // _BLOCK, self.planes[level]
        whole = int(self.ranks[level][block]) + int(_ONES[plane[block * _BLOCK // 8 : at // 8]].sum())
        return whole + (int(_ONES[plane[at // 8] & ((1 << at % 8) - 1)]) if at % 8 else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level][at // 8]) >> (at % 8) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences of a stretch stand below the last plane."""
        for level in range(len(self.planes)):
            low, high = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in a stretch."""
        low, high = self._range(token, start, self.length if end is None else end)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The position of a token's ``nth`` occurrence, from 0."""
        low, high = self._range(token, 0, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(f"token {token} occurs {high - low} times")
        at = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            at = self._select_bit(level, at - self.zeros[level] if one else at, one)
        return at

    def _select_bit(self, level: int, nth: int, one: bool) -> int:
        low, high = 0, self.length  # the last position with `nth` such bits before it
        while low < high - 1:
            middle = (low + high) // 2
            ones = self._rank(level, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= nth else (low, middle)
        return low

    def places(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The positions of a token's occurrences from the ``first`` up to the ``last``, in order."""
        low, high = self._range(token, 0, self.length)
        at = np.arange(low, high)[first:last]
        for level in range(len(self.planes) - 1, -1, -1):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            at = self._select_bits(level, at - self.zeros[level] if one else at, one)
        return at

    def _select_bits(self, level: int, nth: np.ndarray, one: bool) -> np.ndarray:
        """``_select_bit`` for ascending numbers. Only the blocks that hold those bits are unpacked."""
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * _BLOCK, self.length) - before
        block = np.searchsorted(before, nth, side="right") - 1
        plane, out = self.planes[level], np.empty_like(nth)
        plane = np.pad(plane, (0, -len(plane) % (_BLOCK // 8))).reshape(-1, _BLOCK // 8)
        for i in range(0, len(nth), 4096):
            part = slice(i, i + 4096)
            held, row = np.unique(block[part], return_inverse=True)
            seen = np.cumsum(np.unpackbits(plane[held], axis=1, bitorder="little") == one, axis=1, dtype=np.int16)
            left = nth[part] - before[block[part]]
            out[part] = block[part] * _BLOCK + (seen[row] <= left[:, None]).sum(axis=1)
        return out


def write_token_index(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, bits: int = 16, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode documents, ``end_id`` after each, and write them in id order as shards under ``path``.

    A shard closes at ``shard_tokens`` tokens, and later only to keep a document
    whole. ``bits`` must hold the largest id. Null texts are empty; null ids come
    first; repeated rows are written as often as they occur.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        names: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            if int(ids.max()) >> bits:
                raise ValueError(f"token id {ids.max()} needs more than {bits} bits")
            matrix = WaveletMatrix.build(ids, bits)
            return pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int64()),
                    "doc_ids": pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(names[0].type)),
                    "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                    "planes": pa.array([[plane.tobytes() for plane in matrix.planes]], pa.list_(pa.binary())),
                    "ranks": pa.array([[rank.tobytes() for rank in matrix.ranks]], pa.list_(pa.binary())),
                }
            )

        for batch in slices(batches):
            ids, begins = append_id(*word_encoder(tokenizer).encode(batch.column("text")), end_id)
            names.append(batch.column("doc_id"))
            lengths.append(np.diff(begins))
            parts.append(ids)
            held += len(ids)
            if held >= shard_tokens:
                yield close()
                shard, held = shard + 1, 0
                names, lengths, parts = [], [], []
        if parts:
            yield close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, doc_ids array<{kind}>, lengths array<long>, planes array<binary>, ranks array<binary>"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(build, schema)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an index: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("lengths")[i].values.to_numpy()
                planes, ranks = (batch.column(c)[i].as_py() for c in ("planes", "ranks"))
                ids = WaveletMatrix(int(lengths.sum()), planes, ranks).decode().astype("<u4")
                begins = np.cumsum(lengths) - lengths
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_ids")[i].values,
                        "shard": pa.array(np.full(len(lengths), batch.column("shard")[i].as_py())),
                        "start": pa.array(begins),
                        "n_tokens": pa.array(lengths),
                        "ids_crc32": pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(begins, lengths)], pa.int64()),
                    }
                )

    documents = shards.mapInArrow(decode, f"doc_id {kind}, shard long, start long, n_tokens long, ids_crc32 long")
    sizes = shards.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
