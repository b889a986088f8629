"""Blocked Bloom filters of hashed keys, to drop rows before a join.

All bits of a key lie in one 64-bit block, so a test reads one number. The
filter's size is bounded: with more keys than it is made for, it lets more rows
through, and the exact join behind it still gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 6  # set per key
_BITS_PER_KEY = 16
MOST_BLOCKS = 1 << 22  # 32 MB


def _place(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hashed key, and its bits there."""
    keys = keys.view(np.uint64)
    mask = np.zeros(len(keys), dtype=np.uint64)
    for i in range(_BITS):
        mask |= np.uint64(1) << (keys >> np.uint64(6 * i) & np.uint64(63))
    return ((keys >> np.uint64(6 * _BITS)) % np.uint64(blocks)).astype(np.int64), mask.view(np.int64)


class KeyFilter:
    """A filter shared with all tasks, built from a table with one column of 64-bit hashes."""

    def __init__(self, hashed: DataFrame) -> None:
        blocks = self.blocks = min(MOST_BLOCKS, hashed.count() * _BITS_PER_KEY // 64 + 1)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, mask = _place(batch.column(0).to_numpy(), blocks)
                yield pa.record_batch({"block": pa.array(block), "mask": pa.array(mask)})

        table = np.zeros(blocks, dtype=np.int64)
        masks = hashed.mapInArrow(place, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask"))
        filled = masks.toArrow()  # at most MOST_BLOCKS rows
        table[filled["block"].to_numpy()] = filled["mask"].to_numpy()
        self._table = hashed.sparkSession.sparkContext.broadcast(table)

    def test(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that aren't in the table; true for the others and a few more."""
        block, mask = _place(keys, self.blocks)
        return self._table.value[block] & mask == mask

    def may_contain(self, key: Column) -> Column:
        """``test`` for a column of non-null hashes."""
        return F.arrow_udf(lambda keys: pa.array(self.test(keys.to_numpy())), "boolean")(key)

    def may_contain_each(self, keys: Column) -> Column:
        """``test`` for each element of a non-null array of hashes."""

        def each(hashed: pa.Array) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(hashed.value_lengths().to_numpy())])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.test(hashed.flatten().to_numpy())))

        return F.arrow_udf(each, "array<boolean>")(keys)
