"""Search written token files in their compressed form.

Each task opens one shard's wavelet matrix and answers from its planes and running
counts. Only documents asked for are turned back into ids, and no shard as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.token_index import WaveletMatrix

_AT_ONCE = 1 << 16  # occurrences, or ids, in one batch


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WaveletMatrix, pa.Array, np.ndarray]]:
    """The matrix, the documents' ids and where each document begins, with the end of the last one."""
    for batch in batches:
        for i in range(batch.num_rows):
            begins = np.concatenate([[0], np.cumsum(batch.column("lengths")[i].values.to_numpy())])
            planes, ranks = (batch.column(c)[i].as_py() for c in ("planes", "ranks"))
            yield WaveletMatrix(int(begins[-1]), planes, ranks), batch.column("doc_ids")[i].values, begins


def _id_type(shards: DataFrame) -> str:
    return shards.schema["doc_ids"].dataType.elementType.simpleString()


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often an id occurs in each document that has it: ``doc_id`` and ``n``. An id that no document has gives no rows."""
    shards = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, names, begins in _shards(batches):
            if matrix.count(token):
                n = np.array([matrix.count(token, a, b) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())])
                held = np.flatnonzero(n)
                yield pa.record_batch({"doc_id": names.take(pa.array(held)), "n": pa.array(n[held], pa.int64())})

    return shards.mapInArrow(count, f"doc_id {_id_type(shards)}, n long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id: ``doc_id`` and ``at``, its place in the document from 0."""
    shards = spark.read.parquet(path)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, names, begins in _shards(batches):
            for first in range(0, matrix.count(token), _AT_ONCE):
                places = matrix.places(token, first, first + _AT_ONCE)
                row = np.searchsorted(begins, places, side="right") - 1
                yield pa.record_batch({"doc_id": names.take(pa.array(row)), "at": pa.array(places - begins[row])})

    return shards.mapInArrow(find, f"doc_id {_id_type(shards)}, at long")


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int | str], start: int = 0, end: int | None = None) -> DataFrame:
    """The ids of a few documents, from place ``start`` up to ``end``: ``doc_id`` and ``ids``.

    Documents that the files don't hold give no row; rows that repeat an id give one each.
    """
    shards, wanted = spark.read.parquet(path), list(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, names, begins in _shards(batches):
            held = pc.is_in(names, value_set=pa.array(wanted, names.type))
            for row in np.flatnonzero(held.to_numpy(zero_copy_only=False)).tolist():
                length = int(begins[row + 1] - begins[row])
                places = range(length)[start:end]
                ids = [matrix.access(int(begins[row]) + at) for at in places]
                yield pa.record_batch({"doc_id": names.slice(row, 1), "ids": pa.array([ids], pa.list_(pa.int64()))})

    return shards.mapInArrow(read, f"doc_id {_id_type(shards)}, ids array<long>")
