"""Exact distribution of document lengths in tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import word_encoder
from ledgerloom.llm.words import slices

_BLOCK = 1024  # lengths summed within one window group


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` of each document, without its id; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, begins = word_encoder(tokenizer).encode(batch.column("text"))
            yield pa.record_batch({"n_tokens": pa.array(begins[1:] - begins[:-1], pa.int64())})

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each document length that occurs, seen as a context limit.

    ``n_docs`` documents have exactly ``n_tokens`` tokens; ``n_longer`` have
    more. ``tokens_within`` are those of the documents that fit the limit,
    ``tokens_truncated`` what remains if every longer one is cut to it.
    ``share_within`` is the share of documents that fit, so the smallest
    ``n_tokens`` whose share reaches q is the q-quantile. For a limit between
    two rows, take the lower row and add (limit - n_tokens) * n_longer to
    ``tokens_truncated``. Null and empty texts count as length 0; an empty
    table gives no rows.
    """
    counts = stored(token_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    tokens = F.col("n_tokens") * F.col("n_docs")
    # Sums over whole blocks first, so that no window group grows with the longest text.
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("docs_total"),
    )
    so_far = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    within = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        "docs_total",
        (F.col("docs_before") + F.sum("n_docs").over(so_far)).alias("docs_within"),
        (F.col("tokens_before") + F.sum(tokens).over(so_far)).alias("tokens_within"),
    )
    longer = F.col("docs_total") - F.col("docs_within")
    return within.select(
        "n_tokens",
        "n_docs",
        longer.alias("n_longer"),
        "tokens_within",
        (F.col("tokens_within") + F.col("n_tokens") * longer).alias("tokens_truncated"),
        (F.col("docs_within") / F.col("docs_total")).alias("share_within"),
    )
