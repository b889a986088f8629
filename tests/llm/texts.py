"""Made-up documents for the tests: random words, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, root string"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(words))


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]], source: str | None = "s") -> DataFrame:
    """Documents with two more columns, named like columns that operators add."""
    rows = [(i, t, "en", source, len(t or ""), "own", "own") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, one word, non-ASCII blanks, one very long word, a repeated row, no id.
ODD = [(1001, None), (1002, ""), (1003, " \t\n "), (1004, "one"), (1005, "é ü　中"), (1006, "x" * 70_000), (1004, "one"), (None, "no id")]
