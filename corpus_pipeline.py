"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one reads: all
columns of ``docs``, whatever their names, up to the last stage. Null and blank texts
and rows without an id pass until the mix, which takes documents with words only. Rows
that repeat an id stay rows of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import take_mixed
from ledgerloom.llm.near_dedup import group_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import documents, toxicity_labels
from ledgerloom.llm.storage import stored
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.tokens import default_tokenizer
from ledgerloom.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model fitted on the labelled ones."""
    scored = score_toxicity(docs, learn_toxicity(docs, toxicity_labels(spark, data_dir)))
    return scored.where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    others = stored(group_near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("duplicate")), "duplicates")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(others, F.col("row.doc_id") == F.col("duplicate"), "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; ``n_chars``, if there is one, follows."""
    shorter = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 3, 1, 2 in turn, none more than doubled."""
    return take_mixed(docs, weights=[3, 1, 2], share=1.0, most_copies=2)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document in training sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each one's result written before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
