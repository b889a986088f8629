"""The corpus operators over the tables of a data folder, ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.exact_dedup import group_equal_texts
from ledgerloom.llm.importance import draw_like
from ledgerloom.llm.length_histogram import length_histogram
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_dedup import group_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import judge_quality
from ledgerloom.llm.storage import new_folder
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.token_index import read_token_index, write_token_index
from ledgerloom.llm.tokens import default_tokenizer
from ledgerloom.llm.toxicity import learn_toxicity, score_toxicity
from ledgerloom.llm.url_filter import filter_urls
from ledgerloom.llm.vector_dedup import group_near_vectors

#: Rules for the pages of the crawl, longest first to win.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, sources weighing 3, 1, 2 in turn."""
    mixed = mix_sources(documents(spark, data_dir), weights=[3, 1, 2], share=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return length_histogram(documents(spark, data_dir), default_tokenizer())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), default_tokenizer(), capacity=2048, end_id=0)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as searchable token files and list the documents they hold."""
    docs = documents(spark, data_dir)
    path = new_folder(docs, "token-index")
    write_token_index(docs, path, default_tokenizer(), end_id=1)
    return read_token_index(spark, path)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that each page's URL falls under, and whether it may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like text rather than junk."""
    return judge_quality(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return group_near_duplicates(documents(spark, data_dir), size=3, percent=85)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels to learn from, without the third that is held out for measuring."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, toxicity_labels(spark, data_dir)))
    return scored.select("row.doc_id", "score", "predicted").select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.93)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts of the corpus, each passage only where it occurs first."""
    return remove_repeated_passages(documents(spark, data_dir)).select("doc_id", "text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most, and which one stays."""
    return group_equal_texts(documents(spark, data_dir))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the longer documents, drawn to read like the benchmark's texts."""
    return draw_like(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
