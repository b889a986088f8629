"""Find documents with the same text through recipes of content-defined chunks.

Texts are cut where their own words say so, so that equal passages give equal
chunks wherever they stand. Each distinct chunk moves once, to make sure that no
other chunk has its identifier. From then on a document is the ordered list of
its chunks' identifiers, a few bytes for every hundred of text, and only these
lists are shuffled and compared. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
LEAST, MOST = 500, 8000  # characters in a chunk
#: A chunk ends with the first sentence after its least length, or at its greatest length.
CHUNK = rf"(?s).{{{LEAST},{MOST - 1}}}?[.!?。！？]|.{{1,{MOST}}}"

COMMON_GROUPS = 1000  # groups of equal texts with at least one row in so many are joined without a shuffle

#: Identifiers to try, from short to long. A chunk itself can't be mistaken for another one.
IDENTIFIERS: list[Callable[[Column], Column]] = [F.md5, lambda chunk: F.sha2(chunk, 512), lambda chunk: chunk]


def normalised(text: Column) -> Column:
    """A text with every run of ASCII blanks as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def chunks(text: Column) -> Column:
    """The pieces of a text, in order; joined, they give the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _tell_apart(docs: DataFrame, identify: Callable[[Column], Column]) -> bool:
    """Whether no two different chunks of all texts have one identifier."""
    each = docs.select(F.explode(chunks(normalised(F.col("text")))).alias("chunk"))
    distinct = each.select(identify(F.col("chunk")).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def group_equal_texts(docs: DataFrame, identifiers: list[Callable[[Column], Column]] = IDENTIFIERS) -> DataFrame:
    """One row per document: which one of its equals stays.

    Texts are equal if they are the same once each run of blanks is one space.
    Returns ``doc_id``; ``keep_id``, the smallest id among equal texts;
    ``group_size``, their number; ``kept``, true for one row of each group;
    ``text_sha256`` of the text with single spaces; and ``n_chunks``.

    Null and empty texts are equal. Rows without an id count, but stay only if no
    row of their group has one. Of rows that repeat both id and text one is kept.
    An empty table gives an empty result, and other columns are ignored.
    """
    identify = next(f for f in identifiers if f is identifiers[-1] or _tell_apart(docs, f))
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    recipes = stored(
        text.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), identify).alias("recipe"),
        ),
        "recipes",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    repeated = recipes.groupBy("recipe").agg(first, F.count("*").alias("size")).where("size > 1")
    repeated = stored(repeated, "repeated-recipes")
    # At most so many groups hold that share of all rows. Their rows stay where they are; the others meet by recipe.
    is_common = F.col("size") * COMMON_GROUPS >= recipes.count()
    common = F.broadcast(repeated.where(is_common))
    grouped = recipes.join(common, "recipe").unionByName(
        recipes.join(common, "recipe", "left_anti").join(repeated.where(~is_common), "recipe", "left")
    )
    return grouped.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )
