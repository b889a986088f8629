"""Mix sources of documents to target amounts of text.

Each document has an expected number of copies, the source's target over the
source's size. Its whole part is taken for certain. For the fraction,
documents are ranked by Pareto order sampling: a random number's odds divided
by the odds of the fraction. Within a source, those that rank first are taken
until their words reach the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

_RANGES = 1024  # parts of the ranking; only the one in which a source's target falls is sorted
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all words. No target exceeds ``most_copies`` times its
    source; what is cut off goes to the others by weight. In the end a target is
    the smaller of that limit and a common level times the weight, and the level
    follows from sorting sources by where they reach their limit. One task
    sees one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most_copies))
    sources = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    sources = sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    # The level if exactly the sources before this one are full; it holds from the first that isn't.
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    sources = sources.withColumn("level", F.when(level < F.col("full_at"), level))
    return sources.withColumn("level", F.first("level", ignorenulls=True).over(everything)).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def pareto_rank(draw: Column, inclusion: Column) -> Column:
    """Odds of a uniform draw over those of the inclusion probability, mapped to 0..1."""
    ratio = draw * (1 - inclusion) / ((1 - draw) * inclusion)
    return F.when(inclusion > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most_copies: float = 2.0,
    seed: int = 0,
    importance: str | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """How often to take each document so that every source's words come near its target.

    Returns one row per document: its ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken``
    (copies times size). ``importance`` names a column of positive numbers that
    make a document of a source likelier than others; without it all are equal.
    A document is taken at most ``most_copies`` times, rounded up.

    Draws depend on ``key`` and ``seed`` alone, so reruns agree. Null texts
    have size 0, null sources form a source of their own, documents without an
    id share a draw, repeated rows count separately. An empty table gives no rows.
    """
    own = F.lit(1.0) if importance is None else F.coalesce(F.col(importance).cast("double"), F.lit(1.0))
    sized = docs.select(
        key,
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        own.alias("importance"),
    )
    sized = stored(sized, "sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("importance")).alias("important_size")
    )
    important = sources.select(F.col("source").alias("of"), "important_size")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_copies)
    targets = stored(targets.join(important, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "targets")

    expected = F.least(
        F.lit(float(most_copies)),
        F.coalesce(F.try_divide(F.col("target") * F.col("importance"), F.col("important_size")), F.lit(0.0)),
    )
    draw = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    documents = (
        sized.withColumnRenamed("source", "from")
        .join(targets, F.col("from").eqNullSafe(F.col("source")))
        .withColumn("expected", expected)
        .withColumn("certain", F.floor("expected"))
        .withColumn("rank", pareto_rank(draw, F.col("expected") - F.col("certain")))
        .withColumn("range", F.least(F.floor(F.col("rank") * _RANGES), F.lit(_RANGES - 1)))
        .drop("from", "expected", "importance", "important_size")
    )
    documents = stored(documents, "ranked")

    # How many words the ranges before each one would take, if the sample went that far.
    ranges = documents.groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"), F.first("target").alias("target")
    )
    of_source = Window.partitionBy("source")
    up_to = of_source.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.select(
        F.col("source").alias("of"),
        F.col("range").alias("in"),
        (F.col("target") - F.sum("sure").over(of_source)).alias("wanted"),
        F.sum("words").over(up_to).alias("to"),
        (F.sum("words").over(up_to) - F.col("words")).alias("before"),
    )
    documents = documents.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    columns = [key, "source", "size", "source_size", "target"]
    split = (F.col("before") < F.col("wanted")) & (F.col("to") > F.col("wanted"))
    whole = documents.where(~split).withColumn("drawn", (F.col("to") <= F.col("wanted")).cast("long"))
    in_order = Window.partitionBy("source", "range").orderBy("rank", key, "size")
    reached = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    # The document that crosses the target is taken if that brings the sum nearer to it.
    parted = documents.where(split).withColumn("drawn", (reached - F.col("size") / 2 <= F.col("wanted")).cast("long"))
    drawn = whole.select(*columns, "certain", "drawn").unionByName(parted.select(*columns, "certain", "drawn"))
    copies = F.col("certain") + F.col("drawn")
    return drawn.select(*columns, copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mixed(docs: DataFrame, weights: list[float], share: float = 1.0, most_copies: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents as often as ``mix_sources`` takes them, with all their columns.

    Rows count one by one, also those that repeat an id or have none. Documents
    without words, null texts among them, add nothing to a mix and aren't taken.
    An empty table gives no rows.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    sources = numbered.select("number", "row.source", "row.text")
    copies = mix_sources(sources, weights, share, most_copies, seed, key="number").where("copies > 0 and size > 0")
    taken = numbered.join(copies.select("number", "copies"), "number")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
