"""Global order without a single task.

Spark deals the rows to ranges of their order and sorts each range in a task of
its own. The ranges are written with each row's place, so that later steps see
one order whatever happens to executors. What a row needs to know of the ranges
before its own comes from one row per range, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.intermediate import stored

#: ``monotonically_increasing_id`` is the partition, shifted by so many bits, plus the row's place in it.
_PLACE_BITS = 33


def in_ranges(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` written in ascending ranges, with ``_range`` and ``_place``, its place there from 0.

    Rows that are equal in ``order_by`` may be in several ranges, so a value that
    many rows share doesn't fill one task. ``df`` has to return its rows in the
    same order when it is read again, as stored tables do.
    """
    ties = df.withColumn("_tie", F.monotonically_increasing_id())
    dealt = ties.repartitionByRange(*order_by, F.col("_tie")).sortWithinPartitions(*order_by, "_tie").drop("_tie")
    placed = stored(dealt.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    return placed.select(
        *df.columns,
        F.shiftright("_at", _PLACE_BITS).alias("_range"),
        F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place"),
    )


def _before(ranges: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """For each range, the sum of each value over all ranges before it. One small row per range."""
    sums = ranges.groupBy("_range").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sums.select("_range", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in values)))


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """``df`` with a column ``name``: 1, 2, 3, ... in the order of ``order_by``, without gaps.

    Rows equal in ``order_by`` are numbered in any order. ``df`` as for ``in_ranges``.
    """
    ranges = in_ranges(df, order_by)
    before = _before(ranges, {"_rows": F.lit(1)})
    return ranges.join(before, "_range").select(*df.columns, (F.col("_rows") + F.col("_place") + 1).alias(name))


def assign_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """``df`` with a first column ``name``: 1 to N without gaps or repeats, ascending by ``order_by``, null first.

    Equal rows in ``order_by`` go by the other columns, so the same rows always get
    the same keys. ``df`` is computed once and may come from joins.
    """
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *(c for c in df.columns if c not in order_by)]]
    return number_rows(stored(df, "unnumbered"), order, name).select(name, *df.columns)


def running_sums(df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column], rank: str) -> DataFrame:
    """``df`` with ``rank``, its rows' number in ascending order, and for each name in ``sums`` the sum up to the row.

    Rows must differ in ``order_by``; null comes first.
    """
    ranges = in_ranges(df, [F.col(c).asc_nulls_first() for c in order_by])
    before = _before(ranges, {"_rows": F.lit(1), **{f"_before_{name}": value for name, value in sums.items()}})
    so_far = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    within = {name: F.coalesce(F.sum(value).over(so_far), F.lit(0)) for name, value in sums.items()}
    return ranges.withColumns(within).join(before, "_range").select(
        *df.columns,
        (F.col("_rows") + F.col("_place") + 1).alias(rank),
        *((F.col(f"_before_{name}") + F.col(name)).alias(name) for name in sums),
    )


def next_in_group(df: DataFrame, group: Column, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``, the ``value`` of the next row of its group in the order of ``order_by``, null first.

    The last row of a group has null. A group may be spread over many ranges, and
    nulls are a group. ``df`` as for ``in_ranges``.
    """
    grouped = df.withColumn("_group", group)
    ranges = in_ranges(grouped, [F.col(c).asc_nulls_first() for c in ["_group", *order_by]])
    row = F.struct("_group", F.col(value).alias("value"))
    firsts = ranges.where("_place = 0").select("_range", row.alias("_first"))
    after = firsts.select("_range", F.lead("_first").over(Window.orderBy("_range")).alias("_after"))  # one row per range
    following = F.lead(row).over(Window.partitionBy("_range").orderBy("_place"))
    found = ranges.withColumn("_next", following).join(F.broadcast(after), "_range").withColumn("_next", F.coalesce("_next", "_after"))
    return found.select(*df.columns, F.when(F.col("_next._group").eqNullSafe(F.col("_group")), F.col("_next.value")).alias(name))
