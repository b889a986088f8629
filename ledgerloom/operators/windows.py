"""Window operators: latest row per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col
from ledgerloom.operators.ranges import next_in_group


def keep_latest(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep the first whole row per key under ``order_by`` then ``tie_break``
    (ascending, NULL first), so ties give one repeatable row.

    Planned as a top-1 window: Spark inserts a partial ``WindowGroupLimit``
    before the exchange, so repeated keys are cut down map-side.
    """
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(
        *order_by, *[F.col(c).asc_nulls_first() for c in tie_break]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def derive_validity(
    df: DataFrame, group: ColumnOrName, start: str, end: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Rebuild an inclusive end date: the next version's start minus one day,
    NULL for the last version of its group (or when the next start is NULL).

    Versions are ordered by ``start`` (NULL first) then ``tie_break``; NULL
    groups form one group. ``end`` is replaced in place (or added) as a date.
    A group with very many versions is spread over tasks.
    """
    out = next_in_group(df, as_col(group), [start, *tie_break], start, "_next_start")
    next_end = F.date_sub(F.col("_next_start").cast("date"), 1)
    return out.withColumn(end, next_end).drop("_next_start")
