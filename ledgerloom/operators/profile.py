"""Table profiles: column statistics and over-long strings."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``row_count``, ``null_count``, ``blank_count`` (empty or
    only spaces, strings only) and ``distinct_count`` (non-NULL, binary).

    Each column is read and aggregated by itself. Counting distinct values of several
    columns at once would copy every row for each of them, and keep them all in memory.
    """

    def profile(name: str, is_string: bool) -> DataFrame:
        c = F.col(name)
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"),
            F.count_if(F.trim(c) == "" if is_string else F.lit(False)).alias("blank_count"),
            F.count_distinct(c).alias("distinct_count"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")

    return functools.reduce(DataFrame.union, [profile(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields])


def long_strings(df: DataFrame, table_name: str, width: int) -> DataFrame:
    """``(table_name, column_name, value, length)`` for string values longer than
    ``width`` code points, one row per row and column; repeats kept."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, value string, length int")
    too_long = None
    for c in cols:
        cond = F.length(F.col(c)) > width
        too_long = cond if too_long is None else too_long | cond
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    )
    return (
        df.where(too_long)
        .select(pairs.alias("_p"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("_p.column_name").alias("column_name"),
            F.col("_p.value").alias("value"),
            F.length(F.col("_p.value")).alias("length"),
        )
        .where(F.col("length") > width)
    )


#: Size of a sketch, as a power of two: distinct counts are mostly (95%) within 2.6%.
SKETCH_SIZE = 12


def sketch_columns(df: DataFrame, load: str) -> DataFrame:
    """What each value of column ``load`` holds of every other column, in a form that can be merged.

    Rows are (``load``, ``column_name``, ``row_count``, ``null_count``, ``blank_count``,
    ``sketch``). One aggregation with map-side combine; a load's sketches take a few
    kilobytes a column, however many rows it has.
    """
    entries = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(f for f in df.schema.fields if f.name != load):
        c = F.col(f"`{f.name}`")
        blank = F.trim(c) == "" if isinstance(f.dataType, StringType) else F.lit(False)
        # Hashes let a sketch take any type, and count empty strings as a value.
        hashed = F.when(c.isNotNull(), F.xxhash64(c))
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_if(blank).alias(f"_b{i}")]
        aggs.append(F.hll_sketch_agg(hashed, SKETCH_SIZE).alias(f"_s{i}"))
        parts = {"column_name": F.lit(f.name), "null_count": F.col(f"_n{i}"), "blank_count": F.col(f"_b{i}"), "sketch": F.col(f"_s{i}")}
        entries.append(F.struct(*(part.alias(name) for name, part in parts.items())))
    each = df.groupBy(F.col(load).alias("load")).agg(*aggs).select("load", F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("_c"))
    return each.select("load", "_c.column_name", "row_count", "_c.null_count", "_c.blank_count", "_c.sketch")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One row per column over all loads in ``sketches``: exact counts of rows, NULLs and
    blank strings, and ``approx_distinct_count`` of the non-NULL values."""
    return sketches.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.sum("blank_count").alias("blank_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct_count"),
    )
