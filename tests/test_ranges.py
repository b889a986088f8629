"""Numbers, running sums and validity over written ranges give what one window would."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranges import assign_surrogate_key, in_ranges, running_sums
from ledgerloom.operators.windows import derive_validity
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """Small ranges that Spark puts together, and eight that it leaves apart."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_keys_are_dense_and_ordered(spark, ranges):
    rows = [(i % 37, f"n{i % 11}", None if i % 13 == 0 else i % 5) for i in range(300)]
    rows += [(5, "hot", 1)] * 400 + [(None, None, None)] * 3  # one row repeated many times
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in "abc"])
    assert _rows(assign_surrogate_key(df, ["a"], "k")) == _rows(df.select(F.row_number().over(order).cast("long"), "*"))
    assert assign_surrogate_key(df.limit(0), ["a"], "k").count() == 0


def test_equal_rows_are_spread(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 8000, 1, 8).select(F.lit("same").alias("v"))
        sizes = [row["count"] for row in in_ranges(df, [F.col("v")]).groupBy("_range").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 8000 and max(sizes) < 3000


def test_running_sums_match_a_window(spark, ranges):
    df = spark.createDataFrame([(f"p{i:03d}", None if i % 50 == 0 else (i * 7919) % 101) for i in range(250)], "p string, v long")
    df = df.withColumn("neg", -F.col("v"))
    order = Window.orderBy(F.col("neg").asc_nulls_first(), "p")
    plain = df.select("*", F.row_number().over(order).cast("long"), F.coalesce(F.sum("v").over(order), F.lit(0)))
    assert _rows(running_sums(df, ["neg", "p"], {"cum": F.col("v")}, rank="rank")) == _rows(plain)


def test_validity_matches_a_window(spark, ranges):
    # Made-up versions: one key holds almost all rows; equal and NULL starts included.
    rows = [("K", i, dt.datetime(2000, 1, 1) + dt.timedelta(days=(i // 2) * 3)) for i in range(120)]
    rows += [("K", 500, None), ("Q", 1, dt.datetime(2001, 1, 1)), (None, 7, dt.datetime(2002, 1, 1)), (None, 8, None)]
    df = spark.createDataFrame(rows, "k string, id int, s timestamp_ntz")
    following = F.lead("s").over(Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), "id"))
    plain = df.select("*", F.date_sub(following.cast("date"), 1))
    assert _rows(derive_validity(df, F.col("k"), "s", "e", tie_break=["id"])) == _rows(plain)


def test_tables_in_ranges_match_reference(spark, data_root, written, ranges):
    d = os.path.join(data_root, "odd")
    m = SalesModel(spark, d)
    for name in ("silver_products", "dim_customers", "dim_products", "fact_sales"):
        assert_same_rows(getattr(m, name), d, reference_sql(name), written=written["odd"])
