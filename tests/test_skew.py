"""Spread joins give the plain join's rows; a sketch finds the hot keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.functions import match_key
from ledgerloom.operators.skew import hot_keys, salted_left_join, spread_left_join
from ledgerloom.plans.gold import customer_rows
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: key "h" holds most rows, "d" has two dimension rows, NULL and "x" match nothing.
    facts = [("h", i) for i in range(300)] + [("d", 1), ("d", 1), (None, 2), ("x", 3), ("a", 4)]
    left = spark.createDataFrame(facts, "k string, v int")
    right = spark.createDataFrame([("h", 10), ("d", 20), ("d", 21), ("a", 30)], "rk string, s int")
    plain = left.join(right, left["k"] == right["rk"], "left")
    salted = salted_left_join(left, right, left["k"], right["rk"], ["h", "d"], salts=7)
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)


def test_hot_keys_found(spark):
    # One row in two for "hot", one in 200 for "warm", none for 9; half of the numbers are NULL.
    rows = spark.range(100_000).select(
        F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 200 == 1, "warm").otherwise(F.col("id").cast("string")).alias("k"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 4).alias("n"),
    )
    keys = {"k": F.col("k"), "n": F.col("n")}
    found = hot_keys(rows, keys, min_rows=0)
    assert found["k"] == ["hot", "warm"] and sorted(found["n"]) == [0, 2]
    assert hot_keys(rows, keys, min_rows=30_000) == {"k": ["hot"], "n": []}
    assert hot_keys(rows.limit(0), keys) == {"k": [], "n": []}


def test_fact_with_salted_hot_keys_matches_reference(spark, data_root, written):
    d = os.path.join(data_root, "odd")
    m = SalesModel(spark, d, fact_options={"hot_min_rows": 0, "salts": 5})
    found = hot_keys(m.silver_sales, {"p": match_key("sls_prd_key")}, min_rows=0)
    assert found["p"], "the test data should have a hot product key"
    assert_same_rows(m.fact_sales, d, reference_sql("fact_sales"), written=written["odd"])


def test_versioned_join_with_salted_hot_keys_matches_reference(spark, data_root, written):
    from ledgerloom.plans import reports

    d = os.path.join(data_root, "odd")
    m = SalesModel(spark, d)
    df = reports.sales_by_product_version(
        m.silver_sales, m.silver_products, salts=5, hot_min_rows=0
    )
    assert_same_rows(df, d, reference_sql("sales_by_product_version"), written=written["odd"])


def test_salted_join_on_numeric_keys(spark):
    left = spark.createDataFrame([(7, i) for i in range(50)] + [(8, 1), (None, 2)], "k long, v int")
    right = spark.createDataFrame([(7, "a"), (8, "b")], "rk long, s string")
    plain = left.join(right, left["k"] == right["rk"], "left")
    salted = salted_left_join(left, right, left["k"], right["rk"], ["7"], salts=4)
    assert _rows(salted) == _rows(plain)


def test_keys_that_the_right_side_repeats_are_spread(spark):
    left = spark.createDataFrame([("h", 1), ("h", 2), ("d", 3), ("x", 4), (None, 5)], "k string, v int")
    right = spark.range(0, 900, 1, 6).selectExpr("if(id % 9 = 0, 'd', 'h') as rk", "'same' as s").union(spark.sql("SELECT NULL, 'none'"))
    spread = spread_left_join(left, right, "k", "rk", ["h"], salts=4)
    assert _rows(spread) == _rows(left.join(right, left["k"] == right["rk"], "left"))


def test_customers_with_many_erp_rows_match_a_plain_join(spark, data_root):
    m = SalesModel(spark, os.path.join(data_root, "odd"))
    number = m.silver_customers.where("cst_key is not null").first().cst_key
    # A made-up fault of the ERP: one customer holds a large part of its tables.
    repeated = spark.range(300).selectExpr(f"'{number}' as cid", "date_add(date'1950-01-01', int(id % 7)) as bdate", "'Male' as gen", "'Peru' as cntry")
    tables = [
        m.silver_demographics.select("cid", "bdate", "gen").union(repeated.select("cid", "bdate", "gen")),
        m.silver_locations.select("cid", "cntry").union(repeated.limit(3).select("cid", "cntry")),
    ]
    assert hot_keys(tables[0], {"n": match_key("cid")}, min_rows=200)["n"] == [number.rstrip(" ").upper()]
    spread, plain = (_rows(customer_rows(m.silver_customers, *tables, hot_min_rows=n)) for n in (200, 10**9))
    assert spread == plain and sum(row[1] == number for row in plain) >= 900
