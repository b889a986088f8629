"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ledgerloom.plans import reports, runs
from ledgerloom.plans.model import SalesModel


def test_approx_customers_within_two_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r.order_month: r.customer_count for r in runs.sales_by_month(spark, d).collect()}
    approx = {r.order_month: r.approx_customer_count for r in runs.approx_customers_by_month(spark, d).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n


def test_quantiles_are_ranked_values(spark, data_root):
    d = os.path.join(data_root, "odd")
    orders = reports.order_summary(SalesModel(spark, d).silver_sales).where(
        F.col("order_date").isNotNull() & F.col("total_sales").isNotNull()
    )
    values: dict[int, list[int]] = {}
    for r in orders.select(F.year("order_date").alias("y"), "total_sales").collect():
        values.setdefault(r.y, []).append(r.total_sales)
    for r in runs.approx_order_value_quantiles(spark, d).collect():
        v = sorted(values[r.order_year])
        n = len(v)
        assert r.order_count == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(v) if x == est]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * n


def test_heavy_hitters_bounds(spark, data_root):
    d = os.path.join(data_root, "odd")
    lines = SalesModel(spark, d).silver_sales.select(
        F.upper(F.rtrim("sls_prd_key")).alias("p")
    ).where(F.col("p").isNotNull())
    counts = {r.p: r["count"] for r in lines.groupBy("p").count().collect()}
    total = sum(counts.values())
    got = {r.product_number: r.estimated_lines for r in runs.heavy_hitter_products(spark, d).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.005 * total
