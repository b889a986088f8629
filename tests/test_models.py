"""Forecast and clustering checked against brute-force computations on the driver."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from ledgerloom.plans import forecast
from ledgerloom.plans.model import SalesModel


def test_forecast_matches_least_squares_and_seasonal_ratios(spark, data_root):
    m = SalesModel(spark, os.path.join(data_root, "sf0.001"))
    history = forecast.monthly_category_revenue(m.silver_sales, m.dim_products)
    rows = history.collect()
    got = {(r.category, r.forecast_month): r.forecast_revenue
           for r in forecast.monthly_sales_forecast(history, horizon=2).collect()}
    series: dict = {}
    for r in rows:
        series.setdefault(r.category, {})[r.month.year * 12 + r.month.month - 1] = float(r.revenue)
    assert {c for c, _ in got} == set(series)
    last = max(max(points) for points in series.values())
    for cat, points in series.items():
        t = np.arange(min(points), last + 1, dtype=float)
        y = np.array([points.get(int(i), 0.0) for i in t])
        b, a = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y[0])
        trend = a + b * t
        for step in (1, 2):
            tt = t[-1] + step
            mask = (t % 12 == tt % 12) & (trend > 0)
            factor = float(np.mean(y[mask] / trend[mask])) if mask.any() else 1.0
            want = max(a + b * tt, 0.0) * factor
            month = dt.date(int(tt // 12), int(tt % 12) + 1, 1)
            assert abs(got[(cat, month)] - want) <= 1e-6 * max(1.0, abs(want)), (cat, month)


def test_exact_linear_history_is_extrapolated(spark):
    data = [("A", dt.date(2024, m, 1), 100 + 10 * m) for m in range(1, 13)]
    history = spark.createDataFrame(data, "category string, month date, revenue long")
    got = sorted((r.forecast_month, round(r.forecast_revenue, 6)) for r in forecast.monthly_sales_forecast(history).collect())
    assert got == [(dt.date(2025, 1, 1), 230.0), (dt.date(2025, 2, 1), 240.0), (dt.date(2025, 3, 1), 250.0)]
