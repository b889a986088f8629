"""Monthly revenue forecast per product category.

For each category the monthly revenue history is fitted with a least-squares
linear trend over month index (closed form from grouped sums, so the fit is
one aggregation with no data on the driver), scaled by a multiplicative
month-of-year factor: the mean ratio of actual to trend in that calendar
month, when the history has one. Months without sales count as zero revenue
between a category's first and last month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import first_of_month, match_key


def monthly_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, month) from sales lines and current products.

    Lines match every current product with the same short key (fan-out kept);
    unmatched lines fall in the NULL category.
    """
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select(
        first_of_month("sls_order_dt").alias("month"), match_key("sls_prd_key").alias("_k"), "sls_sales"
    )
    per_key = lines.groupBy("month", "_k").agg(F.sum(F.col("sls_sales").cast("long")).alias("_s"))
    cats = products.select(match_key("product_number").alias("_pk"), "category")
    joined = per_key.join(cats, per_key["_k"] == cats["_pk"], "left")
    return joined.groupBy("category", "month").agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("revenue"))


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def monthly_sales_forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """``horizon`` months of forecast after the last month of any category.

    Columns: ``category``, ``forecast_month``, ``forecast_revenue``, ``trend``,
    ``seasonal_factor``, ``history_months``.
    """
    h = history.withColumn("t", _month_index("month").cast("double"))
    span = h.groupBy("category").agg(F.min("t").alias("_t0"), F.max("t").alias("_t1"))
    # Months without sales count as zero, up to the last month in which anything was sold.
    span = span.drop("_t1").crossJoin(F.broadcast(h.agg(F.max("t").alias("_t1"))))  # one number
    months = span.select(
        "category", F.explode(F.sequence(F.col("_t0").cast("int"), F.col("_t1").cast("int"))).alias("_ti")
    ).withColumn("t", F.col("_ti").cast("double"))
    hist = h.select(F.col("category").alias("_c"), F.col("t").alias("_t"), "revenue")
    full = months.join(
        hist, months["category"].eqNullSafe(hist["_c"]) & (months["t"] == hist["_t"]), "left"
    ).select("category", "t", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("y"))
    fit = full.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    coef = fit.select("category", "n", "last_t", slope.alias("b"), intercept.alias("a"))
    c = coef.select(F.col("category").alias("_c"), "a", "b")
    trend_at = F.col("a") + F.col("b") * F.col("t")
    ratios = (
        full.join(c, full["category"].eqNullSafe(c["_c"]))
        .where(trend_at > 0)
        .groupBy("category", (F.col("t") % 12).alias("moy"))
        .agg(F.avg(F.col("y") / trend_at).alias("seasonal_factor"))
    )
    ahead = coef.select(
        "category", "n", "a", "b",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "last_t",
    ).withColumn("t", F.col("last_t") + F.col("step"))
    out = ahead.join(ratios, (ahead["category"].eqNullSafe(ratios["category"])) & ((ahead["t"] % 12) == ratios["moy"]), "left")
    trend = F.greatest(ahead["a"] + ahead["b"] * ahead["t"], F.lit(0.0))
    factor = F.coalesce(ratios["seasonal_factor"], F.lit(1.0))
    return out.select(
        ahead["category"].alias("category"),
        F.make_date((ahead["t"] / 12).cast("int"), (ahead["t"] % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        (trend * factor).alias("forecast_revenue"),
        trend.alias("trend"),
        factor.alias("seasonal_factor"),
        ahead["n"].alias("history_months"),
    )
