"""Analytic reports over the warehouse.

Inputs are the silver sales lines and the gold tables. Reports that join the
fact to a dimension first aggregate the fact by surrogate key (the dimension
key is unique), so only one row per key crosses the join; hot products and
customers are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import completed_years, first_of_month, match_key, month_diff
from ledgerloom.operators.distinct import count_distinct_by, in_small_parts
from ledgerloom.operators.ranges import running_sums
from ledgerloom.operators.skew import MIN_HOT_ROWS, hot_keys, salted_left_join
from ledgerloom.plans.params import DEFAULT_AS_OF


def _lsum(c) -> F.Column:
    """Exact 64-bit sum, NULL when every value is NULL."""
    return F.sum(F.col(c).cast("long") if isinstance(c, str) else c.cast("long"))


def _lsum0(c) -> F.Column:
    """Exact 64-bit sum, 0 when nothing is summed."""
    return F.coalesce(_lsum(c), F.lit(0).cast("long"))


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_order_dt").isNotNull())


def _trend(sales: DataFrame, period: F.Column, name: str) -> DataFrame:
    return count_distinct_by(
        _dated(sales).withColumn(name, period),
        name,
        {"order_count": F.col("sls_ord_num"), "customer_count": F.col("sls_cust_id")},
        {"total_sales": _lsum("sls_sales"), "total_quantity": _lsum("sls_quantity")},
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Revenue, units, orders and active customers per calendar month."""
    return _trend(sales, first_of_month("sls_order_dt"), "order_month")


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Revenue, units, orders and active customers per calendar year."""
    return _trend(sales, F.year("sls_order_dt"), "order_year")


def running_sales_by_month(sales: DataFrame) -> DataFrame:
    """Cumulative revenue within each year, with average price and its running mean.

    The window runs over the monthly aggregate (twelve rows per year).
    """
    monthly = (
        _dated(sales)
        .groupBy(first_of_month("sls_order_dt").alias("order_month"))
        .agg(_lsum("sls_sales").alias("total_sales"), F.avg("sls_price").alias("avg_price"))
    )
    w = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.select(
        "order_month",
        "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(w).cast("long").alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(w).alias("moving_avg_price"),
    )


def product_yearly_performance(sales: DataFrame) -> DataFrame:
    """Yearly revenue per product against its own average and its previous year."""
    yearly = (
        _dated(sales)
        .select(F.year("sls_order_dt").alias("order_year"), match_key("sls_prd_key").alias("product_number"), "sls_sales")
        .where(F.col("product_number").isNotNull())
        .groupBy("order_year", "product_number")
        .agg(_lsum("sls_sales").alias("current_sales"))
    )
    by_product = Window.partitionBy("product_number")
    ordered = by_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(ordered)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("current_sales").over(ordered))
    return yearly.select(
        "order_year",
        "product_number",
        "current_sales",
        F.avg("current_sales").over(by_product).alias("avg_sales"),
        prev.alias("prev_year_sales"),
    ).withColumn("diff_prev", F.col("current_sales") - F.col("prev_year_sales"))


def _fact_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact revenue per product key joined to the product attributes (one row per key)."""
    per_key = fact.groupBy("product_key").agg(_lsum("sales_amount").alias("_sales"))
    p = products.select(F.col("product_key").alias("_pk"), "category", "product_number", "product_line")
    return per_key.join(p, per_key["product_key"] == p["_pk"], "left")


def category_share_of_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and share of all fact revenue (NULL category included)."""
    by_cat = (
        _fact_by_product(fact, products)
        .groupBy("category")
        .agg(_lsum0("_sales").alias("total_sales"))
    )
    total = by_cat.agg(F.nullif(F.sum("total_sales"), F.lit(0))).scalar()
    return by_cat.select("category", "total_sales", (F.col("total_sales") / total).alias("share"))


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, customers and fact rows per customer country (NULL country included)."""
    per_key = fact.groupBy("customer_key").agg(
        _lsum("sales_amount").alias("_sales"), F.count(F.lit(1)).alias("_lines")
    )
    c = customers.select(F.col("customer_key").alias("_ck"), "customer_id", "country")
    joined = per_key.join(c, per_key["customer_key"] == c["_ck"], "left")
    return joined.groupBy("country").agg(
        _lsum0("_sales").alias("total_sales"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("_lines").cast("long").alias("line_count"),
    )


def customer_report(sales: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per buying customer with order, revenue, product and recency figures."""
    lines = _dated(sales).where(F.col("sls_cust_id").isNotNull())
    agg = count_distinct_by(
        lines.withColumnRenamed("sls_cust_id", "customer_id"),
        "customer_id",
        {"total_orders": F.col("sls_ord_num"), "total_products": match_key("sls_prd_key")},
        {
            "total_sales": _lsum0("sls_sales"),
            "total_quantity": _lsum0("sls_quantity"),
            "first_order_date": F.min("sls_order_dt"),
            "last_order_date": F.max("sls_order_dt"),
        },
    )
    names = customers.select(F.col("cst_id").alias("_id"), F.col("cst_key").alias("customer_number"))
    joined = agg.join(names, agg["customer_id"] == names["_id"], "left")
    lifespan = month_diff("first_order_date", "last_order_date")
    return joined.select(
        "customer_id",
        "customer_number",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "first_order_date",
        "last_order_date",
        lifespan.cast("int").alias("lifespan_months"),
        month_diff(F.col("last_order_date"), F.lit(as_of)).cast("int").alias("recency_months"),
        F.when(F.col("total_orders") > 0, F.col("total_sales") / F.col("total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales").cast("double"))
        .otherwise(F.col("total_sales") / lifespan)
        .alias("avg_monthly_spend"),
    )


def customer_segments(report: DataFrame, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """VIP, Regular or New by history length and spend."""
    long_history = F.col("lifespan_months") >= min_months
    segment = (
        F.when(long_history & (F.col("total_sales") > vip_spend), "VIP")
        .when(long_history, "Regular")
        .otherwise("New")
    )
    return report.select("customer_id", segment.alias("segment"), "total_sales", "lifespan_months")


def product_report(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per sold product with order, revenue, customer and recency figures."""
    lines = _dated(sales).withColumn("product_number", match_key("sls_prd_key")).where(
        F.col("product_number").isNotNull()
    )
    unit = F.when(
        F.col("sls_sales").isNotNull() & (F.col("sls_quantity") > 0),
        F.col("sls_sales") / F.col("sls_quantity"),
    )
    agg = count_distinct_by(
        lines,
        "product_number",
        {"total_orders": F.col("sls_ord_num"), "total_customers": F.col("sls_cust_id")},
        {
            "total_sales": _lsum0("sls_sales"),
            "total_quantity": _lsum0("sls_quantity"),
            "first_sale_date": F.min("sls_order_dt"),
            "last_sale_date": F.max("sls_order_dt"),
            "avg_selling_price": F.avg(unit),
        },
    )
    return agg.select(
        "product_number",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "first_sale_date",
        "last_sale_date",
        month_diff("first_sale_date", "last_sale_date").cast("int").alias("lifespan_months"),
        month_diff(F.col("last_sale_date"), F.lit(as_of)).cast("int").alias("recency_months"),
        "avg_selling_price",
    )


def top_products_by_category(fact: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each category (top-k per group)."""
    per_product = (
        _fact_by_product(fact, products)
        .where(F.col("product_key").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", "product_number")
        .agg(_lsum0("_sales").alias("total_sales"))
    )
    w = Window.partitionBy("category").orderBy(
        F.col("total_sales").desc(), F.col("product_number").asc_nulls_first()
    )
    return (
        per_product.withColumn("sales_rank", F.row_number().over(w))
        .where(F.col("sales_rank") <= top)
        .select("category", F.col("sales_rank").cast("int").alias("sales_rank"), "product_number", "total_sales")
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, customers, date, revenue and units."""
    return (
        in_small_parts(sales.withColumnRenamed("sls_ord_num", "order_number"), ["order_number"])
        .where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("sls_cust_id").alias("customer_count"),
            F.min("sls_order_dt").alias("order_date"),
            _lsum("sls_sales").alias("total_sales"),
            _lsum("sls_quantity").alias("total_quantity"),
        )
    )


def fulfilment_times(sales: DataFrame) -> DataFrame:
    """Days to ship, early and late shipments per order month."""
    ship, order, due = F.col("sls_ship_dt"), F.col("sls_order_dt"), F.col("sls_due_dt")
    return (
        _dated(sales)
        .groupBy(first_of_month("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(F.when(ship >= order, F.datediff(ship, order))).alias("avg_days_to_ship"),
            F.count_if(ship < order).alias("early_ship_lines"),
            F.count_if(due.isNotNull() & (ship > due)).alias("late_ship_lines"),
        )
    )


def _first_orders(sales: DataFrame) -> DataFrame:
    return (
        _dated(sales)
        .where(F.col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(F.min("sls_order_dt").alias("_first"))
    )


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Customers placing their first order per month, with the running total.

    The running total is a window over the monthly aggregate: one row per month.
    """
    monthly = (
        _first_orders(sales)
        .groupBy(first_of_month("_first").alias("first_order_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    w = Window.orderBy("first_order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(w).cast("long"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per acquisition cohort and month offset, with cohort size."""
    active = (
        _dated(sales)
        .where(F.col("sls_cust_id").isNotNull())
        .select("sls_cust_id", first_of_month("sls_order_dt").alias("_month"))
        .distinct()
    )
    cohort = active.groupBy("sls_cust_id").agg(F.min("_month").alias("cohort_month"))
    joined = active.join(cohort, "sls_cust_id")
    counts = joined.groupBy(
        "cohort_month", month_diff("cohort_month", "_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohort.groupBy(F.col("cohort_month").alias("_cm")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, counts["cohort_month"] == sizes["_cm"]).select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    )


AGE_BANDS = ((20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69"))


def customer_age_bands(customers: DataFrame, fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and revenue by age band at ``as_of``."""
    age = completed_years("birthdate", F.lit(as_of))
    band = F.when(F.col("birthdate").isNull() | (F.col("birthdate") > F.lit(as_of)), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("70 and over")
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy(F.col("customer_key").alias("_ck")).agg(
        _lsum("sales_amount").alias("_sales")
    )
    c = customers.select("customer_key", "customer_id", band.alias("age_band"))
    joined = c.join(per_key, c["customer_key"] == per_key["_ck"], "left")
    return joined.groupBy("age_band").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        _lsum0("_sales").alias("total_sales"),
    )


def repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Distinct order days per customer and the mean and longest gap between them.

    The window runs over distinct (customer, day) rows, at most one per
    calendar day per customer.
    """
    days = (
        _dated(sales)
        .where(F.col("sls_cust_id").isNotNull())
        .select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("_day"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("_day")
    gaps = days.withColumn("_gap", F.datediff(F.col("_day"), F.lag("_day").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("_gap").alias("avg_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def pareto_products(sales: DataFrame) -> DataFrame:
    """Products ranked by revenue with cumulative share and the first-80% flag.

    Ranks and cumulative revenue are taken in ranges, so no step gathers all
    products into one task.
    """
    per_product = (
        sales.select(match_key("sls_prd_key").alias("product_number"), "sls_sales")
        .where(F.col("product_number").isNotNull())
        .groupBy("product_number")
        .agg(_lsum0("sls_sales").alias("total_sales"))
        .withColumn("_neg", -F.col("total_sales"))
    )
    ranked = running_sums(per_product, ["_neg", "product_number"], {"_cum": F.col("total_sales")}, rank="sales_rank")
    total = per_product.agg(F.nullif(F.sum("total_sales"), F.lit(0))).scalar()
    return ranked.select(
        "product_number",
        "sales_rank",
        "total_sales",
        (F.col("_cum") / total).alias("cumulative_share"),
        (((F.col("_cum") - F.col("total_sales")) / total) < 0.8).alias("in_top80"),
    )


def sales_by_product_version(
    sales: DataFrame,
    products: DataFrame,
    salts: int | None = None,
    hot_min_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    An equi-join on the normalized product key with the date range as a join
    condition. Lines of product keys holding a large share of all lines are
    spread over ``salts`` join partitions, the versions of those keys being
    replicated per salt.
    """
    s = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity",
        match_key("sls_prd_key").alias("_sk"),
    )
    v = products.select(
        match_key("prd_key").alias("_vk"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    ).where(F.col("_vk").isNotNull() & F.col("prd_start_dt").isNotNull())
    in_range = (v["prd_start_dt"] <= s["sls_order_dt"]) & (
        v["prd_end_dt"].isNull() | (s["sls_order_dt"] <= v["prd_end_dt"])
    )
    hot = hot_keys(s, {"product": F.col("_sk")}, min_rows=hot_min_rows)["product"]
    salts = salts or sales.sparkSession.sparkContext.defaultParallelism
    return salted_left_join(s, v, s["_sk"], v["_vk"], hot, salts, condition=in_range).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", "prd_id", "cat_id", "prd_cost"
    )


def gross_margin_by_year(versioned: DataFrame) -> DataFrame:
    """Yearly revenue, matched revenue, cost at the valid version's cost, and margin."""
    cost = F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")
    out = (
        versioned.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("order_year"))
        .agg(
            _lsum0("sls_sales").alias("revenue"),
            _lsum0(F.when(F.col("prd_id").isNotNull(), F.col("sls_sales"))).alias("matched_revenue"),
            _lsum0(cost).alias("cost"),
        )
    )
    return out.withColumn("margin", F.col("matched_revenue") - F.col("cost"))


def sales_by_customer_attributes(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, customers and orders by gender and marital status."""
    per_order = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_number")
        .agg(_lsum("sales_amount").alias("_sales"))
    )
    c = customers.select(F.col("customer_key").alias("_ck"), "customer_id", "gender", "marital_status")
    joined = per_order.join(c, per_order["customer_key"] == c["_ck"])
    return joined.groupBy("gender", "marital_status").agg(
        _lsum0("_sales").alias("total_sales"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("order_number").alias("order_count"),
    )


def inactive_products(
    products: DataFrame, sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Current products without a sale in the ``months`` before ``as_of`` (never sold included)."""
    start = F.add_months(F.lit(as_of), -months)
    lines = _dated(sales).select(match_key("sls_prd_key").alias("_k"), "sls_order_dt").where(F.col("_k").isNotNull())
    per_key = lines.groupBy("_k").agg(
        F.max("sls_order_dt").alias("last_sale_date"),
        F.count_if((F.col("sls_order_dt") > start) & (F.col("sls_order_dt") <= F.lit(as_of))).alias("_recent"),
    )
    p = products.select("product_key", "product_number", "product_name", "category")
    joined = p.join(per_key, match_key(p["product_number"]) == per_key["_k"], "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "product_key", "product_number", "product_name", "category", "last_sale_date"
    )


def sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue, units and fact rows per product line."""
    per_key = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(
            _lsum("sales_amount").alias("_sales"),
            _lsum("quantity").alias("_qty"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    p = products.select(F.col("product_key").alias("_pk"), "product_line")
    joined = per_key.join(p, per_key["product_key"] == p["_pk"], "left")
    return joined.groupBy("order_year", "product_line").agg(
        _lsum0("_sales").alias("total_sales"),
        _lsum0("_qty").alias("total_quantity"),
        F.sum("_lines").cast("long").alias("line_count"),
    )


def approx_customers_by_month(sales: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (mergeable partial sketches)."""
    return (
        _dated(sales)
        .groupBy(first_of_month("sls_order_dt").alias("order_month"))
        .agg(F.approx_count_distinct("sls_cust_id", relative_sd).cast("double").alias("approx_customer_count"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year."""
    valid = orders.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    q = F.percentile_approx("total_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy(F.year("order_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
        .select(
            "order_year",
            "order_count",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def heavy_hitter_products(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all keyed lines, with their line counts.

    Counts come from a grouped count with map-side combine, which is exact and
    costs one small shuffle; the total is a global aggregate of the same counts.
    """
    counts = (
        sales.select(match_key("sls_prd_key").alias("product_number"))
        .where(F.col("product_number").isNotNull())
        .groupBy("product_number")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * support).select(
        "product_number", F.col("_n").cast("double").alias("estimated_lines")
    )
