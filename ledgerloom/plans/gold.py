"""Gold star schema: customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import match_key, prefer_source
from ledgerloom.operators.joins import bounded_broadcast, resolve_keys
from ledgerloom.operators.ranges import assign_surrogate_key
from ledgerloom.operators.skew import MIN_HOT_ROWS, hot_keys, spread_left_join

CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "marital_status", "gender", "birthdate", "create_date",
)
PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
)


def customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, hot_min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Customers with every matching demographics and location row (fan-out kept),
    gender resolved CRM first; not yet numbered.

    A customer number that makes up much of an ERP table is spread over tasks.
    """
    salts = customers.sparkSession.sparkContext.defaultParallelism
    rows = customers.withColumn("_number", match_key("cst_key"))
    for name, table in {"_d": demographics.select("cid", "bdate", "gen"), "_l": locations.select("cid", "cntry")}.items():
        keyed = table.withColumn(name, match_key("cid")).drop("cid")
        hot = hot_keys(keyed, {name: F.col(name)}, min_rows=hot_min_rows)[name]
        rows = spread_left_join(rows, keyed, "_number", name, hot, salts)
    return rows.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, hot_min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Customer dimension numbered 1..N by customer id after the joins."""
    rows = customer_rows(customers, demographics, locations, hot_min_rows)
    return assign_surrogate_key(rows, ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with every matching category row; not yet numbered."""
    p = products.where(F.col("prd_end_dt").isNull()).alias("p")
    k = bounded_broadcast(
        categories.select(match_key("id").alias("_kid"), "cat", "subcat", "maintenance")
    ).alias("k")
    joined = p.join(k, match_key(F.col("p.cat_id")) == F.col("k._kid"), "left")
    return joined.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1..N by start date then short product key."""
    rows = product_rows(products, categories)
    return assign_surrogate_key(rows, ["start_date", "product_number"], "product_key")


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    salts: int | None = None,
    hot_min_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Sales lines with both surrogate keys in place of the natural keys.

    Only two columns of each dimension take part. Lines link to the current
    product version whatever their date; unmatched lines keep NULL keys and
    several matching dimension rows multiply the line. Product keys and
    customers holding a large share of the lines are spread over ``salts`` join partitions (default:
    the cluster's parallelism).
    """
    hot = hot_keys(sales, {"product": match_key("sls_prd_key"), "customer": F.col("sls_cust_id")}, min_rows=hot_min_rows)
    salts = salts or sales.sparkSession.sparkContext.defaultParallelism
    joined = resolve_keys(
        sales, products, "sls_prd_key", "product_number", "product_key", hot=hot["product"], salts=salts
    )
    joined = resolve_keys(
        joined, customers, "sls_cust_id", "customer_id", "customer_key", normalize=False,
        hot=hot["customer"], salts=salts,
    )
    return fact_columns(joined)


def fact_columns(lines: DataFrame, *more: str) -> DataFrame:
    """Sales lines that have both surrogate keys, under the fact's column names, and ``more`` of their columns."""
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *more,
    )
