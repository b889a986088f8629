"""Rollups that follow the money through the warehouse: layers by month, product versions, and the sales cube."""

from __future__ import annotations

from itertools import product as combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import first_of_month
from ledgerloom.sources.intermediate import stored


def _total(column: str) -> F.Column:
    """Exact 64-bit sum, 0 when nothing is summed."""
    return F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0).cast("long")).alias(column)


def product_version_summary(versioned: DataFrame) -> DataFrame:
    """Lines, revenue and units per order year and product version.

    ``versioned`` has one row per sales line and version valid on its date. Lines
    without a version share the NULL one; undated lines share the NULL year.
    """
    rows = versioned.select(
        F.year("sls_order_dt").alias("order_year"),
        "prd_id",
        F.lit(1).alias("line_count"),
        F.col("sls_sales").alias("total_sales"),
        F.col("sls_quantity").alias("total_quantity"),
    )
    return rows.groupBy("order_year", "prd_id").agg(*map(_total, ("line_count", "total_sales", "total_quantity")))


def reconcile_layers(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue of each order month before cleaning, after cleaning and in the fact.

    ``sales`` are silver lines that also carry their raw amount as
    ``raw_sls_sales``. ``surplus_sales`` is what the fact counts again because
    several master records match one line. Both inputs shrink to a row per month
    before they meet; undated lines form the NULL month.
    """
    zero = F.lit(0).cast("long")
    repaired = ~F.col("raw_sls_sales").eqNullSafe(F.col("sls_sales"))
    lines = sales.select(
        first_of_month("sls_order_dt").alias("order_month"),
        F.lit(1).alias("line_count"),
        F.col("raw_sls_sales").alias("bronze_sales"),
        F.col("sls_sales").alias("silver_sales"),
        repaired.cast("int").alias("repaired_lines"),
    )
    lines = lines.groupBy("order_month").agg(*map(_total, lines.columns[1:]))
    facts = fact.select(
        first_of_month("order_date").alias("order_month"), F.col("sales_amount").alias("gold_sales"), F.lit(1).alias("fact_rows")
    )
    facts = facts.groupBy("order_month").agg(_total("gold_sales"), _total("fact_rows"))
    columns = ["line_count", "bronze_sales", "silver_sales", "gold_sales", "repaired_lines", "fact_rows"]
    both = [
        df.select("order_month", *[F.col(c) if c in df.columns else zero.alias(c) for c in columns]) for df in (lines, facts)
    ]
    months = both[0].unionByName(both[1]).groupBy("order_month").agg(*map(_total, columns))
    return months.withColumn("surplus_sales", F.col("gold_sales") - F.col("silver_sales"))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and customers by year, country and category, with every subtotal.

    ``by_year``, ``by_country`` and ``by_category`` tell a subtotal's empty column
    from a missing value. Only a row per combination of year, country and category is
    copied for the eight groupings. An order or a customer counts once in each group
    that one of its own combinations belongs to, so it is looked at only once.
    """
    split = ["order_year", "country", "category"]
    sold = fact.select(F.year("order_date").alias("order_year"), "order_number", "customer_key", "product_key", F.col("sales_amount").alias("total_sales"))
    sold = sold.join(products.select("product_key", "category"), "product_key", "left")
    sold = sold.join(customers.select("customer_key", "customer_id", "country"), "customer_key", "left")
    sold = stored(sold.select(*split, "order_number", "customer_id", "total_sales"), "cube")

    amounts = sold.groupBy(*split).agg(_total("total_sales"))
    parts = [_subtotals(amounts.withColumn("_all", F.array(F.struct(*split))), "total_sales")]
    for member, count in {"order_number": "order_count", "customer_id": "customer_count"}.items():
        own = sold.where(F.col(member).isNotNull()).groupBy(member).agg(F.collect_set(F.struct(*split)).alias("_all"))
        parts.append(_subtotals(own.withColumn(count, F.lit(1).cast("long")), count))
    values = ["total_sales", "order_count", "customer_count"]
    cube = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    by = ["by_year", "by_country", "by_category", *split]
    return cube.groupBy(*by).agg(*map(_total, values))


def _subtotals(rows: DataFrame, value: str) -> DataFrame:
    """``value`` summed over each group of the cube that one of a row's combinations in ``_all`` belongs to."""
    columns = {"by_year": "order_year", "by_country": "country", "by_category": "category"}

    def grouped(kept: tuple[bool, ...]) -> F.Column:
        def group(one: F.Column) -> F.Column:
            flags = [F.lit(keep).alias(name) for name, keep in zip(columns, kept)]
            return F.struct(*flags, *(F.when(F.lit(keep), one[c]).alias(c) for c, keep in zip(columns.values(), kept)))

        return F.array_distinct(F.transform("_all", group))

    groups = F.concat(*map(grouped, combinations((True, False), repeat=3)))
    return rows.select(F.explode(groups).alias("_group"), value).groupBy("_group").agg(F.sum(value).alias(value)).select("_group.*", value)
