"""What to offer each customer next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import match_key
from ledgerloom.operators.ranges import number_rows
from ledgerloom.sources.intermediate import stored

#: Products of the ranking that every task gets to know.
FIRST_PLACES = 10_000


def product_recommendations(sales: DataFrame, until: dt.date | None = None, top: int = 5) -> DataFrame:
    """The ``top`` products each buying customer is most likely to buy first next.

    Products are ranked by how many customers have bought them, and every customer
    gets the best ones they have not bought. ``score`` is the share of customers
    who bought the product. With ``until``, only lines ordered up to that day count.

    Only the gaps between a customer's products in the ranking are looked at: the work
    grows with purchases, not with customers times products.
    """
    lines = sales.where("sls_cust_id is not null and sls_prd_key is not null")
    if until is not None:
        lines = lines.where(F.col("sls_order_dt") <= F.lit(until))
    purchases = lines.select(F.col("sls_cust_id").alias("customer_id"), match_key("sls_prd_key").alias("product_number"))
    bought = stored(purchases.distinct(), "purchases")
    buyers = bought.groupBy("product_number").agg(F.count("*").alias("buyers"))
    ranking = number_rows(buyers, [F.col("buyers").desc(), F.col("product_number")], "place")

    # Everyone starts at place 0. Of the places up to a product, ``owned`` are the customer's.
    customers = bought.select("customer_id").distinct()
    places = bought.join(ranking, "product_number").select("customer_id", "place").union(customers.withColumn("place", F.lit(0)))
    in_order = Window.partitionBy("customer_id").orderBy("place")
    gaps = places.withColumns({"owned": F.row_number().over(in_order) - 1, "next": F.lead("place").over(in_order)})
    gaps = gaps.withColumn("last", F.least(F.col("next") - 1, F.col("owned") + top)).where("place < last")
    free = gaps.select("customer_id", "owned", F.explode(F.sequence(F.col("place") + 1, "last")).alias("place"))
    chosen = stored(free.select("customer_id", (F.col("place") - F.col("owned")).cast("int").alias("rank"), "place"), "chosen-places")

    everyone = customers.agg(F.count("*").alias("customers"))
    scored = ranking.join(F.broadcast(everyone)).select("place", "product_number", (F.col("buyers") / F.col("customers")).alias("score"))
    # Nearly everyone gets products of the first places, which a join by place would send to a few tasks.
    first = F.col("place") <= FIRST_PLACES
    named = chosen.where(first).join(F.broadcast(scored.where(first)), "place").union(chosen.where(~first).join(scored.where(~first), "place"))
    return named.select("customer_id", "rank", "product_number", "score")
