"""Rollups and recommendations on hand-worked rows, and checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product as combinations

from ledgerloom.plans import recommendations, rollups, silver
from ledgerloom.plans.recommendations import product_recommendations
from ledgerloom.plans.schemas import BRONZE_SCHEMAS

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_layers_reconcile_by_month(spark):
    raw = spark.createDataFrame(
        [
            ("A", "P", 1, 20250105, 0, 0, 10, 1, 10),
            ("A", "Q", 1, 20250106, 0, 0, 7, 2, 5),  # repaired to 10
            ("B", "P", 2, 20250203, 0, 0, None, None, 5),  # cannot be repaired
            ("C", "P", 2, 0, 0, 0, 4, 1, 4),
        ],
        BRONZE_SCHEMAS["crm_sales_details"],
    )
    sales = silver.silver_sales(raw, keep_raw=["sls_sales"])
    fact = sales.select(sales.sls_order_dt.alias("order_date"), sales.sls_sales.alias("sales_amount"), "sls_ord_num")
    fact = fact.union(fact.where("sls_ord_num = 'C'"))  # two master records match order C
    assert _rows(rollups.reconcile_layers(sales, fact)) == sorted(
        [(JAN, 2, 17, 20, 20, 1, 2, 0), (FEB, 1, 0, 0, 0, 0, 1, 0), (None, 1, 4, 4, 8, 0, 2, 4)], key=repr
    )


def test_version_summary_keeps_lines_without_version_or_date(spark):
    versioned = spark.createDataFrame(
        [(JAN, 1, 5, 1), (FEB, 1, None, 2), (JAN, None, 3, None), (None, None, 2**31 - 1, 1), (None, None, 1, 1)],
        "sls_order_dt date, prd_id long, sls_sales int, sls_quantity int",
    )
    assert _rows(rollups.product_version_summary(versioned)) == sorted(
        [(2025, 1, 2, 5, 3), (2025, None, 1, 3, 0), (None, None, 2, 2**31, 2)], key=repr
    )


def test_cube_equals_grouping_by_hand(spark):
    draw = random.Random(5)
    customers = [(1, 10, "DE"), (2, 10, None), (3, None, "US"), (4, 11, "DE")]
    products = [(1, "Bikes"), (2, None), (3, "Bikes "), (4, "Tents")]
    fact = [
        (draw.choice(["A", "B", "C", None]), draw.choice([1, 2, 3, 4, None]), draw.choice([1, 2, 3, 4, None]),
         draw.choice([JAN, dt.date(2024, 5, 1), None]), draw.choice([1, 5, None]))
        for _ in range(60)
    ]
    cube = rollups.sales_cube(
        spark.createDataFrame(fact, "order_number string, product_key long, customer_key long, order_date date, sales_amount int"),
        spark.createDataFrame(customers, "customer_key long, customer_id long, country string"),
        spark.createDataFrame(products, "product_key long, category string"),
    )
    customer, category = {key: rest for key, *rest in customers}, dict(products)
    expected = []
    for split in combinations([True, False], repeat=3):
        groups = {}
        for order, p, c, day, amount in fact:
            customer_id, country = customer.get(c, (None, None))
            values = (day and day.year, country, category.get(p))
            group = groups.setdefault(tuple(v if by else None for by, v in zip(split, values)), ([], set(), set()))
            group[0].append(amount or 0)
            group[1].add(order)
            group[2].add(customer_id)
        expected += [(*split, *key, sum(a), len(o - {None}), len(c - {None})) for key, (a, o, c) in groups.items()]
    assert _rows(cube) == sorted(expected, key=repr)


def test_cube_copies_no_sales_rows(spark, capsys):
    fact = spark.createDataFrame(
        [("A", 1, 1, JAN, 5)], "order_number string, product_key long, customer_key long, order_date date, sales_amount int"
    )
    customers = spark.createDataFrame([(1, 10, "DE")], "customer_key long, customer_id long, country string")
    cube = rollups.sales_cube(fact, customers, spark.createDataFrame([(1, "Bikes")], "product_key long, category string"))
    assert {tuple(row[6:]) for row in cube.collect()} == {(5, 1, 1)} and cube.count() == 8
    cube.explain()
    assert "Expand" not in capsys.readouterr().out


def test_customers_get_the_best_products_they_lack(spark):
    bought = {1: "abcdefg", 2: "ab", 3: "a", 4: "abc"}
    lines = [(c, f"{p} ", JAN) for c, products in bought.items() for p in products] * 2
    lines += [(None, "a", JAN), (1, None, JAN), (5, "h", FEB)]
    sales = spark.createDataFrame(lines, "sls_cust_id long, sls_prd_key string, sls_order_dt date")
    got = {}
    for customer, rank, product, score in _rows(product_recommendations(sales, until=JAN)):
        got.setdefault(customer, []).append((rank, product, score))
    assert {c: "".join(p for _, p, _ in rows) for c, rows in got.items()} == {2: "CDEFG", 3: "BCDEF", 4: "DEFG"}
    assert got[3][0] == (1, "B", 0.75)
    assert {row.customer_id for row in product_recommendations(sales).collect()} == {1, 2, 3, 4, 5}


def test_later_purchases_hit_recommendations_more_often_than_chance(spark, data_root):
    from ledgerloom.plans.model import SalesModel

    sales = SalesModel(spark, f"{data_root}/sf0.001").silver_sales.where("sls_cust_id is not null and sls_prd_key is not null").cache()
    until = dt.date(2025, 1, 1)
    offers = {}
    for row in product_recommendations(sales, until).collect():
        offers.setdefault(row.customer_id, set()).add(row.product_number)
    before, after = {}, {}
    for row in sales.select("sls_cust_id", "sls_prd_key", "sls_order_dt").where("sls_order_dt is not null").collect():
        side = before if row.sls_order_dt <= until else after
        side.setdefault(row.sls_cust_id, set()).add(row.sls_prd_key.rstrip(" ").upper())
    known = set().union(*before.values())
    hits = chance = 0
    for customer, offered in offers.items():
        candidates = known - before[customer]
        new = after.get(customer, set()) & candidates
        assert offered <= candidates and len(offered) == min(5, len(candidates))
        hits += len(new & offered)
        chance += len(new) * 5 / len(candidates)
    assert hits > 1.3 * chance


def test_products_of_late_places_are_recommended_too(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "FIRST_PLACES", 3)
    bought = {1: "ACEG", 2: "ABCDEFGH", 3: "A", 4: "BDH", 5: "ABCDEFGHI"}
    rows = [(customer, product, JAN) for customer, products in bought.items() for product in products]
    sales = spark.createDataFrame(rows, "sls_cust_id long, sls_prd_key string, sls_order_dt date")
    buyers = {product: sum(product in products for products in bought.values()) for product in "ABCDEFGHI"}
    ranking = sorted(buyers, key=lambda product: (-buyers[product], product))
    expected = {
        (customer, rank, product, buyers[product] / 5)
        for customer, products in bought.items()
        for rank, product in enumerate([p for p in ranking if p not in products][:5], 1)
    }
    assert set(map(tuple, product_recommendations(sales).collect())) == expected
