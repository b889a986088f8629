"""People behind customer ids, and forecasts held against what customers then bought."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledgerloom.operators.groups import linked_groups
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.people import customer_value_forecast, resolve_customers


def groups_of(nodes, links):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_linked_groups(spark):
    draw = random.Random(1)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(110)] + [(i + 1, i) for i in range(300, 340)] + [(5, 5)]
    found = linked_groups(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    assert {row.node: row.smallest for row in found} == groups_of(set(sum(links, ())), links)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_people_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    # Made-up customers with few names and birth dates, so that many are near each other.
    names, days = ["ana", "Anna", "ann a", "an\u00a0", "bo", "b\U0001f600", "", " ", None], [dt.date(1980, 1, 1), dt.date(1981, 1, 1), None]
    rows = [(i % 70, draw.choice(names), draw.choice(names), draw.choice(days)) for i in range(90)]
    customers = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, birthdate date")
    whole = lambda name: "".join((name or "").split()).lower()
    known = [(i, whole(a) + whole(b), day) for i, a, b, day in rows if whole(a) and whole(b) and day]
    for most in (0, 1, 2):
        links = [(i, j) for i, a, d in known for j, b, e in known if d == e and edits(a, b) <= most]
        expected = groups_of({row[0] for row in rows}, links)
        found = {row.customer_id: (row.person_id, row.id_count) for row in resolve_customers(customers, most).collect()}
        assert found == {i: (root, list(expected.values()).count(root)) for i, root in expected.items()}


def test_forecast_is_right_about_the_months_after_it(spark, data_root):
    sales = SalesModel(spark, os.path.join(data_root, "sf0.01")).silver_sales.where("sls_cust_id is not null and sls_order_dt is not null")
    until = sales.agg(F.date_sub(F.max("sls_order_dt"), 180)).first()[0]
    then = sales.where(F.col("sls_order_dt") > F.lit(until)).groupBy("sls_cust_id").agg(F.sum("sls_sales").alias("spent"))
    found = customer_value_forecast(sales, until)
    rows = found.join(then, F.col("customer_id") == F.col("sls_cust_id"), "left").collect()
    assert len(rows) == sales.where(F.col("sls_order_dt") <= F.lit(until)).select("sls_cust_id").distinct().count()
    assert all(0 <= row.return_probability <= 1 and row.expected_spend >= 0 for row in rows)
    spent = lambda rows: sum(row.spent or 0 for row in rows) / len(rows)
    returned = lambda rows: sum(row.spent is not None for row in rows) / len(rows)
    best = sorted(rows, key=lambda row: -row.expected_spend)[: len(rows) // 10]
    likely = sorted(rows, key=lambda row: -row.return_probability)
    assert spent(best) > 1.5 * spent(rows)
    assert returned(likely[: len(rows) // 2]) > returned(likely[len(rows) // 2 :])
    assert abs(sum(row.return_probability for row in rows) / len(rows) - returned(rows)) < 0.1
    assert customer_value_forecast(sales.limit(0)).count() == 0
