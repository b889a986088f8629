"""Cleaned sales lines and demographics, their checks and the streams, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerloom.plans import runs
from ledgerloom.plans.schemas import BRONZE_SCHEMAS
from ledgerloom.plans.silver import silver_demographics, silver_sales
from tests.compare import normalize

# order date, sales, quantity, price -> order date, sales, price
LINES = [
    ((20240131, 20, 2, 10), (dt.date(2024, 1, 31), 20, 10)),
    ((0, None, 3, 5), (None, 15, 5)),
    ((2024013, 7, 2, -5), (None, 10, 3)),
    ((None, 30, 3, None), (None, 30, 10)),
    ((20240229, 9, 0, 0), (dt.date(2024, 2, 29), 0, None)),
]


def test_sales_lines_are_repaired(spark):
    rows = [(f"SO{i}", "P", 1, day, 0, 0, sales, quantity, price) for i, ((day, sales, quantity, price), _) in enumerate(LINES)]
    cleaned = silver_sales(spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"]))
    found = {row.sls_ord_num: (row.sls_order_dt, row.sls_sales, row.sls_price) for row in cleaned.collect()}
    assert found == {f"SO{i}": expected for i, (_, expected) in enumerate(LINES)}


def test_demographics_are_cleaned(spark):
    # Made-up customers: key, birth date and gender as delivered and as they should be.
    past, future = dt.date(1980, 5, 6), dt.date(2030, 1, 1)
    rows = {
        ("NASCR0001", past, "F"): ("CR0001", past, "Female"),
        ("nasCR0002", future, " female "): ("CR0002", None, "Female"),
        ("CR0003", dt.date(2026, 7, 1), "m"): ("CR0003", dt.date(2026, 7, 1), "Male"),
        ("NASNAS4", dt.date(2026, 7, 2), "MALE"): ("NAS4", None, "Male"),
        ("NA5", None, "x"): ("NA5", None, "unknown"),
        ("NAS", past, ""): ("", past, "unknown"),
        (None, past, None): (None, past, "unknown"),
    }
    cleaned = silver_demographics(spark.createDataFrame(list(rows), BRONZE_SCHEMAS["erp_cust_az12"])).collect()
    assert sorted((row[:3] for row in cleaned), key=repr) == sorted(rows.values(), key=repr)
    assert {row.dwh_create_date for row in cleaned} == {dt.datetime(2026, 7, 1)}


@pytest.mark.parametrize("name", ["stream_silver_sales", "incremental_monthly_sales"])
def test_streams_read_tables_of_several_files(spark, data_root, scratch, name):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/crm_sales_details.parquet").repartition(3).write.parquet(f"{scratch}/crm_sales_details.parquet")
    query = getattr(runs, name)
    assert normalize(query(spark, scratch).collect()) == normalize(query(spark, source).collect())
