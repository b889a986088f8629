"""Physical plans: no Python UDFs, no Cartesian products, no full table in one
task, column pruning at the scan, and partial top-1 before shuffles."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import checks, reports, runs
from ledgerloom.plans.model import SalesModel

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [" ".join(lines[i + 1 : i + 4]) for i, ln in enumerate(lines) if "Exchange SinglePartition" in ln]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales"])
def test_gold_plans_are_distributed(model, name):
    plan = _plan(getattr(model, name))
    assert not [f for f in FORBIDDEN if f in plan]
    # Only the counts of ranges meet in one task.
    for child in _single_partition_children(plan):
        assert "_range" in child, child


@pytest.mark.parametrize("name", ["orphan_fact_products", "orphan_fact_customers"])
def test_orphans_are_found_before_lookups(model, name):
    plan = _plan(getattr(checks, name)(model))
    assert "LeftAnti" in plan and plan.index("LeftOuter") < plan.index("LeftAnti")  # the anti join is below


def test_pareto_ranking_is_distributed(spark, model):
    per_product = reports.pareto_products(model.silver_sales)
    assert not [f for f in FORBIDDEN if f in _plan(per_product)]


@pytest.mark.parametrize(
    "name",
    ["silver_sales", "customer_report", "product_report", "sales_by_product_version", "column_profile",
     "parse_delivery_lines", "order_summary", "cohort_retention"],
)
def test_no_python_or_cartesian(spark, data_root, name):
    df = getattr(runs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    m = SalesModel(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(checks.sales_int_date_check(m))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    plan = _plan(reports.sales_by_month(m.silver_sales))
    assert "sls_due_dt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_latest_customer_is_limited_before_the_shuffle(spark, data_root):
    m = SalesModel(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(m.silver_customers)
    before_exchange = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in before_exchange


def test_fact_join_salts_hot_keys(spark, data_root):
    m = SalesModel(
        spark, os.path.join(data_root, "odd"), fact_options={"hot_min_rows": 0, "salts": 4}
    )
    plan = _plan(m.fact_sales)
    assert "_salt" in plan and "xxhash64" in plan
