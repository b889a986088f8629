"""Jobs that load around bad rows, publish reports, and bring the fact up to date."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerloom.plans import jobs, reports
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.params import RunParams
from ledgerloom.plans.schemas import BRONZE_SCHEMAS
from ledgerloom.sources.tables import TableStore


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _extracts(spark, folder, **tables):
    """Write the six extracts, empty unless rows are given."""
    for name, schema in BRONZE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rows_too_wide_go_to_quarantine(spark, scratch):
    wide = "é" * 51
    locations = [("a", "x" * 50), ("b", wide), (wide, wide), ("b", wide), (None, None)]
    source = _extracts(spark, f"{scratch}/in", erp_loc_a101=locations)
    store = TableStore(spark, f"{scratch}/out")
    report = {row[0]: row[1:] for row in jobs.load_bronze_with_rejects(spark, source, store)}
    assert list(report) == list(BRONZE_SCHEMAS)
    assert report["erp_loc_a101"] == (5, 2, 3, "ok")
    assert _rows(store.read("bronze", "erp_loc_a101")) == sorted([locations[0], locations[4]], key=repr)
    reasons = sorted(row.reason for row in store.read("quarantine", "erp_loc_a101").collect())
    assert reasons == ["over 50 characters: cid, cntry"] + ["over 50 characters: cntry"] * 2
    with pytest.raises(jobs.LoadFailed) as failed:
        jobs.load_bronze_with_rejects(spark, source, store, max_errors=2)
    assert failed.value.report[-1] == ("erp_loc_a101", 5, 0, 3, "failed")
    assert store.read("bronze", "erp_loc_a101").count() == 2


def test_only_extracts_with_rejects_are_read_for_the_quarantine(spark, scratch, monkeypatch):
    source = _extracts(spark, f"{scratch}/in", erp_cust_az12=[("a", None, "M")], erp_loc_a101=[("b", "x" * 51)])
    read, stage = {}, TableStore.stage

    def staged(store, df, layer, table, run):
        read[layer, table] = len(df.inputFiles())
        stage(store, df, layer, table, run)

    monkeypatch.setattr(TableStore, "stage", staged)
    jobs.load_bronze_with_rejects(spark, source, TableStore(spark, f"{scratch}/out"))
    assert {table for (layer, table), files in read.items() if layer == "quarantine" and files} == {"erp_loc_a101"}


def test_malformed_csv_lines_go_to_quarantine(spark, scratch):
    for name, schema in BRONZE_SCHEMAS.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(",".join(schema.fieldNames()) + "\n")
            if name == "erp_cust_az12":
                file.write("a,2000-01-02,F\nb,never,F\nc,2000-01-02\nd,2000-01-02,F,more\n,,\n")
    store = TableStore(spark, f"{scratch}/out")
    report = {row[0]: row[1:] for row in jobs.load_bronze_with_rejects(spark, scratch, store, source_format="csv")}
    assert report["erp_cust_az12"] == (5, 2, 3, "ok")
    assert _rows(store.read("bronze", "erp_cust_az12")) == sorted([("a", dt.date(2000, 1, 2), "F"), (None, None, None)], key=repr)


def test_reports_are_replaced_together(spark, scratch, data_root, monkeypatch):
    m = SalesModel(spark, f"{data_root}/sf0.001")
    store = TableStore(spark, scratch)
    rows = jobs.load_reports(spark, m.silver_sales, m.silver_customers, store, dt.date(2026, 7, 1))
    assert [row[1:4:2] for row in rows] == [(t, "ok") for t in ("report_customers", "report_products", "report_sales_monthly")]
    assert spark.table("gold.report_customers").count() == rows[0][2]
    before = store.snapshot().runs("gold", "report_customers")

    def broken(_):
        raise RuntimeError("no months")

    monkeypatch.setattr(reports, "sales_by_month", broken)
    with pytest.raises(jobs.LoadFailed):
        jobs.load_reports(spark, m.silver_sales, m.silver_customers, store, dt.date(2026, 8, 1))
    assert store.snapshot().runs("gold", "report_customers") == before


def test_fact_follows_the_deliveries(spark, scratch):
    source = _extracts(
        spark, f"{scratch}/in",
        crm_sales_details=[
            ("A", "P", 1, 20250105, 0, 0, 10, 1, 10), ("A", "P", 1, 20250105, 0, 0, 10, 1, 10),
            ("A", "p", 1, 20250105, 0, 0, 3, 1, 3), ("B", None, 1, 20250105, 0, 0, 4, 1, 4),
        ],
    )
    lines = ["A,P,1,20250105,0,0,20,2,10", "B,,1,20250105,0,0,5,1,5", "C,P,1,20251345,0,0,5,1,5", "D,P,1,0,0,0,5,99999,99999", "E,x"]
    delivered = [("f1.csv", 1, "header")] + [("f1.csv", i, line) for i, line in enumerate(lines, 2)]
    # The last delivery of A cannot be cleaned, so the one before it counts.
    delivered += [("f2.csv", 1, "header"), ("f2.csv", 2, "A,P,1,20259999,0,0,1,1,1")]
    spark.createDataFrame(delivered, "file_name string, line_no long, line string").write.parquet(f"{source}/sales_extract_lines.parquet")
    store = TableStore(spark, f"{scratch}/out")
    expected = [("A", 3), ("A", 20), ("B", 4), ("B", 5)]
    for _ in range(2):
        jobs.refresh_fact_from_deliveries(spark, source, store, RunParams())
        fact = store.read("gold", "fact_sales").select("order_number", "sales_amount")
        assert sorted(map(tuple, fact.collect())) == expected
    reasons = [row.reason for row in store.read("deliveries", "quarantine").collect()]
    assert sorted(reasons) == ["amount_range", "field_count", "impossible_date", "impossible_date"]


def test_release_needs_the_required_checks(spark, scratch):
    customers = [(i, f"CR{i}", "x" * (51 if i == 9 else 5), None, "S", "F", None) for i in range(10)]
    source = _extracts(spark, f"{scratch}/in", crm_cust_info=customers, crm_sales_details=[("A", "P", 1, 20250105, 0, 0, 10, 1, 10)])
    store = TableStore(spark, f"{scratch}/out")
    rows = jobs.release_warehouse(spark, source, store, RunParams())
    assert len(rows) == 15 and all(row[-1] for row in rows)
    assert rows[0] == ("bronze", "crm_cust_info", 9, True) and store.read("quarantine", "crm_cust_info").count() == 1
    first = store.snapshot()
    assert len({tuple(first.runs(layer, table)) for layer, table, *_ in rows}) == 1

    # The only line has no product, so this check can't pass.
    rows = jobs.release_warehouse(spark, source, store, RunParams(), required_checks=["orphan_fact_products"])
    assert len(rows) == 15 and not any(row[-1] for row in rows)
    second = store.snapshot()
    assert all(second.runs(layer, table) == first.runs(layer, table) for layer, table, *_ in rows)
    found = store.read("reports", "release_checks").where("required and not passed").collect()
    assert [(row.check_name, row.offending_rows) for row in found] == [("orphan_fact_products", 1)]
    with pytest.raises(ValueError, match="unknown checks: no_such_check"):
        jobs.release_warehouse(spark, source, store, required_checks=["no_such_check"])
