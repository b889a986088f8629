"""Delivery-file parsing, quarantine and upsert."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import deliveries, silver
from ledgerloom.sources import deliveries as D
from ledgerloom.sources.tables import TableStore

# Made-up delivery lines covering the odd cases.
LINES = [
    ("f1.csv", 1, "﻿sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
    ("f1.csv", 2, "SO1,P1,7,20260611,20260612,20260620,10,1,10\r"),
    ("f1.csv", 3, "SO1,P2,7,20260611,,,20,2,\r"),
    ("f1.csv", 4, "\r"),
    ("f1.csv", 5, "SO2,P1,8,2026-06-11,0,0,1,1,1"),
    ("f1.csv", 6, "SO3,\"P,1\",8,20260611,0,0,1,1,1"),
    ("f1.csv", 7, "SO4, P3 ,99999999999,20260611,0,0,1,1,1"),
    ("f1.csv", 8, "SO5,P4,1,20260611,0,0,3000000000,1,1"),
    ("f1.csv", 9, ""),
    ("f2.csv", 1, "SLS_ORD_NUM,..."),
    ("f2.csv", 2, "SO1,P1,7,20260611,20260612,20260620,30,3,10"),
    ("f2.csv", 3, ",P9,,,,,,,"),
    ("f2.csv", 4, "SO6,P1,7,20260611,1,2,3,4"),
    ("f2.csv", 5, "SO1,P1,7,20260611,20260612,20260620,40,4,10\r\r"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_parse_and_quarantine_partition_the_body_lines(spark):
    lines = _lines(spark)
    parsed = {(r.file_name, r.line_no): r for r in D.parse_delivery_lines(lines).collect()}
    rejected = {(r.file_name, r.line_no): r.reason for r in D.quarantine_delivery_lines(lines).collect()}
    assert set(parsed) == {("f1.csv", 2), ("f1.csv", 3), ("f1.csv", 7), ("f2.csv", 2), ("f2.csv", 3)}
    assert rejected == {
        ("f1.csv", 5): "bad_integer",
        ("f1.csv", 6): "field_count",
        ("f1.csv", 8): "bad_integer",
        ("f2.csv", 4): "field_count",
        ("f2.csv", 5): "bad_integer",
    }
    r = parsed[("f1.csv", 3)]
    assert (r.sls_ship_dt, r.sls_due_dt, r.sls_price, r.sls_quantity) == (None, None, None, 2)
    assert parsed[("f1.csv", 7)].sls_prd_key == " P3 " and parsed[("f1.csv", 7)].sls_cust_id == 99999999999
    empty = parsed[("f2.csv", 3)]
    assert empty.sls_ord_num is None and empty.sls_prd_key == "P9"


def test_latest_line_wins_in_any_application_order(spark, scratch):
    lines = _lines(spark)
    at_once = sorted((tuple(r) for r in deliveries.ingest_sales_deliveries(lines).collect()), key=repr)
    winner = [r for r in at_once if r[0] == "SO1" and r[1] == "P1"]
    assert len(winner) == 1 and winner[0][-2:] == ("f2.csv", 2)
    store = TableStore(spark, scratch)
    for name in ("f2.csv", "f1.csv", "f2.csv"):  # out of order, and a resend
        deliveries.apply_deliveries(lines.where(F.col("file_name") == name), store)
    assert sorted((tuple(r) for r in deliveries.delivered_sales(store).collect()), key=repr) == at_once
    assert store.read(deliveries.LAYER, "quarantine").count() == 5


def test_loads_cost_what_their_files_cost(spark, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "COMPACT_AFTER", 2)
    store = TableStore(spark, scratch)
    for i in range(4):
        lines = [(f"f{i}.csv", 1, "header"), (f"f{i}.csv", 2, f"SO1,P1,7,0,0,0,{i},1,1"), (f"f{i}.csv", 3, f"SO{i + 2},P1,7,0,0,0,1,1,1")]
        run = deliveries.apply_deliveries(spark.createDataFrame(lines, "file_name string, line_no long, line string"), store)
        assert store.read_run(deliveries.LAYER, "lines", run).count() == 2  # only what is new
    assert store.read(deliveries.LAYER, "lines").count() == 6  # the first three loads' four winners, and two lines
    found = {row.sls_ord_num: row.sls_sales for row in deliveries.delivered_sales(store).collect()}
    assert found == {"SO1": 3, "SO2": 1, "SO3": 1, "SO4": 1, "SO5": 1}


def test_reject_limit_fails_after_writing_quarantine(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(deliveries.TooManyRejects):
        deliveries.apply_deliveries(_lines(spark), store, max_errors=2)
    assert store.read(deliveries.LAYER, "quarantine").count() == 5
    assert not store.exists(deliveries.LAYER, "lines")
    deliveries.apply_deliveries(_lines(spark), store, max_errors=3)
    assert store.read(deliveries.LAYER, "quarantine").count() == 5
    assert deliveries.delivered_sales(store).count() == 4


def test_whole_table_has_no_line_in_both_outputs(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "sales_extract_lines.parquet"))
    body = lines.where((F.col("line_no") != 1) & (F.regexp_replace("line", "\r$", "") != ""))
    parsed = D.parse_delivery_lines(lines).select("file_name", "line_no")
    rejected = D.quarantine_delivery_lines(lines).select("file_name", "line_no")
    assert parsed.join(rejected, ["file_name", "line_no"]).count() == 0
    assert parsed.count() + rejected.count() == body.count()


def test_a_load_parses_each_line_once(spark, scratch, monkeypatch, capsys):
    given = []
    monkeypatch.setattr(deliveries, "quarantine_lines", lambda rejects, *more: given.append(rejects))
    deliveries.apply_deliveries(_lines(spark), TableStore(spark, scratch), also_reject=silver.uncleanable_sales)
    given[0].explain()
    assert "from_csv" not in capsys.readouterr().out
    assert given[0].count() == 5
