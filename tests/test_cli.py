"""The command line runs jobs into a warehouse folder and prints queries."""

from __future__ import annotations

import os

from ledgerloom.__main__ import main
from ledgerloom.sources.tables import TableStore


def test_refresh_then_quality_reports(spark, data_root, scratch, capsys):
    src = os.path.join(data_root, "sf0.001")
    wh = os.path.join(scratch, "wh")
    assert main(["refresh", src, wh]) == 0
    assert "fact_sales" in capsys.readouterr().out
    assert main(["quality-reports", wh]) == 0
    store = TableStore(spark, wh)
    assert store.exists("reports", "silver_quality_report")
    assert main(["profile", "silver.crm_cust_info", wh]) == 0
    assert "cst_marital_status" in capsys.readouterr().out
    assert main(["query", "sales_by_year", src, "--rows", "3"]) == 0
    assert "order_year" in capsys.readouterr().out


def test_failed_load_exits_nonzero(spark, scratch):
    assert main(["load-bronze", os.path.join(scratch, "missing"), os.path.join(scratch, "wh")]) == 1
