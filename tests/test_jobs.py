"""Layer jobs: full refresh, rerun equality, stop at the first failure, CSV extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.params import RunParams
from ledgerloom.plans.schemas import BRONZE_SCHEMAS, GOLD_TABLES, SILVER_TABLES
from ledgerloom.sources.extracts import split_rejects
from ledgerloom.sources.tables import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_twice_gives_same_tables(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    first = jobs.refresh_warehouse(spark, src, store, RunParams())
    assert [(r[0], r[1], r[3]) for r in first] == (
        [("bronze", t, "ok") for t in BRONZE_SCHEMAS]
        + [("silver", t, "ok") for t in SILVER_TABLES]
        + [("gold", t, "ok") for t in GOLD_TABLES]
    )
    raw_rows = spark.read.parquet(f"{src}/crm_sales_details.parquet").count()
    assert first[2][2] == raw_rows
    snapshot = {(layer, t): _rows(store.read(layer, t)) for layer, t, *_ in first}
    second = jobs.refresh_warehouse(spark, src, store, RunParams())
    assert [r[2] for r in second] == [r[2] for r in first]
    for (layer, t), rows in snapshot.items():
        assert _rows(store.read(layer, t)) == rows, (layer, t)
    assert spark.table("gold.fact_sales").count() == first[-1][2]


def test_failed_table_keeps_previous_version(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    jobs.load_bronze(spark, src, store)
    before = store.snapshot().runs("bronze", "crm_sales_details")
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    for t in ("crm_cust_info", "crm_prd_info"):
        os.symlink(f"{src}/{t}.parquet", f"{broken}/{t}.parquet")
    with pytest.raises(jobs.LoadFailed) as err:
        jobs.load_bronze(spark, broken, store)
    report = err.value.report
    assert [(r[1], r[3]) for r in report] == [
        ("crm_cust_info", "ok"), ("crm_prd_info", "ok"), ("crm_sales_details", "failed"),
    ]
    assert report[-1][2] is None and report[-1][4]
    assert store.snapshot().runs("bronze", "crm_sales_details") == before != store.snapshot().runs("bronze", "crm_cust_info")


def test_impossible_date_fails_silver_load(spark, scratch):
    store = TableStore(spark, scratch)
    run = "r1"
    for name, schema in BRONZE_SCHEMAS.items():
        store.write(spark.createDataFrame([], schema), "bronze", name, run)
    bad = spark.createDataFrame(
        [("SO1", "P", 1, 20240230, 0, 0, 10, 1, 10)], BRONZE_SCHEMAS["crm_sales_details"]
    )
    store.write(bad, "bronze", "crm_sales_details", "r2")
    with pytest.raises(jobs.LoadFailed) as err:
        jobs.load_silver(spark, store)
    statuses = [(r[1], r[3]) for r in err.value.report]
    assert statuses[-1] == ("crm_sales_details", "failed")
    assert not store.exists("silver", "crm_sales_details")


def test_csv_extract_rejects(spark, scratch):
    # A made-up extract with CRLF line ends, a padded field, an empty field and two bad rows.
    path = os.path.join(scratch, "erp_cust_az12.csv")
    with open(path, "w", newline="") as f:
        f.write("CID,BDATE,GEN\r\nNASCU1,1980-01-02, male \r\nCU2,,F\r\nCU3,not-a-date,M\r\nCU4,1990-01-01\r\n")
    rows, rejects = split_rejects(spark, path, BRONZE_SCHEMAS["erp_cust_az12"], max_errors=5)
    got = sorted(tuple(r) for r in rows.collect())
    assert [g[0] for g in got] == ["CU2", "NASCU1"]
    assert [g for g in got if g[0] == "NASCU1"][0][2] == " male "
    assert [g for g in got if g[0] == "CU2"][0][1] is None
    assert rejects.count() == 2
    with pytest.raises(ValueError):
        split_rejects(spark, path, BRONZE_SCHEMAS["erp_cust_az12"], max_errors=1)


def test_published_fact_uses_same_run_keys(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    jobs.refresh_warehouse(spark, src, store)
    fact = store.read("gold", "fact_sales")
    dims = store.read("gold", "dim_products").select(F.col("product_key").alias("k"))
    orphans = fact.where(F.col("product_key").isNotNull()).join(dims, fact["product_key"] == dims["k"], "left_anti")
    assert orphans.count() == 0


def test_csv_extracts_load_like_parquet(spark, data_root, scratch):
    from pyspark.sql.types import StringType

    src = os.path.join(data_root, "sf0.001")
    csv_dir = os.path.join(scratch, "csv")
    for name in BRONZE_SCHEMAS:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        (
            df.coalesce(1)
            .write.option("header", "true")
            .option("quote", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(f"{csv_dir}/{name}.csv")
        )
    store = TableStore(spark, os.path.join(scratch, "wh"))
    rows = jobs.load_bronze(spark, csv_dir, store, source_format="csv")
    assert [r[3] for r in rows] == ["ok"] * len(BRONZE_SCHEMAS)
    for name, schema in BRONZE_SCHEMAS.items():
        # An empty field reads as NULL, so compare with empty strings as NULL.
        expected = spark.read.parquet(f"{src}/{name}.parquet").select(
            *[
                F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                for f in schema.fields
            ]
        )
        assert _rows(store.read("bronze", name)) == _rows(expected), name


def test_failed_write_keeps_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(5), "bronze", "t", "v1")
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        store.write(bad, "bronze", "t", "v2")
    assert store.snapshot().runs("bronze", "t") == ["v1"]
    assert sorted(row.id for row in store.read("bronze", "t").collect()) == [0, 1, 2, 3, 4]


def test_quality_reports_over_stored_load(spark, data_root, scratch):
    from ledgerloom.plans import checks
    from ledgerloom.plans.model import SalesModel

    src = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    started = RunParams.now().loaded_at
    jobs.refresh_warehouse(spark, src, store)
    silver = store.read("reports", "silver_quality_report")
    gold_report = store.read("reports", "gold_quality_report")
    assert silver.count() == len(checks.SILVER_CHECKS) and gold_report.count() == len(checks.GOLD_CHECKS)
    stamps = {r.dwh_create_date for table in SILVER_TABLES for r in store.read("silver", table).collect()}
    assert stamps == {r.dwh_create_date for r in silver.collect()} and len(stamps) == 1
    assert started <= stamps.pop() <= RunParams.now().loaded_at
    fresh = {r.check_name: r.offending_rows for r in checks.silver_quality_report(SalesModel(spark, src)).collect()}
    assert {r.check_name: r.offending_rows for r in silver.collect()} == fresh


def test_failed_silver_table_keeps_previous_content(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    jobs.load_bronze(spark, src, store)
    jobs.load_silver(spark, store)
    before = _rows(store.read("silver", "crm_sales_details"))
    customers_before = store.snapshot().runs("silver", "crm_cust_info")
    # A made-up bronze sales table whose only line has an impossible date.
    bad = spark.createDataFrame(
        [("SO1", "P", 1, 20230229, 0, 0, 10, 1, 10)], BRONZE_SCHEMAS["crm_sales_details"]
    )
    store.write(bad, "bronze", "crm_sales_details", "z-bad")
    with pytest.raises(jobs.LoadFailed) as err:
        jobs.load_silver(spark, store)
    assert [r[3] for r in err.value.report] == ["ok", "ok", "failed"]
    assert store.snapshot().runs("silver", "crm_cust_info") != customers_before
    assert _rows(store.read("silver", "crm_sales_details")) == before


class Stopped(BaseException):
    """Stands for a job that is killed: nothing that handles errors sees it."""


def _stop_at(monkeypatch, owner, name, nth):
    """Let the nth call of a method stop the job, before it does anything."""
    real, calls = getattr(owner, name), []

    def maybe(*args, **kwargs):
        calls.append(1)
        if len(calls) == nth:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, maybe)


def test_readers_see_one_run_wherever_the_load_stops(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    jobs.refresh_warehouse(spark, os.path.join(data_root, "sf0.001"), store)

    def seen():
        runs = [tuple(store.snapshot().runs("gold", table)) for table in jobs.GOLD_TABLES]
        rows = [spark.table(f"gold.{table}").count() for table in jobs.GOLD_TABLES]
        assert rows == [store.read("gold", table).count() for table in jobs.GOLD_TABLES]
        return set(runs)

    before = seen()
    assert len(before) == 1
    steps = [("stage", 1), ("stage", 2), ("stage", 3), ("publish", 1), ("publish", 3), ("release", 1)]
    for name, nth in steps:
        with pytest.MonkeyPatch.context() as patch:
            _stop_at(patch, TableStore, name, nth)
            with pytest.raises(Stopped):
                jobs.load_gold(spark, store)
        assert seen() == before, (name, nth)
    with pytest.MonkeyPatch.context() as patch:
        _stop_at(patch, TableStore, "release", 2)  # the gold tables are out, the report isn't
        with pytest.raises(Stopped):
            jobs.load_gold(spark, store)
    assert len(seen()) == 1 and seen() != before


def test_failed_fact_keeps_the_old_dimensions(spark, data_root, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    jobs.refresh_warehouse(spark, os.path.join(data_root, "sf0.001"), store)
    before = [store.snapshot().runs("gold", t) for t in jobs.GOLD_TABLES]

    def broken(*_):
        raise ValueError("no fact")

    monkeypatch.setattr(jobs.gold, "fact_sales", broken)
    with pytest.raises(jobs.LoadFailed):
        jobs.load_gold(spark, store)
    assert [store.snapshot().runs("gold", t) for t in jobs.GOLD_TABLES] == before


def test_stopped_write_can_be_repeated(spark, scratch):
    store = TableStore(spark, scratch)
    store.stage(spark.range(3), "monthly", "sums", "b1")  # written, but the job ended before the release
    assert not store.exists("monthly", "sums")
    store.write(spark.range(5), "monthly", "sums", "b1")
    store.write(spark.range(9), "monthly", "sums", "b1")  # released already
    assert store.read("monthly", "sums").count() == 5


def test_runs_are_added_until_one_replaces_them(spark, scratch):
    store = TableStore(spark, scratch)
    for run, rows, replaces, expected in [("a", 1, False, 1), ("b", 2, False, 3), ("c", 4, True, 4), ("d", 8, False, 12)]:
        store.write(spark.range(rows), "added", "t", run, replaces)
        store.publish("added", "t")
        assert store.read("added", "t").count() == spark.table("added.t").count() == expected
    earlier = store.snapshot()
    store.write(spark.range(1), "added", "t", "e")
    assert earlier.read("added", "t").count() == 12 and store.read("added", "t").count() == 1
