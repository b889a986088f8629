"""Streaming loads: input arriving in parts, restarts on the same checkpoint,
and replayed micro-batches all end in the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.plans import deliveries, reports
from ledgerloom.plans.model import SalesModel
from ledgerloom.sources.tables import TableStore
from ledgerloom.streaming import sales as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_parts(spark, df, folder, parts, start=0, n_parts=None):
    """Write chunks ``start..`` of ``df`` (split by a stable hash) as separate files."""
    n_parts = n_parts or parts
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n_parts)))
    for i in range(start, parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_silver_stream_with_restart_equals_batch(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "crm_sales_details.parquet"))
    src = os.path.join(scratch, "in")
    _write_parts(spark, raw, src, 2, n_parts=4)
    sink, ckpt = TableStore(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ckpt")
    S.run_to_end(S.start_silver_sales_stream(spark, f"{src}/*", sink, ckpt))
    _write_parts(spark, raw, src, 4, start=2, n_parts=4)
    S.run_to_end(S.start_silver_sales_stream(spark, f"{src}/*", sink, ckpt))
    S.run_to_end(S.start_silver_sales_stream(spark, f"{src}/*", sink, ckpt))  # nothing new
    expected = SalesModel(spark, os.path.join(data_root, "odd")).silver_sales
    assert _rows(sink.read("silver", "crm_sales_details")) == _rows(expected)


def test_monthly_stream_with_late_lines_equals_batch(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "crm_sales_details.parquet"))
    src = os.path.join(scratch, "in")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    ckpt = os.path.join(scratch, "ckpt")
    # Later parts hold lines of every month, so earlier months get late lines.
    _write_parts(spark, raw, src, 1, n_parts=3)
    S.run_to_end(S.start_monthly_sales_streams(spark, f"{src}/*", store, ckpt, max_files_per_trigger=1))
    _write_parts(spark, raw, src, 3, start=1, n_parts=3)
    S.run_to_end(S.start_monthly_sales_streams(spark, f"{src}/*", store, ckpt, max_files_per_trigger=1))
    expected = reports.sales_by_month(SalesModel(spark, os.path.join(data_root, "odd")).silver_sales)
    assert _rows(S.monthly_sales_table(store)) == _rows(expected)


def test_replayed_batch_is_applied_once(spark, scratch):
    store = TableStore(spark, scratch)
    batch = spark.createDataFrame(
        [("2026-01-01", 5, 1), ("2026-01-01", None, 2)], "order_month string, sls_sales int, sls_quantity int"
    ).withColumn("order_month", F.col("order_month").cast("date"))
    add = S._add_sums(store)
    add(batch, 0)
    add(batch, 0)  # a replay after a crash
    add(batch, 1)
    row = store.read(S.LAYER, S.MONTHLY_SUMS).collect()[0]
    assert (row.sum_sales, row.n_sales, row.sum_quantity) == (10, 2, 6)


def test_delivery_stream_equals_batch_ingestion(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "sales_extract_lines.parquet"))
    src = os.path.join(scratch, "in")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    store = TableStore(spark, os.path.join(scratch, "tables"))
    ckpt = os.path.join(scratch, "ckpt")
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{src}/f{i:04d}")
        S.run_to_end(S.start_delivery_stream(spark, f"{src}/*", store, ckpt))
    expected = deliveries.ingest_sales_deliveries(lines)
    assert _rows(deliveries.delivered_sales(store, S.DELIVERY_LAYER)) == _rows(expected)
    quarantined = store.read(S.DELIVERY_LAYER, "quarantine")
    assert quarantined.count() == quarantined.select("file_name", "line_no").distinct().count()


def test_impossible_date_stops_the_silver_stream(spark, scratch):
    import pytest

    from ledgerloom.plans.schemas import BRONZE_SCHEMAS

    # A made-up line with February 30th as its order date.
    bad = spark.createDataFrame(
        [("SO1", "P1", 1, 20240230, 0, 0, 10, 1, 10)], BRONZE_SCHEMAS["crm_sales_details"]
    )
    bad.write.parquet(os.path.join(scratch, "in", "part000"))
    query = S.start_silver_sales_stream(
        spark, os.path.join(scratch, "in", "*"), TableStore(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ckpt")
    )
    with pytest.raises(Exception, match="impossible"):
        S.run_to_end(query)


def test_replayed_distinct_batch_is_applied_once(spark, scratch):
    store = TableStore(spark, scratch)
    batch = spark.createDataFrame(
        [("2026-01-01", "order", "SO1"), ("2026-01-01", "customer", "7")], "order_month string, kind string, key string"
    ).withColumn("order_month", F.col("order_month").cast("date"))
    add = S._add_distinct(store)
    add(batch, 3)
    add(batch, 3)  # a replay after a crash
    row = store.read(S.LAYER, S.MONTHLY_DISTINCT).collect()[0]
    assert (row.order_count, row.customer_count) == (1, 1)


def test_monthly_streams_keep_no_pairs_in_memory(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "crm_sales_details.parquet")
    queries = S.start_monthly_sales_streams(spark, source, TableStore(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "ckpt"))
    S.run_to_end(queries)
    progress = [step for query in queries for step in query.recentProgress]
    assert progress and not any(step["stateOperators"] for step in progress)


def test_pairs_count_once_across_batches_and_after_compaction(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_AFTER", 1)
    store = TableStore(spark, scratch)
    add = S._add_distinct(store)
    for number, keys in enumerate((["SO1", "SO1"], ["SO1", "SO2"], ["SO2", "SO3", "SO1"])):
        batch = spark.createDataFrame([("2026-01-01", "order", key) for key in keys], "order_month string, kind string, key string")
        add(batch.withColumn("order_month", F.col("order_month").cast("date")), number)
    assert [row.order_count for row in store.read(S.LAYER, S.MONTHLY_DISTINCT).collect()] == [3]
    assert store.read(S.LAYER, S.MONTHLY_PAIRS).count() == 3
