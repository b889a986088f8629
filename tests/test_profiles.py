"""Profiles of stored tables: merged from sketches, exact in all but the distinct counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.profile import profile_columns
from ledgerloom.plans import deliveries, profiles, runs
from ledgerloom.sources.tables import TableStore


def compare(profile, table):
    exact = {row.column_name: row for row in profile_columns(table, "t").collect()}
    found = {row.column_name: row for row in profile.collect()}
    assert found.keys() == exact.keys()
    for name, row in found.items():
        counts = ("row_count", "null_count", "blank_count")
        assert [row[c] for c in counts] == [exact[name][c] for c in counts], name
        assert abs(row.approx_distinct_count - exact[name].distinct_count) <= 0.05 * exact[name].distinct_count, name


def load(spark, first, last):
    """Made-up rows; loads that overlap share values."""
    ids = spark.range(first, last)
    text = F.when(F.col("id") % 5 == 0, F.lit("")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("v"), F.col("id") % 900))
    return ids.select("id", text.alias("word"), F.lit(None).cast("date").alias("never"), (F.col("id") / 2).alias("half"))


def test_loads_are_read_once_and_merged(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    read, real = [], TableStore.read_runs
    monkeypatch.setattr(TableStore, "read_runs", lambda self, layer, table, new: read.append(list(new)) or real(self, layer, table, new))
    store.write(load(spark, 0, 4000), "raw", "t", "a", replaces=False)
    store.write(load(spark, 3000, 6000), "raw", "t", "b", replaces=False)
    compare(profiles.profile_table(store, "raw", "t"), store.read("raw", "t"))
    store.write(load(spark, 5000, 9000), "raw", "t", "c", replaces=False)
    for _ in range(2):
        compare(profiles.profile_table(store, "raw", "t"), store.read("raw", "t"))
    assert read == [["a", "b"], ["c"]]
    store.write(load(spark, 0, 10), "raw", "t", "d")  # replaces the earlier loads
    compare(profiles.profile_table(store, "raw", "t"), store.read("raw", "t"))


def test_tables_without_rows_or_loads(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(load(spark, 0, 0), "raw", "t", "a")
    assert profiles.profile_table(store, "raw", "t").count() == 0
    with pytest.raises(FileNotFoundError):
        profiles.profile_table(store, "raw", "other")


def test_profile_of_delivered_lines(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    deliveries.apply_deliveries(spark.read.parquet(f"{data}/sales_extract_lines.parquet"), store)
    compare(runs.delivered_sales_profile(spark, data), store.read(deliveries.LAYER, "lines"))


def test_profile_copies_no_rows(spark, capsys):
    profile_columns(spark.createDataFrame([(1, "a"), (None, " ")], "n long, s string"), "t").explain()
    assert "Expand" not in capsys.readouterr().out
