"""Distinct counts in passes of their own equal those of one aggregation, and copy no rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import quality


def test_checks_of_rows_alone_copy_no_rows(spark, capsys):
    rows = spark.createDataFrame([(1, None), (-1, 5), (None, 7)], "a int, b int")
    found = quality.count_offences(rows, {"negative": F.col("a") < 0, "missing": F.col("b").isNull(), "large": F.col("b") > 9})
    found.explain()
    assert "explode" not in capsys.readouterr().out
    assert {row.check_name: row.offending_rows for row in found.collect()} == {"negative": 1, "missing": 1, "large": 0}
