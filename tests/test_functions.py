"""Edge cases of the column expressions and cleansing operators.

Expected values were worked out by hand from the cleaning rules; the inputs
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    decode,
    match_key,
    parse_int_date,
    prefer_source,
    remove_separators,
    repaired_amount,
    repaired_unit_price,
    split_key_head,
    split_key_tail,
    standardize,
    strip_prefix,
)
from ledgerloom.functions.dates import completed_years, month_diff
from ledgerloom.operators.windows import derive_validity, keep_latest
from ledgerloom.plans import vocabularies as V

REPAIRS = [
    # amount, qty, price, new amount, new price
    (100, 2, 50, 100, 50),
    (None, 2, 50, 100, 50),
    (0, 2, 50, 100, 50),
    (90, 2, 50, 100, 50),
    (101, 2, None, 101, 50),
    (100, 2, -50, 100, 50),
    (90, 2, -50, 100, 45),
    (100, 2, 0, 0, 50),
    (-100, 2, -50, 100, -50),
    (-101, 2, None, None, -50),
    (None, 2, -50, 100, None),
    (None, 2, None, None, None),
    (100, 0, None, 100, None),
    (100, None, 50, 100, 50),
]


def test_amount_and_price_repair_read_raw_values(spark):
    df = spark.createDataFrame(
        [r[:3] for r in REPAIRS], "s int, q int, p int"
    )
    got = df.select(
        repaired_amount("s", "q", "p").alias("a"), repaired_unit_price("s", "q", "p").alias("u")
    ).collect()
    assert [(r.a, r.u) for r in got] == [(r[3], r[4]) for r in REPAIRS]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (2024011,), (None,), (-1234567,)], "d int")
    loose = [r.x for r in df.select(parse_int_date("d", strict=False).alias("x")).collect()]
    assert loose == [dt.date(2024, 2, 29), None, None, None, None, None]
    ok = spark.createDataFrame([(20240229,), (0,), (1234,)], "d int")
    assert ok.select(parse_int_date("d").alias("x")).collect()[0].x == dt.date(2024, 2, 29)
    bad = spark.createDataFrame([(20240230,)], "d int")
    with pytest.raises(Exception, match="impossible"):
        bad.select(parse_int_date("d").alias("x")).collect()
    assert bad.select(parse_int_date("d", strict=False).alias("x")).collect()[0].x is None


def test_vocabularies(spark):
    df = spark.createDataFrame([(" f",), ("Female",), (None,), (" male ",), ("",)], "g string")
    crm = [r.x for r in df.select(decode("g", V.CRM_GENDER).alias("x")).collect()]
    erp = [r.x for r in df.select(decode("g", V.ERP_GENDER).alias("x")).collect()]
    assert crm == ["Female", "unknown", "unknown", "unknown", "unknown"]
    assert erp == ["Female", "Female", "unknown", "Male", "unknown"]
    c = spark.createDataFrame([(" us ",), (" france ",), (" ",), (None,), ("DE",), ("\tUK",)], "c string")
    got = [r.x for r in c.select(standardize("c", V.COUNTRY_ALIASES).alias("x")).collect()]
    assert got == ["United States", "france", "unknown", "unknown", "Germany", "\tUK"]


def test_keys(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("AA",), (None,)], "k string")
    got = df.select(split_key_head("k").alias("h"), split_key_tail("k").alias("t")).collect()
    assert [(r.h, r.t) for r in got] == [("AA_BB", "X-1"), ("AA", ""), (None, None)]
    p = spark.createDataFrame([("NASC1",), ("nasC1",), ("NASNASC1",), ("CNAS1",), (None,)], "k string")
    assert [r.x for r in p.select(strip_prefix("k", "NAS").alias("x")).collect()] == [
        "C1", "C1", "NASC1", "CNAS1", None,
    ]
    h = spark.createDataFrame([("CU-1-2",), (None,)], "k string")
    assert [r.x for r in h.select(remove_separators("k").alias("x")).collect()] == ["CU12", None]
    m = spark.createDataFrame([("ab  ",), (" ab",), ("Ab\t",)], "k string")
    assert [r.x for r in m.select(match_key("k").alias("x")).collect()] == ["AB", " AB", "AB\t"]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("unknown", "Female"), ("unknown", None)], "a string, b string")
    assert [r.x for r in df.select(prefer_source("a", "b").alias("x")).collect()] == [
        "Male", "Female", "unknown",
    ]


def test_month_diff_and_age(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 12, 31), dt.date(2021, 1, 1)), (dt.date(2000, 7, 2), dt.date(2026, 7, 1))],
        "a date, b date",
    )
    got = df.select(month_diff("a", "b").alias("m"), completed_years("a", "b").alias("y")).collect()
    assert [(r.m, r.y) for r in got] == [(1, 0), (312, 25)]


def test_keep_latest_prefers_dates_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [
            (1, "b", dt.date(2024, 1, 1)),
            (1, "a", dt.date(2024, 2, 1)),
            (1, "c", None),
            (2, "z", None),
            (3, "y", dt.date(2024, 1, 1)),
            (3, "x", dt.date(2024, 1, 1)),
        ],
        "id long, v string, d date",
    )
    out = keep_latest(df, ["id"], [F.col("d").desc_nulls_last()], tie_break=["v"])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "a"), (2, "z"), (3, "x")]


def test_derive_validity(spark):
    df = spark.createDataFrame(
        [
            ("K", 1, dt.datetime(2023, 3, 1)),
            ("k ", 2, dt.datetime(2024, 3, 1)),
            ("Q", 3, dt.datetime(2024, 1, 1)),
            ("Q", 4, dt.datetime(2024, 1, 1)),
        ],
        "key string, id int, start timestamp_ntz",
    )
    out = derive_validity(df, match_key("key"), "start", "end", tie_break=["id"])
    got = {r.id: r.end for r in out.collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2023, 12, 31), 4: None}


def _expected_int_date(d):
    if d is None or d == 0 or len(str(d)) != 8 or d < 0:
        return None
    try:
        return dt.date(d // 10000, d // 100 % 100, d % 100)
    except ValueError:
        return None


def test_int_dates_match_calendar_on_many_values(spark):
    import random

    rng = random.Random(11)
    values = [rng.randint(10_000_000, 99_999_999) for _ in range(3000)]
    values += [rng.randint(19_000_101, 20_501_231) for _ in range(3000)]
    values += [y * 10000 + m * 100 + d for y in (1900, 2000, 2023, 2024, 2100) for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    values += [None, 0, -1, -1_234_567, -9_999_999, 1_234_567, 123_456_789, 2_147_483_647, -2_147_483_648]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r.x for r in df.select(parse_int_date("d", strict=False).alias("x")).collect()]
    assert got == [_expected_int_date(v) for v in values]
