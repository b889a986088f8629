"""Silver tables: each cleans exactly one bronze table.

All six are lazy DataFrames. Customers and products need one shuffle each
(top-1 per customer id, next version per product key); the other four are
single narrow projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    decode,
    match_key,
    parse_int_date,
    remove_separators,
    repaired_unit_price,
    split_key_head,
    split_key_tail,
    standardize,
    strip_prefix,
)
from ledgerloom.operators.cleanse import drop_null_keys, timestamp_ntz_literal
from ledgerloom.operators.windows import derive_validity, keep_latest
from ledgerloom.plans import vocabularies as V
from ledgerloom.plans.params import DEFAULT_AS_OF, DEFAULT_LOADED_AT

DWH = "dwh_create_date"


def silver_customers(raw: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """One latest record per customer id, trimmed names, decoded codes.

    Rows without an id are dropped. The latest row has the newest create date
    (a NULL date loses); remaining ties go to the smallest row by the other
    raw columns. ``cst_key`` is kept as delivered.
    """
    latest = keep_latest(
        drop_null_keys(raw, ["cst_id"]),
        keys=["cst_id"],
        order_by=[F.col("cst_create_date").desc_nulls_last()],
        tie_break=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    return latest.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", V.MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", V.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        timestamp_ntz_literal(loaded_at).alias(DWH),
    )


def silver_products(raw: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Every product version with category id, short key, cost, line and rebuilt validity.

    Validity is rebuilt per full raw key (compared without trailing spaces and
    case) before the key is split; the source's end date is ignored.
    """
    # prd_id orders versions with equal starts; the remaining columns only
    # make the order total, so recomputation after a lost task is repeatable.
    versioned = derive_validity(
        raw, match_key("prd_key"), start="prd_start_dt", end="prd_end_dt",
        tie_break=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
    )
    return versioned.select(
        "prd_id",
        split_key_head("prd_key").alias("cat_id"),
        split_key_tail("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", V.PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
        timestamp_ntz_literal(loaded_at).alias(DWH),
    )


def uncleanable_sales(raw: DataFrame) -> Column:
    """Why ``silver_sales`` cannot clean a raw line: 'impossible_date' or 'amount_range', else NULL."""
    impossible = F.lit(False)
    for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        eight_characters = F.length(raw[name].cast("string")) == 8
        impossible = impossible | (eight_characters & parse_int_date(name, strict=False).isNull())
    s, q, p = (raw[name].cast("long") for name in ("sls_sales", "sls_quantity", "sls_price"))
    most = 2**31 - 1
    too_large = (F.abs(p) > most) | (F.abs(q * p) > most) | ((p.isNull() | (p <= 0)) & (s == -most - 1) & (q == -1))
    return F.when(impossible, F.lit("impossible_date")).when(too_large, F.lit("amount_range"))


def silver_sales(
    raw: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT, strict: bool = True, keep_raw: Sequence[str] = ()
) -> DataFrame:
    """Every sales line with parsed dates and repaired amount and unit price.

    An eight-digit date that is no calendar date fails the job when ``strict``.
    Columns named in ``keep_raw`` are also given as delivered, as ``raw_<name>``.

    Two projections: the first computes ``qty * |price|`` once; the second
    parses the dates and repairs amount and price. The second reads that
    product twice, so the optimizer keeps the projections apart and the work
    runs in its own generated method, small enough to be JIT-compiled (one
    merged projection was not, and ran several times slower).
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    with_expected = raw.select(*raw.columns, (q * F.abs(p)).alias("_expected"))
    expected = F.col("_expected")
    bad_amount = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return with_expected.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        F.when(bad_amount, expected).otherwise(s).alias("sls_sales"),
        "sls_quantity",
        repaired_unit_price(s, q, p).alias("sls_price"),
        timestamp_ntz_literal(loaded_at).alias(DWH),
        *[F.col(name).alias(f"raw_{name}") for name in keep_raw],
    )


def silver_demographics(
    raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """ERP demographics: key prefix stripped, future birth dates removed, gender decoded."""
    return raw.select(
        strip_prefix("cid", V.ERP_CUSTOMER_PREFIX).alias("cid"),
        F.when(F.col("bdate") <= F.lit(as_of), F.col("bdate")).alias("bdate"),
        decode("gen", V.ERP_GENDER).alias("gen"),
        timestamp_ntz_literal(loaded_at).alias(DWH),
    )


def silver_locations(raw: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """ERP locations: hyphens removed from the key, country standardised."""
    return raw.select(
        remove_separators("cid").alias("cid"),
        standardize("cntry", V.COUNTRY_ALIASES).alias("cntry"),
        timestamp_ntz_literal(loaded_at).alias(DWH),
    )


def silver_categories(raw: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """ERP categories copied unchanged with the load timestamp."""
    return raw.select("id", "cat", "subcat", "maintenance", timestamp_ntz_literal(loaded_at).alias(DWH))
