"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
    "sales_extract_lines",
)


def duckdb_rows(data_dir: str, sql: str, written: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        if written:
            for t in ("silver_sales", "silver_demographics"):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{written}/{t}/*.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(
    df, data_dir: str, sql: str, order_by: list[str] | None = None, written: str | None = None
) -> None:
    """Same multiset of rows; with ``order_by``, also the same sequence of those columns."""
    names, expected = duckdb_rows(data_dir, sql, written)
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    if order_by:
        idx = [names.index(c) for c in order_by]
        got_keys = [tuple(_norm(r[i]) for i in idx) for r in got]
        exp_keys = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert got_keys == exp_keys, "rows are not in the reference order"
    got_n, exp_n = normalize(got), normalize(expected)
    if got_n != exp_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(
            f"{len(got_n)} rows vs {len(exp_n)} expected; missing {missing}; extra {extra}"
        )
