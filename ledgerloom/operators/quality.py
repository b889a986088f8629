"""Data-quality operators.

A ``check_`` operator returns the offending rows; an empty result passes. A
row whose predicate is NULL is not reported. Every check is one scan with a
filter, or one grouped count with map-side combine. ``count_offences`` counts what
several checks of one table find in a single scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import has_edge_spaces, prefer_source, repaired_amount, repaired_unit_price
from ledgerloom.operators.distinct import in_small_parts


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key combination; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def check_primary_key(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Keys that repeat or have a NULL part, with their row counts."""
    counts = key_counts(df, keys, name)
    null_part = _any([F.col(k).isNull() for k in keys])
    return counts.where((F.col(name) > 1) | null_part)


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "duplicate_count") -> DataFrame:
    """Keys held by more than one row; a single NULL passes."""
    return key_counts(df, keys, name).where(F.col(name) > 1)


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Fully repeated rows (NULL equal to NULL) with their number of copies."""
    return key_counts(in_small_parts(df, df.columns), df.columns, name).where(F.col(name) > 1)


def padded(cols: Sequence[str]) -> Column:
    """Whether any listed column has leading or trailing spaces."""
    return _any([F.coalesce(has_edge_spaces(c), F.lit(False)) for c in cols])


def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column has leading or trailing spaces."""
    return df.where(padded(cols))


def negative_or_missing(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.where(negative_or_missing(col))


def ends_before_start(start: str, end: str) -> Column:
    return F.col(end) < F.col(start)


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose interval ends before it starts; open intervals pass."""
    return df.where(ends_before_start(start, end))


def bad_int_date(col: str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """Whether an integer date is not positive, not eight characters, or outside ``lo..hi``."""
    c = F.col(col)
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)


def check_int_dates(df: DataFrame, col: str) -> DataFrame:
    """Integer dates that can't be right; the value is shown with 0 as NULL."""
    return df.where(bad_int_date(col)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def out_of_order(first: str, later: Sequence[str]) -> Column:
    """Whether ``first`` is after any of ``later`` (raw comparison)."""
    return _any([F.col(first) > F.col(c) for c in later])


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` is after any of ``later``."""
    return df.where(out_of_order(first, later))


def bad_amounts(amount: str, qty: str, price: str) -> Column:
    """Whether the amount differs from quantity times price, or any of them is NULL or not positive."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    return (s != q * p) | _any([c.isNull() | (c <= 0) for c in (s, q, p)])


def check_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Lines with ``bad_amounts``, shown with the old values and the repaired ones,
    sorted by the repaired values."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    out = df.where(bad_amounts(amount, qty, price)).select(
        s.alias(f"old_{amount}"),
        q.alias(qty),
        p.alias(f"old_{price}"),
        repaired_amount(s, q, p).alias(amount),
        repaired_unit_price(s, q, p).alias(price),
    )
    return sorted_report(out, [amount, qty, price])


def out_of_bounds(col: str, lo: dt.date, as_of: dt.date) -> Column:
    return (F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(as_of))


def check_date_bounds(df: DataFrame, col: str, lo: dt.date, as_of: dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``as_of``; NULL is not reported."""
    return df.where(out_of_bounds(col, lo, as_of)).select(col).distinct()


def count_offences(
    df: DataFrame,
    rows: Mapping[str, Column] | None = None,
    values: Mapping[str, tuple[str, Column]] | None = None,
    unique: Mapping[str, str] | None = None,
    primary: Mapping[str, str] | None = None,
) -> DataFrame:
    """How many rows each check of one table finds (``check_name``, ``offending_rows``), in a single scan.

    ``rows`` are conditions on a row, and ``values`` such on a column whose distinct
    values count. ``unique`` names columns that mustn't repeat, ``primary`` such that
    mustn't be NULL either. An empty table gives zeros.
    """
    rows, values, unique, primary = rows or {}, values or {}, unique or {}, primary or {}
    each = lambda names: F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("offending_rows")) for name in names))
    if not (values or unique or primary):  # no groups to count, so no row is copied for its checks
        return df.agg(*(F.count_if(bad).alias(name) for name, bad in rows.items())).select(F.inline(each(rows)))
    entry = lambda name, key: F.struct(F.lit(name).alias("name"), key.cast("string").alias("key"))
    entries = [F.when(bad, entry(name, F.lit(None))) for name, bad in rows.items()]
    entries += [F.when(bad, entry(name, F.col(col))) for name, (col, bad) in values.items()]
    entries += [entry(name, F.col(col)) for name, col in {**unique, **primary}.items()]
    found = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).groupBy("e.name", "e.key").count()
    repeats, missing = F.col("count") > 1, F.col("key").isNull()
    offences = (
        [(name, F.col("count")) for name in rows]
        + [(name, F.lit(1)) for name in values]
        + [(name, repeats.cast("int")) for name in unique]
        + [(name, (repeats | missing).cast("int")) for name in primary]
    )
    # One row, even without any entry.
    totals = found.agg(*(F.coalesce(F.sum(F.when(F.col("name") == name, n)), F.lit(0)).alias(name) for name, n in offences))
    return totals.select(F.inline(each([name for name, _ in offences])))


def preview_mapping(
    df: DataFrame, col: str, rule: Callable[[Column], Column], raw_name: str | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Raw values next to their cleaned form; distinct pairs by default."""
    out = df.select(F.col(col).alias(raw_name or f"{col}_raw"), rule(F.col(col)).alias(col))
    return out.distinct() if distinct else out


def compare_sources(
    df: DataFrame, master: str, fallback: str, resolved: str, sentinel: str = "unknown"
) -> DataFrame:
    """Distinct (master, fallback, resolved) triples, the resolved value being
    the master unless it is ``sentinel`` or NULL, then the fallback, then
    ``sentinel``; sorted by master then fallback, NULL first."""
    triples = df.select(
        master, fallback, prefer_source(F.col(master), F.col(fallback), sentinel).alias(resolved)
    ).distinct()
    return sorted_report(triples, [master, fallback])


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or combinations, NULL included."""
    return df.select(*cols).distinct()


def sorted_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort, NULL first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])

