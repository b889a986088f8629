"""Repair of sales amount and unit price.

Both repairs read the raw values. Use them together in one projection; never
feed one's result into the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col


def repaired_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """``qty * |price|`` when the amount is missing, not positive, or inconsistent.

    The consistency test is only made when quantity and price are both present.
    """
    s, q, p = as_col(amount), as_col(qty), as_col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repaired_unit_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is missing or not positive.

    NULL when the amount or quantity is NULL or the quantity is zero.
    """
    s, q, p = as_col(amount), as_col(qty), as_col(price)
    derived = F.when(q != 0, F.call_function("div", s, q))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("int")
