"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def parse_int_date(c: ColumnOrName, strict: bool = True) -> Column:
    """Read an integer ``yyyyMMdd`` date.

    Zero, NULL, or a value whose decimal text (minus sign included) is not
    eight characters long gives NULL. An eight-character value that is no
    calendar date raises when ``strict`` (the load must fail), and gives NULL
    otherwise. The check does not depend on the session's ANSI setting.

    Integer arithmetic and a constant error message keep the generated code
    small, so a projection parsing several dates still fits in one
    JIT-compiled method (string parsing, or a message built per row, made the
    sales projection several times slower).
    """
    # NULL behaves like 0 (not eight characters); a non-nullable input lets
    # the generated code skip null checks in every step below.
    d = F.coalesce(as_col(c), F.lit(0))
    year, rest = _div(d, 10_000), d % 10_000
    month, day = _div(rest, 100), rest % 100
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    # 31 and 30 days alternate, switching at August; February has 28 or 29.
    month_days = F.when(month == 2, F.when(leap, 29).otherwise(28)).otherwise(30 + (month + _div(month, 8)) % 2)
    eight_digits = d.between(10_000_000, 99_999_999)
    valid = eight_digits & month.between(1, 12) & (day >= 1) & (day <= month_days)
    parsed = F.when(valid, F.make_date(year.cast("int"), month.cast("int"), day.cast("int")))
    if not strict:
        return parsed
    # Eight characters but no date: 8 digits, or a minus sign and 7 digits.
    eight_chars = eight_digits | d.between(-9_999_999, -1_000_000)
    where = f" in {c}" if isinstance(c, str) else ""
    return parsed.when(eight_chars, F.raise_error(F.lit(f"impossible yyyyMMdd date{where}")).cast("date"))


def first_of_month(c: ColumnOrName) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(as_col(c), "month")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-month difference ``12*(year(end)-year(start)) + month(end)-month(start)``."""
    a, b = as_col(start), as_col(end)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def completed_years(birth: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Whole years from ``birth`` to ``as_of`` (age at ``as_of``)."""
    b, d = as_col(birth), as_col(as_of)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
