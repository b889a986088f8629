"""Business-key expressions.

Source systems compare keys the way their database does: trailing spaces and
letter case do not matter. Spark compares strings in binary, so every join,
window partition and key check on a string key goes through ``match_key``;
the stored tables keep the original values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col

_TO_END = 2**31 - 1


def match_key(c: ColumnOrName) -> Column:
    """Comparison form of a string key: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(as_col(c)))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` once when the key starts with it, ignoring case."""
    col = as_col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(col, 1, n)) == prefix.upper(), F.substring(col, n + 1, _TO_END)
    ).otherwise(col)


def remove_separators(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; NULL stays NULL."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))


def split_key_head(c: ColumnOrName, length: int = 5, old: str = "-", new: str = "_") -> Column:
    """First ``length`` characters of a composite key with ``old`` replaced by ``new``."""
    return F.replace(F.substring(as_col(c), 1, length), F.lit(old), F.lit(new))


def split_key_tail(c: ColumnOrName, start: int = 7) -> Column:
    """The key from character ``start`` (1-based) on; empty when the key is shorter."""
    return F.substring(as_col(c), start, _TO_END)
