"""Whitespace predicates.

Only U+0020 counts as padding: tabs, carriage returns and non-breaking spaces
are data. Spark's ``trim`` removes exactly that character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col


def has_edge_spaces(c: ColumnOrName) -> Column:
    """True when the value has a leading or trailing space; NULL for NULL."""
    col = as_col(c)
    return col != F.trim(col)


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty value or one made only of spaces; NULL for NULL."""
    return F.trim(as_col(c)) == ""
