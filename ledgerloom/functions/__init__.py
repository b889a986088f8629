"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from native Spark
functions, so the work stays inside whole-stage code generation.
"""

from ledgerloom.functions.dates import (
    first_of_month,
    completed_years,
    month_diff,
    parse_int_date,
)
from ledgerloom.functions.keys import (
    match_key,
    remove_separators,
    split_key_head,
    split_key_tail,
    strip_prefix,
)
from ledgerloom.functions.money import repaired_amount, repaired_unit_price
from ledgerloom.functions.text import has_edge_spaces, is_blank
from ledgerloom.functions.vocab import decode, prefer_source, standardize

__all__ = [
    "completed_years",
    "decode",
    "first_of_month",
    "has_edge_spaces",
    "is_blank",
    "match_key",
    "month_diff",
    "parse_int_date",
    "prefer_source",
    "remove_separators",
    "repaired_amount",
    "repaired_unit_price",
    "split_key_head",
    "split_key_tail",
    "standardize",
    "strip_prefix",
]
