"""Closed and open vocabularies, and source precedence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._col import ColumnOrName, as_col

UNKNOWN = "unknown"


def decode(
    c: ColumnOrName, mapping: Mapping[str, Sequence[str] | str], default: str = UNKNOWN
) -> Column:
    """Map codes to labels after trimming spaces and upper-casing.

    ``mapping`` is ``label -> code or codes``. Anything unmatched, NULL and
    blank included, gets ``default``.
    """
    norm = F.upper(F.trim(as_col(c)))
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = norm.isin(*[x.upper() for x in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def standardize(
    c: ColumnOrName, aliases: Mapping[str, Sequence[str] | str], blank: str = UNKNOWN
) -> Column:
    """Open vocabulary: known aliases become their label, blank or NULL becomes
    ``blank``, and any other value is kept trimmed in its original case."""
    raw = as_col(c)
    trimmed = F.trim(raw)
    norm = F.upper(trimmed)
    expr = F.when(raw.isNull() | (trimmed == ""), F.lit(blank))
    for label, codes in aliases.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        expr = expr.when(norm.isin(*[x.upper() for x in codes]), F.lit(label))
    return expr.otherwise(trimmed)


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, sentinel: str = UNKNOWN) -> Column:
    """The primary value unless it is ``sentinel`` or NULL; then the fallback; then ``sentinel``."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(sentinel)), as_col(fallback), F.lit(sentinel))
