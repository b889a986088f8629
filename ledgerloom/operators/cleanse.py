"""Small cleansing operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows whose business key has a NULL part."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
